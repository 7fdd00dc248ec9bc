"""Exact and near-duplicate document detection."""
