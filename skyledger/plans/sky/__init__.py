"""Spatial queries on the latest object positions: searches, maps, neighbours and cross-matches."""
