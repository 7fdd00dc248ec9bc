"""Skew-resistant DataFrame operators that keep tasks balanced when one key holds a large share of the rows."""
