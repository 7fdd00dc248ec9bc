"""Spatial operators on sky positions with ``ra`` and ``decl`` columns. All angles are in degrees."""
