"""Spark jobs over delimited text exports of sky catalogues."""

__version__ = "0.1.0"
