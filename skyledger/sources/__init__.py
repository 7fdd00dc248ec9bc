"""Readers for text files and line tables, and the record layouts used to parse them."""
