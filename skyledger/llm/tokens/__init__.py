"""Text tokenisation and packing of token ids into training sequences."""
