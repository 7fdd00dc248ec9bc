"""Text quality filtering using learned rules and a language model."""
