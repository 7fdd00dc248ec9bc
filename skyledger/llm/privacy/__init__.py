"""Detection of secrets and personally identifiable information (PII) in text."""
