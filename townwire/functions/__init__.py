"""Column expressions for text, dates and addresses, and helpers for HTML."""
