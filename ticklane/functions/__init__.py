"""Column expressions for numbers, timestamps and JSON strings."""
