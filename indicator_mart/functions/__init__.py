"""Column expressions for text, periods, numbers and sheet headers."""
