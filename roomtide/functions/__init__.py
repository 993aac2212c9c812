"""Column expressions for numbers, dates, text, CSV, JSON and XML."""
