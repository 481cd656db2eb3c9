"""Column expressions: text cleaning, safe parsing, rounding, JSON values, periods."""
