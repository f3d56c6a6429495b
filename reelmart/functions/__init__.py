"""Column expressions for timestamps, money, late fees and text, using only Spark built-in functions."""
