"""Column expressions for cleaning and parsing catalogue text, using only Spark built-in functions."""
