"""Column expressions for cleaning rules and measures, using only built-in Spark functions."""
