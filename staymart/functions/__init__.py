"""Column expressions for cleaning text, names, codes, numbers and dates, using only built-in Spark functions."""
