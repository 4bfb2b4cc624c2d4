"""Column expressions for parsing, money, keys, dates and aggregation, using only built-in Spark functions."""
