"""Column expressions shared across reports, using only built-in Spark functions."""
