"""Column expressions reused by the operators. All are built-in Spark functions."""
