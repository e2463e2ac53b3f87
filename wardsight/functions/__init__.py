"""Column expressions for parsing values and computing metrics."""
