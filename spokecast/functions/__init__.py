"""Column expression helpers that take column names and return native Spark columns."""
