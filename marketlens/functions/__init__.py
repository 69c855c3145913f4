"""Column expressions (built-in Spark) and small Unicode pandas UDFs."""
