"""Column expressions and SQL functions. Nothing in this package triggers a Spark job."""
