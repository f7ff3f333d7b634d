"""Column expressions that use only Spark's built-in functions, so no rows are processed in Python."""
