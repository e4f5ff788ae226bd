"""Column expressions built from Spark's own functions, so they run inside generated code."""
