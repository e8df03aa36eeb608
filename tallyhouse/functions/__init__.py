"""Column functions built entirely from native Spark expressions, so no rows are processed in Python."""
