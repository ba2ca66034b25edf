"""Table definitions and writers backed by Spark's session catalog."""
