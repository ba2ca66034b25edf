"""Cloud spend analytics on Apache Spark: turns raw cost data into cleaned tables and reports."""

__version__ = "0.1.0"
