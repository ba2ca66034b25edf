"""Core transformations: cleaning, data quality checks, reports and their building blocks."""
