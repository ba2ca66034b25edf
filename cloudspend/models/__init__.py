"""Models trained on cost data, fitted and applied with aggregations, windows and joins."""
