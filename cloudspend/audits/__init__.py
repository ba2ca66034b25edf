"""Data quality audits of published figures: completeness, double counting and freshness."""
