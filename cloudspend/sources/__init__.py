"""Ingest raw cost records from the account registry and cost service responses."""
