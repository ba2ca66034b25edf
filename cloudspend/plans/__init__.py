"""Batch jobs that maintain the warehouse tables. Every job is safe to rerun."""
