"""Spend analytics over the silver table and usage line items."""
