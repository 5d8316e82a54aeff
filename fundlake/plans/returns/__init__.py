"""Queries on the daily panel, returns and growth."""
