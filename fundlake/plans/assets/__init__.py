"""Queries on assets under management and on concentration."""
