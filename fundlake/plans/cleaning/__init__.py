"""Queries that return the cleaned form of each raw input."""
