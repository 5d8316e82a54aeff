"""Queries that build the star schema and read from it."""
