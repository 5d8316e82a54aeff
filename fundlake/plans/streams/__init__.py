"""Queries that load a raw table by streaming or incremental merge and return the stored result."""
