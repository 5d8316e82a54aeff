"""Queries that score funds against benchmarks and peers."""
