"""Queries that ingest raw datasets and report on data quality."""
