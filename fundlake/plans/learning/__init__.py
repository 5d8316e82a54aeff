"""Queries based on machine learning and similarity search."""
