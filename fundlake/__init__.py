"""Mutual fund analytics on Apache Spark, from raw prices and transactions to published reports."""

__version__ = "0.1.0"
