"""Queries on drawdown, tail risk and projections."""
