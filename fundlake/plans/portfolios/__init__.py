"""Queries that select, evaluate and optimise fund portfolios."""
