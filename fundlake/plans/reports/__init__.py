"""Queries for the price reports and the fund screener."""
