"""Queries on transactions, systematic investment plans (SIPs) and investor holdings."""
