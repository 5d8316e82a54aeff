"""Readers and writers for raw datasets, CSV, batch folders, the warehouse and job results."""
