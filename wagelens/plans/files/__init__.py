"""Queries that read and write CSV files."""
