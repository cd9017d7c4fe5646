"""Queries on data quality."""
