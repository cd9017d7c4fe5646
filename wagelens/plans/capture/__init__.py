"""Queries on captured page elements."""
