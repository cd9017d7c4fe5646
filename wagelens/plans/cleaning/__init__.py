"""Queries that parse and clean raw postings."""
