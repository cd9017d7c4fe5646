"""Queries that compare candidate profiles with observed postings."""
