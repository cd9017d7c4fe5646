"""Queries that replay historical input through a streaming job."""
