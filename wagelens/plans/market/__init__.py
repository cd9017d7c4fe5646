"""Queries on the job market."""
