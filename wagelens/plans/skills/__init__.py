"""Queries on skills."""
