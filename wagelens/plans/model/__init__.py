"""Queries that train, evaluate and apply the salary model."""
