"""Batch jobs that read from the given paths, write their output and log a summary."""
