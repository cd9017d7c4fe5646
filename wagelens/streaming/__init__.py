"""Structured Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame, an output location and a ``Schedule``, and returns the
running query. None of them uses a watermark: data can arrive weeks late, and late rows must not be dropped.
"""
