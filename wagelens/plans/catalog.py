"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "capture",
    "files",
    "cleaning",
    "market",
    "skills",
    "quality",
    "profiles",
    "model",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return the functions defined in each topic's ``queries`` module, keyed by name."""
    modules = (import_module(f"wagelens.plans.{topic}.queries") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
