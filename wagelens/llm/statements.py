"""DuckDB reference SQL that defines the expected results of some corpus queries independently of Spark."""

from __future__ import annotations

from pathlib import Path


def load_statement(name: str) -> str:
    """Load the SQL for the named query function. The statement reads from a ``documents`` table or view."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
