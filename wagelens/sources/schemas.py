"""Schema definitions for all inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wagelens.errors import MissingColumnsError

POSTING_FIELDS = ("title", "salary", "city", "raw_text")

POSTING_CSV = "title string, salary string, city string, raw_text string"
RAW_POSTINGS = f"posting_id bigint, {POSTING_CSV}"
FILE_POSTINGS = f"file_id bigint, record_no int, {POSTING_CSV}"
POSTING_REVISIONS = f"revision_id bigint, posting_id bigint, revised_at timestamp, withdrawn boolean, {POSTING_CSV}"
POSTING_FILES = "file_id bigint, file_name string, file_bytes binary"
CAPTURED_ELEMENTS = (
    "element_id bigint, run_id bigint, page_id bigint, tag string, css_class string, text string, "
    "ocr_salary string, captured_at timestamp"
)
CANDIDATE_PROFILES = "profile_id bigint, city string, degree string, exp_years double, skills array<string>"
SKILL_TERMS = "skill string, term string"
CITY_NAMES = "city_id bigint, city string"

# Posting key columns for each source: the raw table, a delivered file, a merge and a capture.
POSTING_KEYS = (
    ("posting_id",),
    ("file_id", "record_no"),
    ("origin", "source_id"),
    ("element_id",),
)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Fail fast with an error that lists all missing columns."""
    available_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"columns missing from {description}: {', '.join(missing_cols)}"
        )


def get_posting_key(postings_df: DataFrame) -> tuple[str, ...]:
    """Return the key columns that identify a posting in this DataFrame."""
    available_cols = set(postings_df.columns)
    for key_cols in POSTING_KEYS:
        if available_cols.issuperset(key_cols):
            return key_cols
    raise MissingColumnsError(
        f"postings need one of these keys: {'; '.join(map(', '.join, POSTING_KEYS))}"
    )
