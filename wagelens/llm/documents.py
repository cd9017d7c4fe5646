"""Shared helpers for document operators: tokenization, join keys and pass-through columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.lookup import LookupTable
from wagelens.sources.schemas import require_columns

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite join key shared by rows with the same id and text. Findings are joined back on this key, so
# a null or duplicate id cannot attach one text's findings to another.
KEY_COLUMNS = ("key_id", "key_hash")


def standardize_columns(docs: DataFrame) -> DataFrame:
    """Alias the input columns to avoid name collisions, then add ``doc_id``, ``text`` and ``KEY_COLUMNS``."""
    require_columns(docs, ["doc_id", "text"], "documents")
    aliases = [_input_alias(position) for position in range(len(docs.columns))]
    doc_id = F.col(aliases[docs.columns.index("doc_id")]).cast("long")
    text = F.col(aliases[docs.columns.index("text")]).cast("string")
    return docs.toDF(*aliases).withColumns(
        {
            "doc_id": doc_id,
            "text": text,
            "key_id": F.coalesce(doc_id, F.lit(0)),
            "key_hash": F.xxhash64(doc_id, text),
        }
    )


def restore_columns(
    df: DataFrame, docs: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Undo ``standardize_columns``, restoring the columns of ``docs`` with the updated ``text``.

    ``result_cols`` are appended and replace any input columns of the same name.
    """
    input_cols = (
        F.col("text" if name == "text" else _input_alias(position)).alias(name)
        for position, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    )
    return df.select(*input_cols, *result_cols)


def select_texts(docs: DataFrame, *key_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any requested ``KEY_COLUMNS``."""
    return standardize_columns(docs).select(
        "doc_id", text_or_empty().alias("text"), *key_cols
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def join_findings(
    df: DataFrame,
    findings: DataFrame,
    how: str = "left",
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Join documents to findings that have at most one row per key.

    Small findings tables are broadcast. Larger ones use a shuffle hash join, so texts are shuffled but not sorted.
    Only rows with duplicate id and text can cause key skew, and adaptive query execution splits those partitions.
    """
    return _joined(df, LookupTable.of(findings, keys), how)


def join_sparse_findings(
    df: DataFrame, findings: DataFrame, is_candidate: Column
) -> DataFrame:
    """Left-join like ``join_findings`` when only rows matching the non-null ``is_candidate`` can have a finding.

    If the findings are too large to broadcast, the other rows bypass the shuffle at the cost of a second scan.
    """
    lookup = LookupTable.of(findings, KEY_COLUMNS)
    if lookup.can_broadcast:
        return _joined(df, lookup, "left")
    return _joined(df.filter(is_candidate), lookup, "left").unionByName(
        df.filter(~is_candidate), allowMissingColumns=True
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it for each array element that uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _joined(df: DataFrame, lookup: LookupTable, how: str) -> DataFrame:
    return df.join(
        lookup.table.hint("broadcast" if lookup.can_broadcast else "shuffle_hash"),
        list(lookup.keys),
        how,
    )


def _input_alias(position: int) -> str:
    return f"_input_{position}"
