"""Token counts per field or section, without the boundary errors of tokenizing each one separately.

Each document is tokenized once. The character spans of its tokens are then interval-joined to its sections, and an
attribution rule assigns each boundary-crossing token to one section, so the counts always sum to the document total.
The join merges two sorted lists within the task that processes the document, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import arrays, documents, tasks, tokenizer

ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, section_no int, section string, char_start bigint, char_end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


class _Intervals(NamedTuple):
    """Intervals covering a batch's concatenated texts without gaps or overlaps. Each text has at least one."""

    row: np.ndarray
    starts: np.ndarray
    names: pa.Array


def count_section_tokens(
    docs: DataFrame,
    vocabulary: str,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each document section, using the tokenizer file ``vocabulary``.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point offsets. By default,
    each line, including its line break, is a section: the first is named ``lead`` and the rest ``body``. ``rule``
    assigns a boundary-crossing token to the section containing its ``first`` character, its ``last`` character, or
    the ``majority`` of its characters, with ties going to the earliest section.

    Returns one row per section: ``doc_id``, zero-based ``section_no``, ``section``, ``char_start``, ``char_end``,
    ``n_tokens``, ``n_crossing`` (assigned tokens that extend beyond the section) and ``doc_tokens``. Uncovered text
    forms sections with a null name. Sections are clipped to the text, overlaps go to the section that starts first,
    and sections that are empty or have a null bound are dropped.

    A null or empty text produces one row with zero tokens. Texts are never truncated. Rows are processed
    independently, so null ids and duplicates need no special handling. Empty input produces empty output. Other
    columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    if sections is None:
        texts_df = documents.select_texts(docs)
    else:
        text = documents.text_or_empty().alias("text")
        texts_df = docs.select(
            F.col("doc_id").cast("long"),
            text,
            sections.cast(_SECTIONS_TYPE).alias("sections"),
        )
    vocab_broadcast = tokenizer.broadcast_vocabulary(docs.sparkSession, vocabulary)
    return tasks.map_batches(
        texts_df,
        _attribute_tokens,
        _COUNTS_SCHEMA,
        vocabulary=vocab_broadcast,
        rule=rule,
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    vocabulary: str,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Run ``count_section_tokens`` on ``fields`` concatenated with ``separator``, treating null fields as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0).cast("long")
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("fields"),
    )
    return count_section_tokens(docs, vocabulary, F.col("fields"), rule)


def _attribute_tokens(
    batches: tasks.Batches, vocabulary: Broadcast, rule: str
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        tokens = tokenizer.worker_encoder(vocabulary.value, with_spans=True).encode(
            batch["text"]
        )
        text_offsets = arrays.lengths_to_offsets(
            pc.utf8_length(batch["text"]).to_numpy()
        )
        if "sections" in batch.schema.names:
            intervals = _section_intervals(batch["sections"], text_offsets)
        else:
            intervals = _line_intervals(batch["text"])
        bounds = np.append(intervals.starts, text_offsets[-1])
        n_tokens, n_crossing = _interval_join(tokens, bounds, rule)
        yield {
            "doc_id": batch["doc_id"].take(intervals.row),
            "section_no": arrays.concat_ranges(0, np.bincount(intervals.row)),
            "section": intervals.names,
            "char_start": bounds[:-1] - text_offsets[intervals.row],
            "char_end": bounds[1:] - text_offsets[intervals.row],
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "doc_tokens": np.diff(tokens.bounds)[intervals.row],
        }


def _interval_join(
    tokens: tokenizer.Tokens, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and boundary-crossing token counts for each interval between consecutive ``bounds``."""
    n_intervals = len(bounds) - 1
    n_started = np.searchsorted(tokens.starts, bounds)
    n_ended = np.searchsorted(tokens.ends, bounds, "right")
    crossing = np.unique(
        arrays.concat_ranges(n_ended, np.maximum(n_started - n_ended, 0))
    )
    starts = tokens.starts[crossing]
    ends = tokens.ends[crossing]
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends) - 1
    if rule == "majority":
        n_spanned = last - first + 1
        token = arrays.parent_indices(n_spanned)
        interval = arrays.concat_ranges(first, n_spanned)
        overlap = np.minimum(ends[token], bounds[interval + 1]) - np.maximum(
            starts[token], bounds[interval]
        )
        assignments = interval[
            np.lexsort((interval, -overlap, token))[
                arrays.lengths_to_offsets(n_spanned)[:-1]
            ]
        ]
    else:
        assignments = first if rule == "first" else last
    n_crossing = np.bincount(assignments, minlength=n_intervals)
    return (
        np.diff(n_started) - np.bincount(first, minlength=n_intervals) + n_crossing,
        n_crossing,
    )


def _line_intervals(texts: pa.Array) -> _Intervals:
    lines = pc.split_pattern(texts, "\n")
    n_lines = lines.value_lengths().to_numpy()
    n_chars = pc.utf8_length(lines.flatten()).to_numpy() + 1
    n_chars[np.cumsum(n_lines) - 1] -= 1
    is_lead = arrays.concat_ranges(0, n_lines) == 0
    mask = is_lead | (n_chars > 0)
    names = pc.if_else(is_lead[mask], "lead", "body")
    return _Intervals(
        arrays.parent_indices(n_lines)[mask],
        arrays.lengths_to_offsets(n_chars[mask])[:-1],
        names,
    )


def _section_intervals(sections: pa.Array, text_offsets: np.ndarray) -> _Intervals:
    intervals = []
    for row, (row_sections, length) in enumerate(
        zip(sections.to_pylist(), np.diff(text_offsets).tolist())
    ):
        valid_sections = (
            s
            for s in row_sections or ()
            if s and s["start"] is not None and s["end"] is not None
        )
        previous_end = 0
        for section in sorted(valid_sections, key=lambda s: s["start"]):
            start = max(section["start"], previous_end)
            end = min(section["end"], length)
            if start < end:
                if previous_end < start:
                    intervals.append((row, previous_end, None))
                intervals.append((row, start, section["name"]))
                previous_end = end
        if previous_end < length or not length:
            intervals.append((row, previous_end, None))
    rows, starts, names = zip(*intervals)
    return _Intervals(
        np.array(rows), text_offsets[list(rows)] + starts, pa.array(names, pa.string())
    )
