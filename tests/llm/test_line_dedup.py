"""Tests for line deduplication against a brute-force reference, and for ``LineRuns`` compaction."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from wagelens.llm.line_dedup import dedup_batch, dedup_lines
from wagelens.llm.line_runs import LineRuns
from wagelens.operators import lookup

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def key_of(line):
    return ascii_lower(line).strip(" \t\r\x0b\x0c")


def reference_line_dedup(rows, corpus_rows, min_docs):
    doc_freq = Counter(
        key
        for _, text in set(corpus_rows)
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if doc_freq[key_of(line)] < min_docs]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_brute_force_on_edge_cases_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 1000)
    rows = [
        (i, f"own {i}\n{' ' * i}FOOTer\r\n\nÉ{i % 2}\né{i % 2}\nin {i % 3} of three")
        for i in range(8)
    ]
    rows += [
        (20, "twice here\ntwice here\ntwice here"),
        (21, "footer\n" * 20_000),
        (None, "Footer"),
        *edge_case_rows(),
    ]
    rows += [(22, "a repeated row")] * 3
    result = dedup_lines(
        with_conflicting_columns(create_docs_df(spark, rows)), min_docs=3
    )
    assert_same_rows(
        result.select(RESULT_COLUMNS), list(reference_line_dedup(rows, rows, 3))
    )


def test_incremental_dedup_across_compaction_and_restarts(spark, tmp_path):
    seen, levels = [], []
    for batch_id in range(4):
        rows = [(batch_id, f"always\nonly {batch_id}\nin {batch_id % 2}")]
        seen += rows
        runs = LineRuns(spark, str(tmp_path), min_docs=3, n_buckets=2)
        assert_same_rows(
            dedup_batch(create_docs_df(spark, rows), runs, batch_id),
            list(reference_line_dedup(rows, seen, 3)),
        )
        levels.append(runs.levels)
    assert levels == [[0], [1], [1, 0], [2]]
    assert_same_rows(
        dedup_batch(create_docs_df(spark, rows), runs, 3),
        list(reference_line_dedup(rows, seen, 3)),
    )

    plan = physical_plan(
        runs.frequent_among(
            spark.range(9).select(F.unhex(F.hex("id")).alias("line_hash"))
        )
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and "Bucketed: false" not in plan
    )
    with pytest.raises(ValueError, match="stop counting at 3"):
        LineRuns(spark, str(tmp_path), min_docs=5)


def test_empty_input(spark):
    assert dedup_lines(create_docs_df(spark, [])).isEmpty()
