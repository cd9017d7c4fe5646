"""Tests for line quality rules, document verdicts, and quality metrics against a brute-force reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, physical_plan
from wagelens.llm import queries
from wagelens.llm.quality_rules import clean_lines, first_failed_rule

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic lines, some deliberately low quality, mapped to the first rule they fail.
LINE_CASES = {
    "An ordinary sentence.": None,
    'She said: "Yes!"': None,
    "It ended. And then it trailed off": None,
    "这是一句话。": None,
    "  \t": None,
    "Home | Jobs | About us.": "navigation",
    "Start > Cities > Nanjing": "navigation",
    "Either a | b holds, as the long argument in the section above has shown in detail, or else c | d does.": None,
    "© 2025. ALL RIGHTS RESERVED.": "boilerplate",
    "The court read the privacy policy. " + random_text(1, 40): None,
    "read more": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "cheap### pills$$$ here.%%% now.": "punctuation",
}


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            i + k
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_each_line_fails_the_expected_rule(spark):
    lines_df = spark.createDataFrame([(line,) for line in LINE_CASES], "line string")
    assert (
        dict(lines_df.select("line", first_failed_rule(F.col("line"))).collect())
        == LINE_CASES
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    rows = [
        (i, "".join(rng.choices(["a ", "b\n", "# ", "\n"], [9, 3, 1, 1], k=i)))
        for i in range(150)
    ]
    rows += [*edge_case_rows(), (200, "same " * 50_000), (201, "line.\n" * 20_000)]
    result_df = clean_lines(with_conflicting_columns(create_docs_df(spark, rows)))
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *expected_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert {"a.b", "key_id"} <= set(
        result_df.columns
    ) and "N_Words" not in result_df.columns


def test_rejects_documents_with_over_half_of_text_removed(spark):
    body = random_text(2, 30)
    rows = [(1, f"Home | Jobs | Help\n{body}\n\nAll rights reserved."), (4, None)]
    rows += [(2, f"{body}\n{'x' * len(body)}"), (3, f"{body}\n{'x' * (len(body) + 1)}")]
    results = {
        row.doc_id: row for row in clean_lines(create_docs_df(spark, rows)).collect()
    }
    assert [results[doc_id].kept for doc_id in (1, 2, 3, 4)] == [
        True,
        True,
        False,
        False,
    ]
    assert (results[1].text, results[2].text, results[4].text) == (
        f"{body}\n",
        body,
        None,
    )
    assert (
        results[1].n_navigation_lines,
        results[1].n_boilerplate_lines,
        results[1].n_punctuation_lines,
    ) == (1, 1, 0)
    assert results[2].lost_share == pytest.approx(0.5)


def test_verdicts_match_labels_without_python_udf_or_shuffle(spark, sample_tables):
    verdicts_df = queries.quality_verdicts(spark, sample_tables)
    assert not any(
        node in physical_plan(verdicts_df) for node in ("Python", "Arrow", "Exchange")
    )
    labelled_df = verdicts_df.filter("n_words >= 20").join(
        spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_empty_input(spark):
    assert clean_lines(create_docs_df(spark, [])).isEmpty()
