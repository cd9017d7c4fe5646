"""Tests for token-to-section attribution against a token-by-token reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wagelens.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from wagelens.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from wagelens.llm.tokenizer import vocabulary_file

SECTIONED_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"
COUNT_COLUMNS = ["doc_id", "section_no", "n_tokens", "n_crossing", "doc_tokens"]


def expected_section_counts(ref_tokenizer, doc_id, text, lengths, rule):
    section_by_char = [
        section_no for section_no, length in enumerate(lengths) for _ in range(length)
    ]
    spans = ref_tokenizer.encode(text, add_special_tokens=False).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans:
        sections = section_by_char[start:end]
        assigned_section = {
            "first": sections[0],
            "last": sections[-1],
            "majority": max(sections, key=sections.count),
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += sections[0] != sections[-1]
    return [
        (
            doc_id,
            section_no,
            token_counts[section_no],
            crossing_counts[section_no],
            len(spans),
        )
        for section_no in range(len(lengths))
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(spark, rule):
    ref_tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_VOCABULARY))
    rng = random.Random(4)
    rows, expected = [], []
    for doc_id, text in enumerate(
        [
            EDGE_CASE_TEXTS[-1],
            random_text(1, 30),
            "understanding international relations",
        ]
        * 8
    ):
        boundaries = [0, *sorted(rng.sample(range(1, len(text)), 12)), len(text)]
        spans = list(zip(boundaries, boundaries[1:]))
        rows.append(
            (doc_id, text, [("part", *span) for span in rng.sample(spans, len(spans))])
        )
        expected += expected_section_counts(
            ref_tokenizer, doc_id, text, [end - start for start, end in spans], rule
        )
    docs_df = spark.createDataFrame(rows, SECTIONED_SCHEMA).coalesce(2)
    counts_df = count_section_tokens(
        docs_df, vocabulary_file(BYTE_VOCABULARY), F.col("parts"), rule
    )
    assert_same_rows(counts_df.select(COUNT_COLUMNS), expected)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_line_counts_match_reference_on_edge_cases(spark, name):
    ref_tokenizer = Tokenizer.from_file(vocabulary_file(name))
    rows = [*edge_case_rows(), (1, "a\n\n\nb\n")]
    expected = []
    for doc_id, text in rows:
        *terminated_lines, last_line = (text or "").split("\n")
        lengths = [len(line) + 1 for line in terminated_lines] + [
            len(last_line)
        ] * bool(last_line or not terminated_lines)
        expected += expected_section_counts(
            ref_tokenizer, doc_id, text or "", lengths, "majority"
        )
    counts_df = count_section_tokens(
        with_conflicting_columns(create_docs_df(spark, rows)), vocabulary_file(name)
    )
    assert_same_rows(counts_df.select(COUNT_COLUMNS), expected)


def test_handles_gaps_overlaps_and_invalid_sections(spark):
    sections = [
        ("b", 6, 99),
        ("a", 3, 7),
        None,
        ("open", None, 2),
        ("inside", 4, 5),
        ("backwards", 2, 1),
    ]
    docs_df = spark.createDataFrame(
        [(1, "one two three", sections), (2, "one", None), (3, None, sections)],
        SECTIONED_SCHEMA,
    )
    counts_df = count_section_tokens(
        docs_df.coalesce(1), vocabulary_file(BYTE_VOCABULARY), F.col("parts")
    )
    assert_same_rows(
        counts_df.select("doc_id", "section", "char_start", "char_end", "n_tokens"),
        [
            (1, None, 0, 3, 1),
            (1, "a", 3, 7, 1),
            (1, "b", 7, 13, 1),
            (2, None, 0, 3, 1),
            (3, None, 0, 0, 0),
        ],
    )


def test_fields_are_tokenized_as_one_text(spark):
    records_df = spark.createDataFrame(
        [(1, "Data analyst", "We pay well")], "doc_id int, title string, body string"
    )
    counts_df = count_field_tokens(
        records_df.coalesce(1), ["title", "body"], vocabulary_file(BYTE_VOCABULARY), " "
    )
    expected = [("title", 2, 0), (None, 0, 0), ("body", 3, 1)]
    assert_same_rows(counts_df.select("section", "n_tokens", "n_crossing"), expected)


def test_empty_input(spark):
    assert count_section_tokens(
        create_docs_df(spark, []), vocabulary_file(BYTE_VOCABULARY)
    ).isEmpty()
