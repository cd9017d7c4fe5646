"""Tests for greedy RLZ parsing, and for substring deduplication against a brute-force window comparison."""

import random

import numpy as np

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, configured
from wagelens.llm import rlz, substring_dedup
from wagelens.llm.substring_dedup import dedup_substrings, find_long_factors
from wagelens.operators import lookup


def encode_letters(letters):
    return np.array(list(letters.encode()), np.int32).tobytes()


def reference_substring_dedup(rows, window_size):
    def build_ngrams(tokens):
        return [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(build_ngrams(words(text)), doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(build_ngrams(tokens))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {i + k for i in duplicate_starts for k in range(window_size)}
        yield doc_id, [word for i, word in enumerate(tokens) if i not in removed], len(
            removed
        )


def outcome(result_df):
    return [(row.doc_id, words(row.text), row.n_removed) for row in result_df.collect()]


def test_parse_takes_the_longest_match_and_checks_its_boundary():
    reference = rlz.Reference(4)
    for source, block in enumerate(["abcdX", "zabcdef", "defgh", "ghi"]):
        reference.add(encode_letters(block), source)
    assert list(reference.parse(encode_letters("-abcdefghi"))) == [
        rlz.Factor(1, 7, 1, 1),
        rlz.Factor(4, 9, 2, 0),
    ]


def test_matches_brute_force_on_edge_cases(spark):
    passage = random_text("shared", 120).split()
    rows = [
        (1, " ".join(passage)),
        (2, " ".join(passage[:49])),
        (3, "kept\tbefore\n" + "\n".join(passage[10:60]) + " kept\nafter"),
        (4, " ".join([*passage[:55], "edit", *passage[56:]])),
        (5, " ".join([*passage[30:55], "edit", *passage[56:90]])),
        (6, f"{random_text('own', 60)} {random_text('own', 60)}"),
        (7, " ".join(passage).upper()),
        (8, "same " * 3000),
        (9, "same " * 60),
        (None, " ".join(passage)),
        (9500, random_text("long", 30_000)[1000:]),
        *[(9501, " ".join(passage))] * 2,
        *edge_case_rows(),
    ]
    result_df = dedup_substrings(with_conflicting_columns(create_docs_df(spark, rows)))
    assert_same_rows(outcome(result_df), list(reference_substring_dedup(rows, 50)))
    third_doc = result_df.filter("doc_id = 3").first()
    assert (third_doc.text, [tuple(span) for span in third_doc.spans]) == (
        "kept\tbefore\nkept\nafter",
        [(2, 52)],
    )


def test_finds_all_duplicate_windows_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "DOCS_PER_SHARD", 12)
    monkeypatch.setattr(substring_dedup, "ANCHOR_WORDS", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    rng = random.Random(5)
    noise = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    rows = [
        (
            i * 7 % 100,
            f"{noise[i]} {'c d e f g h i j k l m n o p' * (i % 2)} {noise[-i]}",
        )
        for i in range(100)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            outcome(dedup_substrings(create_docs_df(spark, rows), window=11)),
            list(reference_substring_dedup(rows, 11)),
        )


def test_factors_reference_matching_words_in_an_earlier_document(spark):
    texts = {
        i: f"{random_text(i, 10 * i)} {random_text('shared', 90)}" for i in range(4)
    }
    factors = find_long_factors(create_docs_df(spark, texts.items())).collect()
    assert {factor.doc_id for factor in factors} == {1, 2, 3}
    for doc_id, start, end, source, source_start in factors:
        assert source < doc_id and end - start >= 50
        assert (
            words(texts[doc_id])[start:end]
            == words(texts[source])[source_start : source_start + end - start]
        )


def test_empty_input_and_null_text(spark):
    assert dedup_substrings(create_docs_df(spark, [])).isEmpty()
    assert outcome(dedup_substrings(create_docs_df(spark, [(1, None)]))) == [(1, [], 0)]
