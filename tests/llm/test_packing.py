"""Tests for sequence packing: solver optimality, packing plan invariants and lossless round trips."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from wagelens.llm import packing_plan
from wagelens.llm.packing import assemble_sequences, pack_documents
from wagelens.llm.queries import WORD_VOCABULARY
from wagelens.llm.tokenizer import vocabulary_file
from wagelens.operators import lookup


def length_histogram(lengths, window=2048):
    return np.bincount(np.asarray(lengths, int), minlength=window + 1)


WEB_LENGTH_HISTOGRAM = length_histogram(
    np.random.default_rng(1).lognormal(6.3, 1, 50_000) % 2048 + 1
)


def test_integer_partitions_sum_to_total():
    assert list(packing_plan.integer_partitions(5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.integers(0, 100, 12).astype(float)
    solution = packing_plan.nnls(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


def test_solver_uses_fewer_sequences_than_best_fit():
    histogram = length_histogram([4] * 600 + [3] * 1200, window=10)
    assert packing_plan.plan_packing(histogram) == [
        packing_plan.PackingPattern(((4, 1), (3, 1), (3, 1)), 600)
    ]
    assert (
        sum(pattern.repeats for pattern in packing_plan.pack_best_fit([], histogram))
        == 700
    )


@pytest.mark.parametrize(
    "histogram",
    [
        WEB_LENGTH_HISTOGRAM,
        WEB_LENGTH_HISTOGRAM * 10**7,
        length_histogram([1] * 10**6),
        length_histogram(range(1, 1002), window=1001),
    ],
)
def test_plan_uses_every_piece_once_with_little_padding(histogram):
    patterns = packing_plan.plan_packing(histogram)
    packed_counts = np.zeros_like(histogram)
    window = len(histogram) - 1
    for pattern in patterns:
        assert pattern.filled <= window
        for length, count in pattern.slots:
            packed_counts[length] += count * pattern.repeats
    assert (packed_counts == histogram).all() and len(patterns) < 3 * window
    assert histogram @ np.arange(window + 1) > 0.99 * window * sum(
        pattern.repeats for pattern in patterns
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    rows = (
        [(i, random_text(i, i % 40)) for i in range(120)]
        + edge_case_rows(3000)
        + [(200, "a " * 63)]
    )
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    vocab_path = vocabulary_file(WORD_VOCABULARY)
    packed = pack_documents(docs, vocab_path, end_id=1, window=64)
    pieces = packed.orderBy("sequence_id", "offset").collect()
    assembled = assemble_sequences(packed, pad_id=7, window=64).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    sequence_lengths = Counter()
    actual_pieces = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        actual_pieces[piece.doc_id, piece.start, piece.doc_tokens, tuple(ids)] += 1
    tokenizer = Tokenizer.from_file(vocab_path)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert actual_pieces == Counter(
        (doc_id, pos, len(ids), tuple(ids[pos : pos + 64]))
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 64)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, n_tokens in sequence_lengths.items():
        assert sequences[sequence_id][n_tokens:] == [7] * (64 - n_tokens) * (
            n_tokens.bit_count() > 1
        )


def test_empty_input(spark):
    assert pack_documents(
        create_docs_df(spark, []), vocabulary_file(WORD_VOCABULARY), end_id=1
    ).isEmpty()
