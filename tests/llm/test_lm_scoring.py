"""Tests for HMM forward-backward and token counts against brute-force references, and for held-out accuracy."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from wagelens.errors import MissingInputError
from wagelens.llm import arrays, hmm
from wagelens.llm.lm_scoring import (
    LanguageModel,
    LanguageModelSettings,
    baum_welch_step,
    score_documents,
)
from wagelens.operators import lookup

SEQUENCES = [[0, 1, 2, 3, 1, 0, 2], [3], [1, 1], [2, 0, 3, 3, 1, 2], [0, 0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = arrays.lengths_to_offsets([len(seq) for seq in SEQUENCES])


def random_model():
    rng = np.random.default_rng(1)
    return hmm.Model.estimated(
        hmm.Counts(rng.random(3), rng.random((3, 3)), rng.random((3, 4)))
    )


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_forward_backward_matches_sum_over_all_paths(segment, monkeypatch):
    monkeypatch.setattr(hmm, "LONGEST_UNCUT", segment + 1)
    monkeypatch.setattr(hmm, "SEGMENT_SYMBOLS", segment)
    monkeypatch.setattr(hmm, "_SYMBOLS_PER_PASS", 14)
    model = random_model()
    log_likelihoods = []
    counts = hmm.Counts(*map(np.zeros_like, model))
    for symbols in SEQUENCES:
        paths = [np.array(path) for path in product(range(3), repeat=len(symbols))]
        path_indices = [
            (path[:1], (path[:-1], path[1:]), (path, symbols)) for path in paths
        ]
        probs = np.array(
            [
                math.prod(table[idx].prod() for table, idx in zip(model, indices))
                for indices in path_indices
            ]
        )
        log_likelihoods.append(math.log(probs.sum()))
        for indices, posterior in zip(path_indices, probs / probs.sum()):
            for table, idx in zip(counts, indices):
                np.add.at(table, idx, posterior)
    assert hmm.log_likelihoods(model, SYMBOLS, BOUNDS) == pytest.approx(log_likelihoods)
    for actual, expected in zip(hmm.expected_counts(model, SYMBOLS, BOUNDS), counts):
        assert actual == pytest.approx(expected)


def test_long_sequence_does_not_underflow_or_lose_counts():
    model = random_model()
    symbols = np.random.default_rng(2).integers(0, 4, 30_000)
    prior, expected = np.log(model.initial), None
    for symbol in symbols:
        joint = prior + np.log(model.emissions[:, symbol])
        prior = np.logaddexp.reduce(joint[:, None] + np.log(model.transitions))
        expected = np.logaddexp.reduce(joint)
    offsets = np.array([0, len(symbols)])
    assert hmm.log_likelihoods(model, symbols, offsets) == pytest.approx(
        [expected], rel=1e-10
    )
    totals = [table.sum() for table in hmm.expected_counts(model, symbols, offsets)]
    assert totals == pytest.approx([1, len(symbols) - 1, len(symbols)], rel=1e-5)


def test_distributed_baum_welch_step_matches_local_and_increases_likelihood(spark):
    df = spark.createDataFrame(
        [(np.array(seq, "<u2").tobytes(),) for seq in SEQUENCES], "symbols binary"
    )
    before = random_model()
    after = baum_welch_step(df.repartition(3), before)
    for actual, expected in zip(
        after, hmm.Model.estimated(hmm.expected_counts(before, SYMBOLS, BOUNDS))
    ):
        assert actual == pytest.approx(expected)
    assert (
        hmm.log_likelihoods(after, SYMBOLS, BOUNDS).sum()
        > hmm.log_likelihoods(before, SYMBOLS, BOUNDS).sum()
    )


def test_counts_match_brute_force_on_edge_cases_when_most_words_need_a_join(spark):
    rows = [
        (i, random_text(i, 40, vocabulary=900)) for i in range(60)
    ] + edge_case_rows(5000)
    tokenized = [[*words(ascii_lower(text)), None] for _, text in rows]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized, held_out)
    ]
    settings = LanguageModelSettings(
        n_states=1, iterations=0, word_symbols=10, word_classes=1, shared_words=30
    )
    scored = score_documents(
        with_conflicting_columns(create_docs_df(spark, rows)), settings=settings
    ).collect()
    assert_same_rows([tuple(row[:6]) for row in scored], expected)
    # With one state and one class, the untrained model reduces to the smoothed unigram model.
    assert [row.score for row in scored] == pytest.approx(
        [row.base_score for row in scored], rel=1e-3
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(2)
    topics = [rng.sample(range(4), 2) for _ in range(200)]
    texts = [
        [f"t{topic}w{rng.randrange(30)}" for topic in doc_topics for _ in range(40)]
        for doc_topics in topics
    ]
    texts += [rng.sample(text, len(text)) for text in texts[180:]]
    docs = create_docs_df(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    scored = {
        row.doc_id: row
        for row in score_documents(docs, F.col("doc_id") >= 180).collect()
    }
    for doc_id in range(180, 200):
        assert scored[doc_id].held_out
        assert scored[doc_id].score > scored[doc_id].base_score + 10
        assert scored[doc_id].score > scored[doc_id + 20].score + 10


def test_saved_model_scores_new_corpus_with_skewed_join_key(
    spark, tmp_path, monkeypatch
):
    long_word = "x" * 100
    train_rows = [
        (i, f"{random_text(i, 40, vocabulary=200)} {long_word}") for i in range(20)
    ]
    eval_rows = [
        (i, f"{random_text(i, 20, vocabulary=400)} {long_word} unseen")
        for i in range(20, 50)
    ] + [(50, None)]
    settings = LanguageModelSettings(
        n_states=3, iterations=1, word_symbols=10, word_classes=7, shared_words=30
    )
    combined_scores = score_documents(
        create_docs_df(spark, train_rows + eval_rows), F.col("doc_id") >= 20, settings
    )
    model = LanguageModel.fit(create_docs_df(spark, train_rows), settings)
    expected = sorted(
        map(tuple, model.score(create_docs_df(spark, eval_rows)).collect())
    )
    # Training runs on differently partitioned data agree to single precision.
    held_out = sorted(combined_scores.filter("held_out").drop("held_out").collect())
    assert np.array(held_out) == pytest.approx(np.array(expected), rel=1e-7)

    with pytest.raises(MissingInputError):
        LanguageModel.load(spark, str(tmp_path))
    model.save(str(tmp_path))
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 4)
    scored = LanguageModel.load(spark, str(tmp_path)).score(
        with_conflicting_columns(create_docs_df(spark, eval_rows))
    )
    assert_same_rows([tuple(row) for row in scored.collect()], expected)


def test_empty_training_set_and_empty_input(spark):
    settings = LanguageModelSettings(iterations=1)
    (row,) = score_documents(
        create_docs_df(spark, [(200, "a b")]), F.lit(True), settings
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and math.isfinite(row.score)
    assert score_documents(create_docs_df(spark, []), settings=settings).isEmpty()
