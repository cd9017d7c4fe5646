"""Tests for block-max WAND against exhaustive BM25, and for leak detection on contaminated and clean documents."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from wagelens.llm import arrays, bm25, decontamination, queries, tasks
from wagelens.llm.decontamination import drop_contaminated, find_leaks

# Synthetic benchmark items.
QUESTION = random_text("question", 45)
ANSWER = random_text("answer", 30)
CHINESE_QUESTION = "南京的数据分析师平均月薪是多少？"
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, CHINESE_QUESTION, "一万五千元。"),
    (3, None, None),
    (4, "One", ""),
]
ITEMS += [(10 + i, random_text(f"other {i}", 20), "yes") for i in range(30)]
ITEM_SCHEMA = "item_id int, question string, answer string"


def brute_force_bm25_scores(entries, query):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        yield sum(weight for term, weight in weights.items() if term in query) / sum(
            weights.values()
        )


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.7, 1.0])
def test_wand_returns_exactly_the_entries_above_the_threshold(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_CELLS_PER_STEP", 2000)
    rng = np.random.default_rng(1)
    entries = [(rng.zipf(1.3, rng.integers(1, 14)) % 300).tolist() for _ in range(203)]
    query_terms = [
        set((rng.zipf(1.3, rng.integers(0, 60)) % 300).tolist()) for _ in range(60)
    ] + [set(entries[-1])]

    def flatten(rows):
        return np.array(
            [term for row in rows for term in row]
        ), arrays.lengths_to_offsets([len(row) for row in rows])

    hits = bm25.BM25Index(*flatten(entries), 300).search(
        *flatten(query_terms), threshold
    )
    scores = (
        (i, *scored)
        for i, query in enumerate(query_terms)
        for scored in enumerate(brute_force_bm25_scores(entries, query))
    )
    assert_same_rows(
        list(zip(*(arr.tolist() for arr in hits))),
        [row for row in scores if row[2] > threshold - 1e-9],
    )


def test_detects_injected_leaks_across_shards_without_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 3000)
    item = f"{QUESTION} {ANSWER}"
    edited_item = " ".join(
        "edit" if i % 12 == 6 else word for i, word in enumerate(item.split())
    )
    contaminated = [
        (i, f"{random_text(i, i)} {item} {random_text(-i, 50)}", 1, "full")
        for i in range(0, 66, 13)
    ] + [
        (101, f"{random_text('far', 40_000)} {item}", 1, "full"),
        (102, "“" + item.upper().replace(" ", " —\n") + "”", 1, "full"),
        (103, edited_item, 1, "full"),
        (104, f"{random_text(1, 20)} {QUESTION}", 1, "question"),
        (105, f"{ANSWER} {random_text(1, 20)}", 1, "answer"),
        (106, f"有人问:{CHINESE_QUESTION}一万五千元左右", 2, "full"),
        (108, " ".join([random_text(1, 20), *item.split()[3:18]]), 1, "excerpt"),
        (None, item, 1, "full"),
        *[(107, item, 1, "full")] * 2,
    ]
    clean = [
        (200, " ".join(sorted(item.split()))),
        (201, " ".join(item.split()[:9])),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [row[:2] for row in contaminated] + clean)
    )
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    leaks = find_leaks(docs, items).select("doc_id", "item_id", "leak")
    assert_same_rows(
        leaks,
        [
            (doc_id, item_id, leak_type)
            for doc_id, _, item_id, leak_type in contaminated
        ],
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), clean)


def test_detects_excerpt_at_every_offset_of_long_item(spark):
    # Synthetic items. Words that repeat or have a high document frequency give an excerpt a very low score.
    common = random_text("common", 14)
    texts = [
        random_text("long item", 96),
        f"{random_text(1, 25)} {common} {random_text(2, 20)} {'la ' * 13}{random_text(3, 25)}",
    ]
    texts += [
        " ".join(
            [*np.random.default_rng(i).permutation(common.split()), random_text(-i, 9)]
        )
        for i in range(4, 24)
    ]

    def get_ngrams(text, n_words):
        words = text.replace(".", "").split()
        return [
            " ".join(words[start : start + n_words])
            for start in range(len(words) - n_words + 1)
        ]

    def has_13_word_overlap(text, item):
        ngrams = set(get_ngrams(text, 4))
        covered = {
            pos + offset
            for pos, ngram in enumerate(get_ngrams(item, 4))
            if ngram in ngrams
            for offset in range(4)
        }
        return any(covered.issuperset(range(start, start + 13)) for start in covered)

    excerpts = [
        excerpt
        for text in texts[:2]
        for n_words in (12, 13)
        for excerpt in get_ngrams(text, n_words)
    ]
    rows = [
        (i, f"{'before ' * (i % 70)}{excerpt}{' after' * (i % 40)}")
        for i, excerpt in enumerate(excerpts)
    ]
    leaks = [
        (i, item_id)
        for i, text in rows
        for item_id, item in enumerate(texts)
        if has_13_word_overlap(text, item)
    ]
    docs = create_docs_df(spark, rows)
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    assert all(
        i in dict(leaks)
        for i, excerpt in enumerate(excerpts)
        if len(excerpt.split()) == 13
    )
    assert_same_rows(find_leaks(docs, items).select("doc_id", "item_id"), leaks)
    assert_same_rows(
        drop_contaminated(docs, items),
        [row for row in rows if row[0] not in dict(leaks)],
    )


def test_short_field_near_rest_of_item_counts_as_full_leak(spark):
    # Synthetic quiz items and documents.
    capital_question = "What is the capital city of France?"
    choice_question = "Is Oslo or Bergen the larger city?"
    quiz = [
        (1, capital_question, "Paris"),
        (2, choice_question, "Oslo"),
        (3, "Who wrote Emma?", "Jane Austen"),
        (4, "Two?", "Yes"),
    ]
    quiz += [
        (5, "Define osmosis", "Water passing through a membrane"),
        (6, "What is the city?", "Rio de Janeiro"),
    ]
    contaminated = [
        (1, f"{capital_question} Answer: Paris"),
        (1, f"Paris, of course. {capital_question}"),
        (2, f"{choice_question} Answer: Oslo"),
        (3, "Q: Who wrote Emma? A: Jane Austen"),
        (5, "Define osmosis. Answer: water passing through a membrane"),
        *[
            (
                6,
                f"{random_text(i, i)} What is the city? {random_text(-i, 32)} Rio de Janeiro",
            )
            for i in range(64)
        ],
    ]
    clean = [
        capital_question,
        choice_question,
        f"{capital_question} Answer: Lyon",
        f"{capital_question} {random_text(1, 33)} Paris",
        "Two? Yes",
    ]
    clean += [
        "What is the capital city of Spain? Not Paris",
        "Who wrote Emma? Not Jane Eyre",
    ]
    docs = create_docs_df(
        spark, list(enumerate([text for _, text in contaminated] + clean))
    )
    items = spark.createDataFrame(quiz, ITEM_SCHEMA)
    leaks = find_leaks(docs, items).drop("bm25_score")
    assert_same_rows(
        leaks,
        [(i, item_id, 1.0, 1.0, "full") for i, (item_id, _) in enumerate(contaminated)],
    )
    assert_same_rows(
        drop_contaminated(docs, items).select("text"), [(text,) for text in clean]
    )


def test_sharding_does_not_affect_leaks_or_scores(spark, monkeypatch):
    texts = [random_text(f"item {i}", 20 + 3 * i, vocabulary=150) for i in range(24)]
    items = spark.createDataFrame(
        [*enumerate(texts), (24, "?!"), (25, None)], "item_id int, text string"
    )
    docs = create_docs_df(
        spark,
        [(i, " ".join(text.split()[i : i + 15])) for i, text in enumerate(texts)],
        partitions=1,
    )
    unsharded_leaks = [tuple(row) for row in find_leaks(docs, items).collect()]
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2500)
    assert_same_rows(find_leaks(docs, items), unsharded_leaks)
    assert len(unsharded_leaks) == len(texts)


def test_single_shard_drops_leaks_in_one_scan_without_shuffle(spark, sample_tables):
    docs = queries.read_documents(spark, sample_tables)
    items = queries.read_benchmark(spark, sample_tables)
    decontaminated = drop_contaminated(docs, items)
    plan = physical_plan(decontaminated)
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
    assert_same_rows(
        decontaminated, docs.join(find_leaks(docs, items), "doc_id", "left_anti")
    )


def test_drops_correct_row_after_text_exceeding_slice_size(spark):
    rows = [
        (1, None),
        (2, "x" * (tasks.SLICE_BYTES + 1)),
        (3, random_text(3, 50)),
        (4, f"{QUESTION} {ANSWER}"),
        (5, ""),
    ]
    docs = (
        create_docs_df(spark, rows, partitions=1).sortWithinPartitions("doc_id").cache()
    )
    decontaminated = drop_contaminated(docs, spark.createDataFrame(ITEMS, ITEM_SCHEMA))
    assert_same_rows(decontaminated.select("doc_id"), [(1,), (2,), (3,), (5,)])
    docs.unpersist()


def test_detects_all_verbatim_items_in_sample_data(spark, sample_tables):
    docs = (
        queries.read_documents(spark, sample_tables)
        .selectExpr("doc_id", "lower(text)")
        .collect()
    )
    items = (
        queries.read_benchmark(spark, sample_tables)
        .selectExpr("item_id", "lower(text)")
        .collect()
    )
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    detected = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, sample_tables).collect()
    }
    assert verbatim and verbatim <= detected and len(detected) <= 1.2 * len(verbatim)


def test_empty_tables(spark):
    for operator in (find_leaks, drop_contaminated):
        assert operator(
            create_docs_df(spark, []), spark.createDataFrame(ITEMS, ITEM_SCHEMA)
        ).isEmpty()
    for items in ([], [(None, None)], [(1, "?!")]):
        benchmark = spark.createDataFrame(items, "item_id int, text string")
        assert find_leaks(create_docs_df(spark, [(1, QUESTION)]), benchmark).isEmpty()
        assert (
            drop_contaminated(create_docs_df(spark, [(1, QUESTION)]), benchmark).count()
            == 1
        )
