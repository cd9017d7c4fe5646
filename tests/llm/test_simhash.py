"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from wagelens.llm import simhash, trie_join
from wagelens.llm.components import connected_components


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_groups(values, max_distance=3):
    groups = {value: frozenset([value]) for value in values}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def clustered_fingerprints(seed, n, flippable_bits):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(7)))
        for _ in range(n)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(trie_join, "_PAIRS_PER_STEP", 500)
    values = clustered_fingerprints(budget, 600, range(0, 64, 3))
    batches = trie_join.find_close_pairs(
        np.array(values, np.uint64), np.array([0, 1, 200]), budget
    )
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    pairs = (*combinations(range(1, 200), 2), *combinations(range(200, len(values)), 2))
    assert actual == [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= budget
    ]


def test_splitting_large_subtrees_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE_LEAVES", 60)
    chain = [(1 << n) - 1 ^ 0xABCDEF0123456789 for n in range(0, 64, 3)]
    values = clustered_fingerprints(1, 900, range(0, 64, 2)) + chain
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint bigint"
    )
    components = {}
    for node, label in connected_components(
        simhash.build_fingerprint_edges(fingerprints_df, 3)
    ).collect():
        components.setdefault(label, set()).add(node % 2**64)
    assert set(map(frozenset, components.values())) == {
        group for group in brute_force_groups(values).values() if len(group) > 1
    }


def test_grouping_and_deduplication_match_brute_force_on_edge_cases(spark):
    base = random_text(1, 900).split()
    rows = [
        (i, " ".join(base[: 900 - 4 * i]).upper() if i % 2 else " ".join(base[4 * i :]))
        for i in range(25)
    ]
    rows += [*edge_case_rows(5000), (50, "a b c d"), (None, " ".join(base))]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = brute_force_groups(fingerprints)

    def get_min_doc_id(value):
        return min(
            (
                i
                for (i, _), doc_fingerprint in zip(rows, fingerprints)
                if doc_fingerprint in groups[value] and i is not None
            ),
            default=None,
        )

    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    expected = [
        (doc_id, to_signed_int64(value), get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert_same_rows(simhash.near_duplicate_groups(docs_df), expected)
    assert max(map(len, groups.values())) > 3

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(get_min_doc_id(min(group)),) for group in set(groups.values())],
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(create_docs_df(spark, [])).isEmpty()
