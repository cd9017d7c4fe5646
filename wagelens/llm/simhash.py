"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Fingerprints are deduplicated before the search. To distribute the trie, the bits are split into ``max_distance + 1``
blocks, so every near-duplicate pair matches exactly on at least one block. There is one trie per block, which reads
that block first and requires an exact match on it. The subtrees below are then independent, and tasks self-join each
one. Oversized subtrees are split the same way on their remaining bits, which bounds task size without losing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import arrays, documents, tasks, trie_join
from wagelens.llm.components import connected_components
from wagelens.llm.documents import KEY_COLUMNS
from wagelens.operators.lookup import LookupTable, salted_join
from wagelens.sources.scratch import materialize

HASH_SEED = 42
# Maximum number of fingerprints in a subtree joined by a single task.
SUBTREE_LEAVES = 2048

_FINGERPRINTS_SCHEMA = (
    "doc_id bigint, key_id bigint, key_hash bigint, fingerprint bigint"
)
_SUBTREE_KEYS = ("mask", "prefix")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id``, the smallest id in its group.

    A fingerprint bit is set if it is set in over half of the hashes of the text's ASCII-lowercased word shingles.
    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.

    A text with fewer words than a shingle is one shingle. Null, empty and blank texts have fingerprint 0 and are
    grouped like any other. Texts are never truncated, and a tied bit is 0. Duplicate rows are preserved. A null id
    is never the smallest, so a group with only null ids has a null ``component_id``. Empty input returns empty
    output. Other columns are ignored.
    """
    labelled = _label_components(docs, shingle_words, max_distance)
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return salted_join(labelled, component_ids, ["label"], KEY_COLUMNS).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each group of ``near_duplicate_groups``, with all its columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    row_counts = (
        _label_components(docs, shingle_words, max_distance)
        .groupBy("label", "doc_id", *KEY_COLUMNS)
        .count()
    )
    first = F.min(
        F.struct(F.col("doc_id").isNull().alias("has_no_id"), *KEY_COLUMNS, "count")
    ).alias("first")
    representatives = materialize(
        row_counts.groupBy("label").agg(first).select("first.*")
    )
    duplicate_keys = representatives.filter("count > 1").select(*KEY_COLUMNS)
    rows = documents.standardize_columns(docs)
    deduped = rows.join(
        representatives.filter("count = 1").select(*KEY_COLUMNS).hint("shuffle_hash"),
        list(KEY_COLUMNS),
        "left_semi",
    )
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            documents.join_findings(rows, duplicate_keys, "left_semi").dropDuplicates(
                list(KEY_COLUMNS)
            )
        )
    return documents.restore_columns(deduped, docs)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute unsigned SimHash fingerprints. ``texts`` must not contain nulls."""
    words, bounds = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row = arrays.parent_indices(n_shingles)
    shingles = arrays.NGrams(words).at(
        arrays.concat_ranges(bounds[:-1], n_shingles),
        np.minimum(n_words, shingle_words)[row],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(row)
    )
    bit_counts = [
        np.bincount(row * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<u8")
        .ravel()
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a sparse edge list ``a``, ``b`` with the same connected components as all near-duplicate pairs."""
    leaves = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.lit(0).cast("long"))
    )
    small_subtrees = []
    while True:
        masked = leaves.select(
            "fingerprint",
            F.explode(_extend_mask(F.col("mask"), max_distance)).alias("mask"),
        )
        leaves = materialize(masked).withColumn(
            "prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = leaves.groupBy(*_SUBTREE_KEYS).count()
        is_splittable = 64 - F.bit_count("mask") > max_distance
        oversized = LookupTable.of(
            sizes.filter((F.col("count") > SUBTREE_LEAVES) & is_splittable).drop(
                "count"
            ),
            _SUBTREE_KEYS,
        )
        if not oversized.n_bytes:
            break
        small_subtrees.append(oversized.join(leaves, ["fingerprint"], "left_anti"))
        leaves = oversized.join(leaves, ["fingerprint"], "left_semi")
    partitioned = reduce(DataFrame.unionByName, small_subtrees, leaves).repartition(
        *_SUBTREE_KEYS
    )
    unsigned_order = [F.col("fingerprint") < 0, "fingerprint"]
    sorted_leaves = partitioned.sortWithinPartitions(*_SUBTREE_KEYS, *unsigned_order)
    return tasks.map_batches(
        sorted_leaves, _join_subtrees, "a bigint, b bigint", budget=max_distance
    )


def _label_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and connected component label."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 15")
    rows = documents.select_texts(docs, *KEY_COLUMNS)
    fingerprints = materialize(
        tasks.map_batches(
            rows, _fingerprint, _FINGERPRINTS_SCHEMA, shingle_words=shingle_words
        )
    )
    labels = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = salted_join(fingerprints, labels, ["fingerprint"], KEY_COLUMNS, "left")
    return materialize(joined.withColumn("label", F.coalesce("label", "fingerprint")))


def _extend_mask(mask: Column, max_distance: int) -> Column:
    """Split the unset bits round-robin into ``max_distance + 1`` blocks and return one extended mask per block."""
    bits = F.lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))

    def add_block(unset: Column, block: Column) -> Column:
        block_bits = F.filter(unset, lambda _, i: i % (max_distance + 1) == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    blocks = F.sequence(F.lit(0), F.lit(max_distance))
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return documents.let(
        unset_bits,
        lambda unset: F.transform(blocks, lambda block: add_block(unset, block)),
    )


def _fingerprint(batches: tasks.Batches, shingle_words: int) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        fingerprints = compute_fingerprints(batch["text"], shingle_words).view(np.int64)
        yield tasks.select_columns(batch, ["doc_id", *KEY_COLUMNS]) | {
            "fingerprint": fingerprints
        }


def _join_subtrees(batches: tasks.Batches, budget: int) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_group(batches, _SUBTREE_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        subtree_starts = arrays.run_starts(
            *(batch[name].to_numpy() for name in _SUBTREE_KEYS)
        )
        labels = fingerprints[
            trie_join.label_components(
                fingerprints.view(np.uint64), subtree_starts, budget
            )
        ]
        yield {
            "a": labels[labels != fingerprints],
            "b": fingerprints[labels != fingerprints],
        }
