"""Substring deduplication: remove long passages found in an earlier document, using relative Lempel-Ziv parsing.

Each document is factored against all documents with a smaller id. That reference is far too large for one index,
so it is split into blocks and partitioned by anchor (see ``anchors``). Only blocks with the same anchor can share a
window, so parsing a block against those alone still finds every long factor. Hashes are used only for partitioning;
factors come from comparing the words themselves. A block's text is never shuffled if its anchor occurs in no other
document.

An anchor shared by too many documents is split into shards to limit skew. Windows unmatched in one shard may still
have a source in another, so they are parsed again with the whole window as the anchor, until no anchor is skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import anchors, arrays, documents, rlz, tasks
from wagelens.llm.documents import KEY_COLUMNS, let
from wagelens.operators.lookup import salted_join
from wagelens.sources.scratch import materialize, materialize_with_metrics

# N-grams of this length are rarely shared by chance, but are short enough to anchor long runs of windows.
ANCHOR_WORDS = 8
# Target number of documents in each shard of an anchor.
DOCS_PER_SHARD = 512

# A passage is a document or a span of one, identified by its document key and starting word offset.
_PASSAGE_KEY = (*KEY_COLUMNS, "start")
_POSITION_SCHEMA = "key_id bigint, key_hash bigint, start int"
_ANCHORS_SCHEMA = f"{_POSITION_SCHEMA}, block_no int, anchor bigint"
_BLOCKS_SCHEMA = f"{_POSITION_SCHEMA}, anchor bigint, n_shards int, text string"
# Each row holds either a factor or the text of a passage that must be parsed again.
_PARSED_SCHEMA = (
    f"{_POSITION_SCHEMA}, end int, source_doc_id bigint, source_start int, text string"
)


def dedup_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Every row is returned with the remaining ``text``, the removed ``spans`` as zero-based, end-exclusive word offsets
    ``(start, end)``, and ``n_removed``. Runs are matched on the input. Remaining words keep their trailing whitespace.

    Null texts and texts shorter than the window are unchanged. Texts are parsed in full regardless of length. Rows
    with the same id, identical or not, are not deduplicated against each other. A row with a null id has no place in
    the ordering, so it is neither modified nor used as a source. Empty input returns empty output. Other columns
    pass through unless their name collides with a result column.
    """
    sorted_factors = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "factors"
    )
    spans = (
        _compute_factors(docs, window)
        .groupBy(*KEY_COLUMNS)
        .agg(sorted_factors)
        .select(*KEY_COLUMNS, _merge_spans(F.col("factors")).alias("spans"))
    )
    rows = documents.join_findings(documents.standardize_columns(docs), spans)
    removed_spans = F.coalesce("spans", F.array())
    results = {
        "text": F.when(F.col("spans").isNull(), F.col("text")).otherwise(
            _remove_spans(F.col("text"), F.col("spans"))
        ),
        "spans": removed_spans,
        "n_removed": F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
    }
    return documents.restore_columns(
        rows.withColumns(results), docs, ["spans", "n_removed"]
    )


def find_long_factors(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the factors that ``dedup_substrings`` removes, which may overlap.

    Words ``start`` to ``end`` of ``doc_id`` match ``source_doc_id`` at offset ``source_start``.
    """
    factors = _compute_factors(docs, window)
    return factors.select(
        F.col("key_id").alias("doc_id"), "start", "end", "source_doc_id", "source_start"
    )


def _compute_factors(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    docs_with_ids = documents.select_texts(docs, *KEY_COLUMNS).filter(
        F.col("doc_id").isNotNull()
    )
    passages = docs_with_ids.select(*KEY_COLUMNS, F.lit(0).alias("start"), "text")
    factors = []
    for attempt in count():
        cutting = {
            "window": window,
            "anchor_words": window if attempt else min(ANCHOR_WORDS, window),
        }
        shard = F.pmod(F.xxhash64(F.lit(attempt), "key_id"), "n_shards")
        partitioned = (
            _find_shared_blocks(passages, cutting)
            .withColumn("shard", shard)
            .repartition("anchor", "shard")
        )
        sorted_blocks = partitioned.sortWithinPartitions(
            "anchor", "shard", *_PASSAGE_KEY
        )
        parsed, metrics = materialize_with_metrics(
            tasks.map_batches(
                sorted_blocks, _parse_blocks, _PARSED_SCHEMA, window=window
            ),
            n_open=F.count("text"),
        )
        factors.append(parsed.filter(F.col("text").isNull()))
        if not metrics["n_open"]:
            return reduce(DataFrame.union, factors)
        passages = parsed.filter(F.col("text").isNotNull()).select(
            *_PASSAGE_KEY, "text"
        )


def _find_shared_blocks(passages: DataFrame, cutting: dict[str, int]) -> DataFrame:
    """Return the blocks whose anchor occurs in multiple documents, with their text."""
    index = materialize(
        tasks.map_batches(passages, _list_anchors, _ANCHORS_SCHEMA, **cutting)
    )
    shared_anchors = (
        index.groupBy("anchor")
        .agg(F.count_distinct("key_id").alias("n_docs"))
        .filter("n_docs > 1")
    )
    n_shards = F.ceil(F.col("n_docs") / DOCS_PER_SHARD).cast("int")
    shard_counts = materialize(
        shared_anchors.select("anchor", n_shards.alias("n_shards"))
    )
    blocks = F.sort_array(F.collect_set(F.struct("block_no", "n_shards"))).alias(
        "blocks"
    )
    shared_blocks = (
        salted_join(index, shard_counts, ["anchor"], KEY_COLUMNS)
        .groupBy(*_PASSAGE_KEY)
        .agg(blocks)
    )
    blocks_per_passage = shared_blocks.select(
        *_PASSAGE_KEY, "blocks.block_no", "blocks.n_shards"
    )
    candidate_passages = documents.join_findings(
        passages, blocks_per_passage, "inner", _PASSAGE_KEY
    )
    return tasks.map_batches(
        candidate_passages, _copy_blocks, _BLOCKS_SCHEMA, **cutting
    )


def _list_anchors(batches: tasks.Batches, **cutting: int) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        blocks = anchors.split_into_blocks(
            *arrays.split_words(batch["text"]), **cutting
        )
        block_numbers = arrays.concat_ranges(0, np.bincount(blocks.row))
        yield tasks.select_columns(batch, _PASSAGE_KEY, blocks.row) | {
            "block_no": block_numbers,
            "anchor": blocks.anchor,
        }


def _copy_blocks(batches: tasks.Batches, **cutting: int) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        words, bounds = arrays.split_words(batch["text"])
        blocks, ngrams = anchors.split_into_blocks(
            words, bounds, **cutting
        ), arrays.NGrams(words)
        rows = arrays.parent_indices(batch["block_no"].value_lengths().to_numpy())
        block_indices = (
            np.searchsorted(blocks.row, rows) + batch["block_no"].flatten().to_numpy()
        )
        for chunk in arrays.chunk_by_size(blocks.length[block_indices], len(words)):
            row, start, length, anchor = (
                field[block_indices[chunk]] for field in blocks
            )
            yield tasks.select_columns(batch, KEY_COLUMNS, row) | {
                "start": batch["start"].to_numpy()[row] + start,
                "anchor": anchor,
                "n_shards": batch["n_shards"].flatten()[chunk],
                "text": list(ngrams.at(bounds[row] + start, length)),
            }


def _parse_blocks(batches: tasks.Batches, window: int) -> Iterator[tasks.Columns]:
    deduped = tasks.drop_consecutive_duplicates(
        tasks.slice_batches(batches), _PASSAGE_KEY
    )
    for batch in tasks.rebatch_by_group(deduped, ["anchor", "shard"]):
        words, bounds = arrays.split_words(batch["text"])
        factors, unmatched = _parse_shards(batch, words, bounds, window)
        block_starts = batch["start"].to_numpy()

        row, start, end, source, source_start = (
            np.array(factors, np.int64).reshape(-1, 5).T
        )
        yield tasks.select_columns(batch, KEY_COLUMNS, row) | {
            "start": block_starts[row] + start,
            "end": block_starts[row] + end,
            "source_doc_id": batch["key_id"].to_numpy()[source],
            "source_start": block_starts[source] + source_start,
            "text": pa.nulls(len(row)),
        }
        row, start, end = np.array(unmatched, np.int64).reshape(-1, 3).T
        yield tasks.select_columns(batch, KEY_COLUMNS, row) | {
            "start": block_starts[row] + start,
            **dict.fromkeys(
                ["end", "source_doc_id", "source_start"], pa.nulls(len(row))
            ),
            "text": list(arrays.NGrams(words).at(bounds[row] + start, end - start)),
        }


def _parse_shards(
    batch: pa.RecordBatch, words: pa.Array, bounds: np.ndarray, window: int
) -> tuple[list, list]:
    """Factor each block against the blocks of earlier documents in the same shard.

    Returns the factors, each prefixed with its block's row index, and the unmatched spans ``(row, start, end)`` of
    anchors that have multiple shards.
    """
    encoded = pc.dictionary_encode(words).indices.to_numpy().tobytes()
    byte_offsets = (bounds * rlz.WORD_BYTES).tolist()
    blocks = [encoded[first:end] for first, end in zip(byte_offsets, byte_offsets[1:])]
    doc_ids = batch["key_id"].to_numpy().tolist()
    n_shards = batch["n_shards"].to_numpy().tolist()
    shard_starts = arrays.run_starts(
        batch["anchor"].to_numpy(), batch["shard"].to_numpy()
    ).tolist()
    factors, unmatched = [], []
    for first, end in zip(shard_starts, [*shard_starts[1:], batch.num_rows]):
        reference = rlz.Reference(window)
        previous_rows = []
        for _, rows in groupby(range(first, end), doc_ids.__getitem__):
            for row in previous_rows:
                reference.add(blocks[row], row)
            for row in (previous_rows := list(rows)):
                matches = list(reference.parse(blocks[row]))
                factors += [(row, *factor) for factor in matches]
                if n_shards[row] > 1:
                    starts = [0, *(factor.end - window + 1 for factor in matches)]
                    ends = [
                        *(factor.start + window - 1 for factor in matches),
                        len(blocks[row]) // rlz.WORD_BYTES,
                    ]
                    unmatched += [
                        (row, start, stop)
                        for start, stop in zip(starts, ends)
                        if stop - start >= window
                    ]
    return factors, unmatched


def _merge_spans(factors: Column) -> Column:
    """Merge sorted factors into disjoint spans. Factors never nest, as each has its own first and last window."""
    starts = F.filter(
        factors, lambda factor, i: (i == 0) | (factor.start > F.get(factors, i - 1).end)
    ).start
    ends = F.filter(
        factors,
        lambda factor, i: F.coalesce(
            factor.end < F.get(factors, i + 1).start, F.lit(True)
        ),
    ).end
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"{documents.WORD_PATTERN}{documents.SPACE_PATTERN}*"), 0
    )
    return F.array_join(let(words_with_whitespace, get_remaining_words), "")
