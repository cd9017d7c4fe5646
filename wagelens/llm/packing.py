"""Pack tokenized documents into fixed-length sequences with little padding.

Texts are tokenized once and materialized as chunks. Only the histogram of chunk lengths is collected, and the plan
built from it assigns the n-th chunk of each length to a slot. A chunk's rank n is its index within its task plus the
counts from preceding tasks, so even a very common length is never shuffled to a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.llm import arrays, documents, packing_plan, tasks, tokenizer
from wagelens.operators.lookup import LookupTable
from wagelens.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task int, number bigint"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048, depth: int = 3
) -> DataFrame:
    """Pack every document's tokens, terminated by ``end_id``, into sequences of at most ``window`` tokens.

    ``vocabulary`` is a tokenizer file, and ``depth`` is the maximum number of chunks the solver combines.
    Only documents longer than the window are split. Returns one row per chunk: ``doc_id``, ``start`` in its document,
    ``length``, ``doc_tokens``, zero-based ``sequence_id``, ``offset`` in that sequence and ``ids`` as uint32 bytes.

    A null or empty text yields only ``end_id``, and texts are never truncated. Every row is packed, including
    duplicates and rows with a null id. Chunks of equal length are assigned to slots in input order. Empty input gives
    empty output. Other columns are ignored.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be positive")
    spark = docs.sparkSession
    vocab_broadcast = tokenizer.broadcast_vocabulary(spark, vocabulary)
    chunks = materialize(
        tasks.map_batches(
            documents.select_texts(docs),
            _cut_pieces,
            _PIECES_SCHEMA,
            vocabulary=vocab_broadcast,
            end_id=end_id,
            window=window,
        )
    )
    counts = materialize(chunks.groupBy("length", "task").count())
    histogram = np.zeros(window + 1, np.int64)
    for length, n_chunks in counts.groupBy("length").sum("count").collect():
        histogram[length] = n_chunks

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    task_offsets = LookupTable.of(
        counts.select("length", "task", rank_offset.alias("before")), ["length", "task"]
    )
    ranked = task_offsets.join(chunks, ["number"]).withColumn(
        "rank", F.col("before") + F.col("number")
    )
    slots = _build_slot_table(spark, packing_plan.plan_packing(histogram, depth))
    in_slot = (F.col("first_rank") <= F.col("rank")) & (
        F.col("rank") < F.col("end_rank")
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(in_slot)
    sequence_id = F.expr("first_sequence + (rank - first_rank) div copies").alias(
        "sequence_id"
    )
    offset = F.expr("first_offset + (rank - first_rank) % copies * length").alias(
        "offset"
    )
    return assigned.select(
        "doc_id", "start", "length", "doc_tokens", sequence_id, offset, "ids"
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, ordered chunk ``doc_ids`` and ``lengths``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to the window unless ``n_tokens`` is a power of two, since those sequences can be batched as is.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.lit(np.full(window, pad_id, tokenizer.ID_TYPE).tobytes())

    def add_padding(ids: Column) -> Column:
        return F.concat(
            ids,
            F.substring(
                padding, 1, (n_padding * tokenizer.ID_TYPE.itemsize).cast("int")
            ),
        )

    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids), add_padding
        ).alias("ids"),
    )


def _cut_pieces(
    batches: tasks.Batches, vocabulary: Broadcast, end_id: int, window: int
) -> Iterator[tasks.Columns]:
    running_counts = np.zeros(window + 1, np.int64)
    for batch in tasks.slice_batches(batches):
        tokens = (
            tokenizer.worker_encoder(vocabulary.value)
            .encode(batch["text"])
            .closed_with(end_id)
        )
        doc_tokens = np.diff(tokens.bounds)
        row_indices, starts, lengths = arrays.cut(doc_tokens, window)
        counts = np.bincount(lengths, minlength=window + 1)
        local_ranks = np.empty_like(lengths)
        local_ranks[np.argsort(lengths, kind="stable")] = arrays.concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[row_indices],
            "ids": arrays.to_binary_array(
                tokens.ids, arrays.lengths_to_offsets(lengths)
            ),
            "task": np.full(len(row_indices), TaskContext.get().partitionId()),
            "number": local_ranks,
        }


def _build_slot_table(
    spark: SparkSession, patterns: list[packing_plan.PackingPattern]
) -> DataFrame:
    """Map each pattern slot to the range of chunk ranks that fill it. The table size is bounded by the window."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.slots:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pattern.repeats
            rows.append(
                (length, first_rank, next_rank[length], copies, first_sequence, offset)
            )
            offset += length * copies
        first_sequence += pattern.repeats
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            names=_SLOT_COLUMNS,
        )
    )
