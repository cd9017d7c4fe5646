"""Write and read a corpus as shards of Simple-8b encoded token ids.

Tasks write shards directly to shared storage under names unique to each attempt. A Parquet manifest, committed by
Spark, lists only the files from successful attempts, so readers never see partial output from a lost executor.
The location must be accessible to both Spark and ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm import arrays, documents, tasks, tokenizer
from wagelens.llm.token_shards import ShardReader, ShardWriter
from wagelens.operators.ordering import with_running_totals
from wagelens.sources import folders
from wagelens.sources.scratch import materialize_with_metrics
from wagelens.sources.versions import Versions

_KIND = "token files"
_WRITTEN_FILES_SCHEMA = (
    "range_no int, file_no int, file string, n_docs bigint, n_ids bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    ids_per_file: int = 1 << 28,
) -> None:
    """Encode each text with the tokenizer file ``vocabulary``, append ``end_id`` and write in ``doc_id`` order.

    Documents never span files, and a file is closed once it reaches ``ids_per_file`` ids. The previous version at
    ``path`` stays readable until the new one is committed.

    A null or empty text is stored as just ``end_id``, and texts are never truncated. All rows are written, including
    duplicates. Rows with the same id are ordered by a hash of their text, and null ids sort last. Empty input
    produces an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    output = Versions(spark, path, _KIND)
    shards = output.new_part("shards")
    manifest = output.new_part("listing")
    sort_keys = [F.asc_nulls_last("doc_id"), "key_hash"]
    sorted_df = (
        documents.select_texts(docs, "key_hash")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_df = tasks.map_batches(
        sorted_df,
        _write_shards,
        _WRITTEN_FILES_SCHEMA,
        folder=folders.qualify_path(spark, output.location(shards)),
        vocabulary=tokenizer.broadcast_vocabulary(spark, vocabulary),
        end_id=end_id,
        ids_per_file=ids_per_file,
    )
    files_df, metrics = materialize_with_metrics(written_df, n_files=F.count("*"))
    offsets_df = with_running_totals(
        files_df, {"stop": F.col("n_ids")}, ["range_no", "file_no"]
    )
    start = (F.col("stop") - F.col("n_ids")).alias("start")
    offsets_df.select("file", start, "n_docs", "n_ids").write.parquet(
        output.location(manifest)
    )
    output.commit(
        {"shards": shards, "listing": manifest, "n_files": metrics["n_files"]},
        [shards, manifest],
    )


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file: ``file`` (full path), ``start`` (global token offset), ``n_docs`` and ``n_ids``."""
    output = Versions(spark, path, _KIND)
    state = output.require()
    shard_dir = folders.qualify_path(spark, output.location(state["shards"]))
    manifest_df = spark.read.parquet(output.location(state["listing"]))
    partitioned_df = manifest_df.repartitionByRange(max(state["n_files"], 1), "start")
    return partitioned_df.withColumn("file", F.concat(F.lit(f"{shard_dir}/"), "file"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` as uint32 bytes."""
    return tasks.map_batches(
        list_token_files(spark, path), _read_shards, _DOCUMENTS_SCHEMA
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shards(
    batches: tasks.Batches,
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    ids_per_file: int,
) -> Iterator[tasks.Columns]:
    partition_id = TaskContext.get().partitionId()
    slices = tasks.slice_batches(batches)
    file_system, root = resolve_file_system(folder)
    for file_no, first_batch in enumerate(slices):
        name = f"{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex}.s8b"
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{name}") as file:
            shard = ShardWriter(file)
            for batch in chain([first_batch], slices):
                tokens = (
                    tokenizer.worker_encoder(vocabulary.value)
                    .encode(batch["text"])
                    .closed_with(end_id)
                )
                shard.add(batch["doc_id"], tokens.ids, tokens.bounds)
                if shard.n_ids >= ids_per_file:
                    break
            shard.finish()
        row = {
            "range_no": partition_id,
            "file_no": file_no,
            "file": name,
            "n_docs": shard.n_docs,
            "n_ids": shard.n_ids,
        }
        yield {column: [value] for column, value in row.items()}


def _read_shards(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = resolve_file_system(entry["file"])
        with file_system.open_input_file(path) as file:
            shard = ShardReader(file)
            for chunk in arrays.chunk_by_size(np.diff(shard.bounds), _IDS_PER_READ):
                offsets = shard.bounds[chunk.start : chunk.stop + 1]
                yield {
                    "doc_id": shard.doc_ids[chunk],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_binary_array(
                        shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
