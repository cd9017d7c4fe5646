"""Repartitioning helpers for workloads where Spark's sizing of tasks by input bytes gives too little parallelism."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.lookup import MAX_SALTED_KEYS
from wagelens.sources.scratch import materialize_with_metrics

# A text value is a hot key if its rows exceed this fraction of the advisory partition size.
HOT_KEY_SHARE = 0.1
# Approximate size of a shuffled row with a few short columns, excluding its text.
ROW_BYTES = 64
# Up to this many partitions, Spark writes a shuffle without buffering the rows in memory.
UNBUFFERED_PARTITIONS = 200
# Spark's advisory partition size is in compressed bytes, so a task can handle several times as much uncompressed.
UNCOMPRESSED_SIZE_FACTOR = 4


def repartition_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Materialize and repartition compute-heavy rows: up to ``rows_per_task`` per task, at least one task per core."""
    materialized, metrics = materialize_with_metrics(df, n=F.count("*"))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return materialized.repartition(
        max(math.ceil(metrics["n"] / rows_per_task), n_cores)
    )


def repartition_by_salted_text(
    df: DataFrame, text_col: str, salt_by: str, sized_by: DataFrame
) -> DataFrame:
    """Repartition by ``text_col`` and an added ``salt`` column into bounded-size partitions, at least one per core.

    Hot keys are salted with a hash of the ``salt_by`` column to spread them across all partitions. Other keys get a
    null salt, meaning their rows are colocated. Sizes are estimated from the text column of ``sized_by``, which may be
    any superset of ``df`` that is cheaper to read; the estimates only affect partitioning.
    """
    spark, key = df.sparkSession, F.hash(text_col)
    task_bytes = _advisory_bytes(spark)
    row_sizes = sized_by.select(
        key.alias("key"), (F.octet_length(text_col) + ROW_BYTES).alias("n_bytes")
    )
    hot_key_bytes = dict(
        row_sizes.rollup("key")
        .agg(F.sum("n_bytes").alias("total"))
        .filter(F.col("total") > HOT_KEY_SHARE * task_bytes)
        .orderBy(F.desc("total"))
        .take(MAX_SALTED_KEYS + 1)
    )
    # The rollup's null key holds the grand total.
    n_tasks = max(
        _task_count(hot_key_bytes.pop(None, 0), task_bytes),
        spark.sparkContext.defaultParallelism,
    )
    # With an empty list, Spark would constant-fold the salt and shuffle again for steps that group by it.
    salt = F.when(key.isin(list(hot_key_bytes) or [0]), F.hash(salt_by))
    return df.withColumn("salt", salt).repartition(n_tasks, text_col, "salt")


def _task_count(n_bytes: int, task_bytes: int) -> int:
    """Choose a task count, using small tasks while the shuffle stays unbuffered and full-size tasks beyond that."""
    n_small_tasks = math.ceil(n_bytes / task_bytes)
    return max(
        min(n_small_tasks, UNBUFFERED_PARTITIONS),
        math.ceil(n_small_tasks / UNCOMPRESSED_SIZE_FACTOR),
    )


def _advisory_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
