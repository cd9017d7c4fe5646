"""Distributed ranks and running totals that avoid moving an entire group or table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.sources.scratch import materialize_with_metrics

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Order,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry of ``totals``.

    Rows are split into range partitions of similar size, so a large group spans many tasks. Each partition is
    summed independently and then offset by the group's subtotals from preceding partitions. Range boundaries
    are sampled, so the partitioned data is materialized to keep them stable across both steps and any retries.

    ``order_by`` must leave no ties, and ``group_cols`` must not contain nulls.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        several_ranges=F.min("_range") < F.max("_range"),
    )
    keys = [*group_cols, "_range"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {name: F.sum(value).over(window) for name, value in totals.items()}
    if metrics["several_ranges"]:
        prior_ranges = (
            Window.partitionBy(*group_cols)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subtotals = partitioned.groupBy(*keys).agg(
            *(F.sum(value).alias(name) for name, value in totals.items())
        )
        offsets = F.struct(
            *(
                F.coalesce(F.sum(name).over(prior_ranges), F.lit(0)).alias(name)
                for name in totals
            )
        )
        partitioned = partitioned.join(
            subtotals.select(*keys, offsets.alias("_carried")), keys
        )
        running_totals = {
            name: total + F.col("_carried")[name]
            for name, total in running_totals.items()
        }
    return partitioned.withColumns(running_totals).select(*df.columns, *totals)


def with_rank(
    df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_totals(df, {name: F.lit(1)}, order_by, group_cols).withColumn(
        name, F.col(name).cast("int")
    )


def with_rank_single_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``rank_no`` in a single partition. Only for reports of bounded size, such as one row per degree."""
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Order,
    group_cols: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For a small ``n``, Spark's window group limit keeps ``n`` rows per group in each task before the shuffle,
    which mitigates skew. Above the threshold for that optimization, all rows are ranked using range partitioning.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_rank(df, order_by, group_cols, name)
    return ranked.filter(F.col(name) <= n)
