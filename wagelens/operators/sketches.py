"""Single-pass estimates with known error bounds, for quickly profiling large tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.text import strip
from wagelens.operators.market import ALL
from wagelens.operators.parsing import with_computed

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# Title sketches are merged in two stages, first into this many buckets, so that no single task reads them all.
SKETCH_MERGE_BUCKETS = 256


def pay_quantiles(cleaned: DataFrame) -> DataFrame:
    """Compute pay quantiles per city and overall, as the lowest pay whose cumulative share reaches each level.

    Quantiles are derived from counts per pay value, which are smaller than any sketch and aggregate in parallel.
    """
    counts = cleaned.groupingSets(
        [["city_clean", "avg_salary"], ["avg_salary"]], "city_clean", "avg_salary"
    ).count()
    city_window = Window.partitionBy("city_clean")
    cumulative_share = F.sum("count").over(city_window.orderBy("avg_salary")) / F.sum(
        "count"
    ).over(city_window)
    quantiles = (
        F.min(F.when(F.col("reached") >= q, F.col("avg_salary"))).alias(name)
        for name, q in QUANTILES.items()
    )
    grouped = counts.withColumn("reached", cumulative_share).groupBy("city_clean")
    return grouped.agg(F.sum("count").alias("n_postings"), *quantiles).fillna(
        ALL, "city_clean"
    )


def frequent_titles(postings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every title with at least ``min_share`` of the titled postings, and none with less than half that.

    Fixed-size frequent-items sketches are shuffled instead of titles. A sketch that tracks ``m`` items
    overcounts by less than ``3.5 / m`` of the rows, and is sized to keep that error under ``min_share / 4``.
    A threshold of ``0.75 * min_share`` leaves that margin on either side.
    """
    max_tracked = math.ceil(14 / min_share)
    k = math.ceil(2 / min_share)
    threshold = 0.75 * min_share
    titled = with_computed(postings, job_title=F.lower(strip(F.col("title")))).filter(
        F.col("job_title") != ""
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        titled.groupBy(F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .agg(
            F.expr(f"approx_top_k_accumulate(job_title, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        # With a global aggregation, an empty partition would emit an untyped sketch and cause Spark to fail.
        .groupBy(F.lit(ALL))
        .agg(top_k.alias("leaders"), F.sum("n").alias("n_total"))
        .select(F.inline("leaders").alias("job_title", "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= threshold * F.col("n_total"))
    )
