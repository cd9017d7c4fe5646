"""Regression tree training on pre-aggregated postings.

Postings with identical features are indistinguishable to a tree. Their sufficient statistics are the sample count and
the sums of pay and squared pay, so each bootstrap sample has one row per feature combination, regardless of data size.
Passing these to MLlib as weighted rows would not work: it would sample or omit each combination as a whole.

Root IDs start at the number of trees, and node ``k`` has children ``2k`` and ``2k + 1``, so node IDs are unique
across the forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import with_rank
from wagelens.operators.tasks import repartition_by_row_count
from wagelens.sources.scratch import materialize
from wagelens.sources.tables import create_empty_df

# Approximate number of bootstrap sample rows generated per task.
ROWS_PER_SAMPLING_TASK = 1_000_000
# Maximum number of feature combinations in a node for its subtree to be grown in a single task.
ROWS_PER_SUBTREE = 200_000

_ROWS_PER_BATCH = 50_000
# The index of the only continuous feature. All others are binary indicators.
_YEARS_FEATURE_INDEX = 0
_STAT_COLUMNS = ("n", "pay", "squares")
_STATS_SCHEMA = ", ".join(f"{name} double" for name in _STAT_COLUMNS)
_SPLIT_SCHEMA = f"node long, feature int, threshold double, gain double, left struct<{_STATS_SCHEMA}>, right struct<{_STATS_SCHEMA}>"


def draw_bootstrap_samples(counts_df: DataFrame, trees: int, seed: int) -> DataFrame:
    """Draw each tree's bootstrap sample as a count ``n`` and sums ``pay`` and ``squares`` per feature combination.

    ``counts_df`` has one row per ``years``, ``active`` indicator list and ``avg_salary``, with its ``weight``.
    Each tree samples every posting Poisson(1) times, so ``weight`` identical postings are sampled Poisson(``weight``)
    times in total. Sampling depends only on the seed and row contents, so it is reproducible on any cluster.
    """
    pay_weights = F.sort_array(F.collect_list(F.struct("avg_salary", "weight"))).alias(
        "pays"
    )
    combinations_df = repartition_by_row_count(
        counts_df.groupBy("years", "active").agg(pay_weights),
        math.ceil(ROWS_PER_SAMPLING_TASK / trees),
    )
    chunk_size = math.ceil(_ROWS_PER_BATCH / trees)
    row_seed = F.xxhash64("years", "active", F.lit(seed))

    def sample_row(identity: int, pay: list[float], weight: list[int]) -> np.ndarray:
        counts = np.random.default_rng(identity % 2**64).poisson(
            weight, (trees, len(weight))
        )
        return np.array(
            [
                (counts * np.power(pay, power, dtype=float)).sum(axis=1)
                for power in range(len(_STAT_COLUMNS))
            ]
        )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            stats = np.hstack(
                [
                    sample_row(**row)
                    for row in chunk.select(["identity", "pay", "weight"]).to_pylist()
                ]
            )
            sampled_idx = np.flatnonzero(stats[0])
            features = {
                name: chunk[name].take(sampled_idx // trees)
                for name in ("years", "active")
            }
            yield pa.record_batch(
                {
                    "node": trees + sampled_idx % trees,
                    **features,
                    **dict(zip(_STAT_COLUMNS, stats[:, sampled_idx])),
                }
            )

    return materialize(
        combinations_df.select(
            "years",
            "active",
            row_seed.alias("identity"),
            F.col("pays.avg_salary").alias("pay"),
            "pays.weight",
        ).mapInArrow(
            sample_batches,
            f"node long, years double, active array<int>, {_STATS_SCHEMA}",
        )
    )


def grow(samples_df: DataFrame, trees: int, max_depth: int, min_leaf: int) -> DataFrame:
    """Grow all trees and return one row per ``node`` with its statistics and, for internal nodes, split and ``gain``.

    While any node is too large for one task, all trees grow one level at a time using a distributed aggregation. After
    that, rows are grouped by node and each subtree is grown in a single task. Both strategies choose the same splits.
    """
    spark = samples_df.sparkSession
    rows = samples_df
    node = F.col("node")
    split_dfs = [create_empty_df(spark, f"root long, {_SPLIT_SCHEMA}")]
    has_indicator = F.array_contains("active", F.col("feature"))
    goes_right = F.when(
        F.col("feature") == _YEARS_FEATURE_INDEX, F.col("years") > F.col("threshold")
    ).otherwise(has_indicator)
    for depth in range(max_depth):
        if (
            rows.groupBy(node)
            .count()
            .filter(F.col("count") > ROWS_PER_SUBTREE)
            .isEmpty()
        ):
            split_dfs.append(materialize(_subtrees(rows, depth, max_depth, min_leaf)))
            break
        split_lookup = LookupTable.of(_find_best_splits(rows, min_leaf), ["node"])
        split_dfs.append(
            split_lookup.table.withColumn("root", F.shiftright(node, depth))
        )
        routed_df = split_lookup.join(rows, ["years", "active"]).withColumn(
            "node", 2 * node + goes_right.cast("int")
        )
        rows = routed_df.select(*samples_df.columns)
    all_splits_df = reduce(DataFrame.unionByName, split_dfs)
    children = (
        F.struct((2 * node + offset).alias("node"), f"{side}.*")
        for offset, side in enumerate(("left", "right"))
    )
    return (
        spark.range(trees, 2 * trees, numPartitions=1)
        .select(F.col("id").alias("root"), F.col("id").alias("node"))
        .join(samples_df.groupBy(node).agg(*_map_stat_columns(F.sum)), "node", "left")
        .fillna(0, _STAT_COLUMNS)
        .unionByName(all_splits_df.select("root", F.inline(F.array(*children))))
        .join(
            _centre_thresholds(all_splits_df.drop("root", "left", "right"), samples_df),
            "node",
            "left",
        )
        .withColumn("tree", (F.col("root") - trees).cast("int"))
        .drop("root")
    )


def prune_to_depth(nodes_df: DataFrame, trees: int, depth: int) -> DataFrame:
    """Prune the trees by turning nodes at ``depth`` into leaves and dropping their descendants."""
    node, first_leaf = F.col("node"), trees << depth
    split_cols = {
        name: F.when(node < first_leaf, F.col(name))
        for name in ("feature", "threshold", "gain")
    }
    return nodes_df.filter(node < 2 * first_leaf).withColumns(split_cols)


def _find_best_splits(rows: DataFrame, min_leaf: int) -> DataFrame:
    """Find the split that most reduces pay variance at each node, omitting nodes with no positive gain.

    Every row has ``years``, so that feature's statistics sum to the node totals. Indicators are only summed where set.
    """
    feature, value = F.col("feature"), F.col("value")
    is_years = feature == _YEARS_FEATURE_INDEX
    node_window = Window.partitionBy("node").orderBy(feature, value)
    cumulative_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.col("total")
    left = F.col("left")
    right = F.col("right")
    stats_df = (
        rows.select(
            "*",
            F.explode(F.concat(F.array(F.lit(_YEARS_FEATURE_INDEX)), "active")).alias(
                "feature"
            ),
        )
        .groupBy(
            "node",
            feature,
            F.when(is_years, F.col("years")).otherwise(1.0).alias("value"),
        )
        .agg(*_map_stat_columns(F.sum))
        .select(
            "*",
            F.struct(
                *_map_stat_columns(
                    lambda name: F.sum(F.when(is_years, F.col(name))).over(total_window)
                )
            ).alias("total"),
            F.struct(
                *_map_stat_columns(lambda name: F.sum(name).over(cumulative_window))
            ).alias("up_to"),
        )
    )
    threshold = F.when(is_years, value).otherwise(0.5)
    left_stats = _map_stat_columns(
        lambda name: F.when(is_years, F.col("up_to")[name]).otherwise(
            total[name] - F.col(name)
        )
    )
    scaled_diff = (left["pay"] / left["n"] - right["pay"] / right["n"]) / total["n"]
    meets_min_leaf = F.least(left["n"], right["n"]) >= min_leaf
    split = F.struct(feature, threshold.alias("threshold"), "gain", left, right)
    return (
        stats_df.withColumn("left", F.struct(*left_stats))
        .withColumn(
            "right", F.struct(*_map_stat_columns(lambda name: total[name] - left[name]))
        )
        .withColumn(
            "gain",
            F.when(meets_min_leaf, left["n"] * right["n"] * scaled_diff * scaled_diff),
        )
        .filter(F.col("gain") > 0)
        .groupBy("node")
        .agg(F.min_by(split, F.struct(-F.col("gain"), feature, value)).alias("best"))
        .select("node", "best.*")
    )


def _subtrees(rows: DataFrame, depth: int, max_depth: int, min_leaf: int) -> DataFrame:
    """Return all splits of the subtrees rooted at ``depth``, using the same criterion as ``_find_best_splits``."""

    def generate_splits(group: pa.Table) -> Iterator[pa.Table]:
        stats = [group[name].to_numpy() for name in _STAT_COLUMNS]
        active = group["active"].combine_chunks()
        years, year_codes = np.unique(group["years"].to_numpy(), return_inverse=True)
        # Each row has one sparse entry for years and one per active indicator. Indicator codes are offset by n_years.
        row_ids = np.arange(len(group))
        n_years = len(years)
        entry_rows = np.concatenate(
            [row_ids, np.repeat(row_ids, active.value_lengths().to_numpy())]
        )
        entry_codes = np.concatenate(
            [year_codes, n_years + active.flatten().to_numpy()]
        )
        nodes = np.array([group["node"][0].as_py()])
        entry_nodes = np.zeros_like(entry_rows)
        n_codes = entry_codes.max() + 1
        root = nodes[0] >> depth
        for _ in range(depth, max_depth):
            encoded = pa.array(entry_nodes * n_codes + entry_codes).dictionary_encode()
            bin_keys, entry_bins = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(np.intp),
            )
            sort_order = np.argsort(bin_keys)
            bin_stats = np.array(
                [
                    np.bincount(entry_bins, values[entry_rows])[sort_order]
                    for values in stats
                ]
            )
            bin_nodes, bin_codes = np.divmod(bin_keys[sort_order], n_codes)
            is_years = bin_codes < n_years
            node_offsets = np.searchsorted(bin_nodes, np.arange(len(nodes)))
            cumulative = np.cumsum(bin_stats * is_years, axis=1)
            total = np.add.reduceat(bin_stats * is_years, node_offsets, axis=1)[
                :, bin_nodes
            ]
            left = np.where(
                is_years,
                cumulative - (cumulative - bin_stats)[:, node_offsets[bin_nodes]],
                total - bin_stats,
            )
            right = total - left
            scaled_diff = (
                left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
            ) / total[0]
            gain = np.where(
                np.minimum(left[0], right[0]) >= min_leaf,
                left[0] * right[0] * scaled_diff * scaled_diff,
                0,
            )
            best_bins = np.lexsort((-gain, bin_nodes))[node_offsets]
            best_bins = best_bins[gain[best_bins] > 0]
            parents = nodes[bin_nodes[best_bins]]
            yield pa.table(
                {
                    "root": np.full(len(best_bins), root),
                    "node": parents,
                    "feature": np.where(
                        is_years[best_bins],
                        _YEARS_FEATURE_INDEX,
                        bin_codes[best_bins] - n_years,
                    ).astype(np.int32),
                    "threshold": np.where(
                        is_years[best_bins],
                        years.take(bin_codes[best_bins], mode="clip"),
                        0.5,
                    ),
                    "gain": gain[best_bins],
                    "left": pa.StructArray.from_arrays(
                        list(left[:, best_bins]), _STAT_COLUMNS
                    ),
                    "right": pa.StructArray.from_arrays(
                        list(right[:, best_bins]), _STAT_COLUMNS
                    ),
                }
            )
            if not len(best_bins):
                return
            node_to_split = np.full(len(nodes), -1)
            node_to_split[bin_nodes[best_bins]] = np.arange(len(best_bins))
            has_split = node_to_split[entry_nodes] >= 0
            entry_rows, entry_codes, entry_splits = (
                entry_rows[has_split],
                entry_codes[has_split],
                node_to_split[entry_nodes[has_split]],
            )
            split_codes = bin_codes[best_bins][entry_splits]
            goes_right = np.zeros(len(group), bool)
            goes_right[
                entry_rows[
                    np.where(
                        entry_codes < n_years,
                        entry_codes > split_codes,
                        entry_codes == split_codes,
                    )
                ]
            ] = True
            nodes = np.add.outer(2 * parents, [0, 1]).ravel()
            entry_nodes = 2 * entry_splits + goes_right[entry_rows]

    def grow_subtree(group: pa.Table) -> pa.Table:
        return pa.concat_tables(generate_splits(group))

    return rows.groupBy("node").applyInArrow(
        grow_subtree, f"root long, {_SPLIT_SCHEMA}"
    )


def _centre_thresholds(splits_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Move each ``years`` threshold to the midpoint between it and the next distinct value across all samples."""
    ranked_df = with_rank(samples_df.select("years").distinct(), ["years"])
    next_values_df = ranked_df.select(
        (F.col("rank_no") - 1).alias("rank_no"), F.col("years").alias("next")
    )
    intervals_df = ranked_df.join(next_values_df, "rank_no").select(
        F.col("years").alias("threshold"), "next"
    )
    # The midpoint of two adjacent floating-point numbers may round up to the larger one.
    midpoint = (F.col("threshold") + F.col("next")) / 2
    centred = F.when(
        (F.col("feature") == _YEARS_FEATURE_INDEX) & (midpoint < F.col("next")),
        midpoint,
    ).otherwise(F.col("threshold"))
    return (
        splits_df.join(intervals_df, "threshold", "left")
        .withColumn("threshold", centred)
        .drop("next")
    )


def _map_stat_columns(expr_fn: Callable[[str], Column]) -> list[Column]:
    return [expr_fn(name).alias(name) for name in _STAT_COLUMNS]
