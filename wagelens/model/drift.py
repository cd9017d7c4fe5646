"""Measure feature drift between a model's training data and the data it scores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.model.examples import feature_columns
from wagelens.model.features import FeatureCatalog
from wagelens.operators import pay_counts
from wagelens.operators.ordering import with_running_totals
from wagelens.sources.scratch import materialize_with_metrics

_EXPERIENCE_INDEX = 0
# Columns compared in addition to the catalog's features. Negative indices avoid collisions with real features.
_EXTRA_FEATURE_INDICES = {"unseen_city": -1, "unseen_degree": -2, "avg_salary": -3}


def compute_input_drift(
    train_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return both datasets' row counts and means, and the Kolmogorov-Smirnov ``distance``, per source and feature.

    Sources must have the training feature columns; pay is also compared when present. Each dataset is scanned once
    and aggregated to counts. A source produces no rows if it or the training data is empty.
    """
    columns = [*feature_columns(train_df), "avg_salary"]
    train_counts, n_training = _count_combinations(train_df, columns)
    catalog = FeatureCatalog.of(train_counts)

    def compare_to_training(source: str, df: DataFrame) -> DataFrame:
        source_counts, n_source = _count_combinations(df, columns)
        names = _feature_names(catalog, with_pay="avg_salary" in df.columns)
        dfs = [
            _value_counts(catalog, train_counts, "in_training"),
            _value_counts(catalog, source_counts, "in_source"),
        ]
        counts = dfs[0].join(dfs[1], ["feature_index", "value"], "full")
        sizes = {
            "n_training": F.lit(n_training).cast("long"),
            "n_source": F.lit(n_source).cast("long"),
        }
        joined = (
            names.join(counts, "feature_index", "left")
            .fillna(0)
            .withColumns({"source": F.lit(source), **sizes})
        )
        return joined.filter(F.lit(n_training > 0 and n_source > 0))

    # Indicator features omit zeros: in descending order, they would only bring both cumulative fractions to 1.
    comparison_df = reduce(
        DataFrame.unionByName,
        (compare_to_training(*source) for source in sources.items()),
    )
    cumulative_cols = {
        "training_above": F.col("in_training"),
        "source_above": F.col("in_source"),
    }
    cdf_diff = F.col("training_above") / F.col("n_training") - F.col(
        "source_above"
    ) / F.col("n_source")
    return (
        with_running_totals(
            comparison_df,
            cumulative_cols,
            [F.desc("value")],
            ["source", "feature_name"],
        )
        .groupBy("source", "feature_name", "n_training", "n_source")
        .agg(
            _mean("training"), _mean("source"), F.max(F.abs(cdf_diff)).alias("distance")
        )
    )


def _count_combinations(df: DataFrame, columns: list[str]) -> tuple[DataFrame, int]:
    counts_df = df.groupBy(*(name for name in columns if name in df.columns)).agg(
        F.count("*").alias("weight")
    )
    materialized_df, metrics = materialize_with_metrics(
        counts_df, n=pay_counts.n_postings()
    )
    return materialized_df, metrics["n"]


def _feature_names(catalog: FeatureCatalog, with_pay: bool) -> DataFrame:
    extras = (
        F.struct(F.lit(_EXTRA_FEATURE_INDICES[name]), F.lit(name))
        for name in _EXTRA_FEATURE_INDICES
        if with_pay or name != "avg_salary"
    )
    extras_df = catalog.table.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(F.array(*extras))
    )
    return catalog.table.select("feature_index", "feature_name").union(extras_df)


def _value_counts(
    catalog: FeatureCatalog, combinations_df: DataFrame, count_col: str
) -> DataFrame:
    def to_entry(index: Column, value: Column) -> Column:
        return F.struct(
            index.alias("feature_index"), value.cast("double").alias("value")
        )

    aligned_df = catalog.align(combinations_df, combinations_df.columns)
    numeric_indices = {"exp_years": _EXPERIENCE_INDEX, **_EXTRA_FEATURE_INDICES}
    numeric = (
        to_entry(F.lit(i), F.col(name))
        for name, i in numeric_indices.items()
        if name in aligned_df.columns
    )
    entries = F.concat(
        F.array(*numeric),
        F.transform(catalog.active_indexes(), lambda i: to_entry(i, F.lit(1))),
    )
    exploded_df = aligned_df.select("weight", F.inline(entries))
    return exploded_df.groupBy("feature_index", "value").agg(
        F.sum("weight").alias(count_col)
    )


def _mean(side: str) -> Column:
    n_rows = F.col(f"in_{side}")
    return (
        F.sum(F.when(n_rows > 0, F.col("value") * n_rows).otherwise(0))
        / F.col(f"n_{side}")
    ).alias(f"{side}_mean")
