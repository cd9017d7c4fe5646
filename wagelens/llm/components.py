"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked of itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long chain converges in
O(log n) iterations. Each iteration is materialized to truncate the lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.sources.scratch import materialize, materialize_with_metrics
from wagelens.sources.tables import create_empty_df


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for every node linked to another by the bigint columns ``a`` and ``b``.

    Nodes share a label if and only if they are connected. To handle skew, the edges of high-degree nodes are
    aggregated before the shuffle, and the joins are plain sort-merge joins, whose large partitions AQE splits.
    """
    mappings: list[DataFrame] = []
    edges_df, n_edges = _materialize_edges(pairs_df)
    while n_edges:
        mappings.append(materialize(_min_rank_neighbours(edges_df, seed=len(mappings))))
        for endpoint in ("a", "b"):
            edges_df = edges_df.join(
                mappings[-1].withColumnRenamed("node", endpoint).hint("merge"), endpoint
            )
            edges_df = edges_df.drop(endpoint).withColumnRenamed("label", endpoint)
        edges_df, n_edges = _materialize_edges(edges_df)

    labels_df = (
        mappings.pop()
        if mappings
        else create_empty_df(pairs_df.sparkSession, "node bigint, label bigint")
    )
    for mapping_df in reversed(mappings):
        final_df = labels_df.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        ).hint("merge")
        labels_df = mapping_df.join(final_df, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels_df


def _materialize_edges(pairs_df: DataFrame) -> tuple[DataFrame, int]:
    canonical_df = pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges_df, metrics = materialize_with_metrics(
        canonical_df.filter("a <> b").distinct(), n_edges=F.count("*")
    )
    return edges_df, metrics["n_edges"]


def _min_rank_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    a_rank, b_rank = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_rank < b_rank, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(a_rank, b_rank).alias("rank"),
    )
    return endpoints_df.groupBy("node").agg(F.min_by("first", "rank").alias("label"))
