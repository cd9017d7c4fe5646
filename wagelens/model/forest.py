"""Training, persistence and scoring for the random forest salary model."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.errors import TooFewRowsError
from wagelens.functions.sampling import DEFAULT_SEED, uniform_draw
from wagelens.model.examples import feature_columns
from wagelens.model.features import FeatureCatalog, finite_years
from wagelens.model.trees import prune_to_depth, grow, draw_bootstrap_samples
from wagelens.operators import pay_counts
from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import with_rank
from wagelens.operators.tasks import repartition_by_row_count
from wagelens.sources.scratch import materialize, new_scratch_path, short_lived
from wagelens.sources.versions import Versions

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30
ROWS_PER_SCORING_TASK = 200_000

_KIND = "model"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each extra level of depth costs one pass and can double the node count. Training uses all labelled postings
    unless ``max_fit_rows`` limits it to a reproducible random sample of about that size. Sampling does not apply to
    the catalog, evaluation or scoring, which always cover every posting.
    """

    trees: int = 200
    max_depth: int = 10
    min_leaf_postings: int = 3
    max_fit_rows: int | None = None
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class SalaryModel:
    """A random forest, its feature catalog and the mean pay of its training postings."""

    catalog: FeatureCatalog
    forest: RandomForestRegressionModel
    train_mean: float

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        catalog: FeatureCatalog,
        settings: ForestSettings = DEFAULT_SETTINGS,
    ) -> SalaryModel:
        """Fit a forest on weighted examples. Each tree bootstraps individual postings and may split on any feature."""
        return cls.fit_depths(examples_df, catalog, [settings.max_depth], settings)[
            settings.max_depth
        ]

    @classmethod
    def fit_depths(
        cls,
        examples_df: DataFrame,
        catalog: FeatureCatalog,
        depths: Sequence[int],
        settings: ForestSettings,
    ) -> dict[int, SalaryModel]:
        """Fit one forest for each of the ``depths``, overriding ``settings.max_depth``.

        Splits do not depend on the depth limit, so the trees are grown once and then pruned to each depth.
        """
        if (
            min(settings.trees, settings.min_leaf_postings) < 1
            or not 0 <= min(depths) <= max(depths) <= MAX_DEPTH
        ):
            raise ValueError(
                f"a forest needs a tree, a posting in each leaf and a depth from 0 to {MAX_DEPTH}"
            )
        n_postings, mean_pay = examples_df.agg(
            pay_counts.n_postings(), pay_counts.mean()
        ).first()
        sample_size = (
            n_postings
            if settings.max_fit_rows is None
            else min(n_postings, settings.max_fit_rows)
        )
        if sample_size < 1:
            raise TooFewRowsError("no postings are left to fit on")
        group_cols = [*catalog.inputs, "avg_salary"]
        weight = F.sum("weight")
        if sample_size < n_postings:
            # Stochastic rounding gives every posting the same probability of being sampled.
            weight = F.floor(
                weight * (sample_size / n_postings)
                + uniform_draw(group_cols, "fit", settings.seed)
            )
        with short_lived(examples_df.sparkSession):
            counts_df = (
                catalog.align(examples_df, feature_columns(examples_df))
                .groupBy(*group_cols)
                .agg(weight.alias("weight"))
                .filter("weight > 0")
                .select(
                    finite_years().alias("years"),
                    catalog.active_indexes().alias("active"),
                    "avg_salary",
                    "weight",
                )
            )
            samples_df = draw_bootstrap_samples(
                counts_df, settings.trees, settings.seed
            )
            unpruned_df = grow(
                samples_df, settings.trees, max(depths), settings.min_leaf_postings
            )
            nodes_df = materialize(unpruned_df) if len(depths) > 1 else unpruned_df

            def build_forest(depth: int) -> RandomForestRegressionModel:
                pruned_df = prune_to_depth(nodes_df, settings.trees, depth)
                return _as_mllib_model(
                    pruned_df,
                    catalog.n_features,
                    mean_pay,
                    replace(settings, max_depth=depth),
                )

            return {
                depth: cls(catalog, build_forest(depth), mean_pay) for depth in depths
            }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalaryModel:
        """Load the latest committed model, raising an error if none exists.

        The loaded model never rereads ``path``, so saving a new model there does not affect a running stream.
        """
        versions = Versions(spark, path, _KIND)
        manifest = versions.require()
        model_dir = versions.location(manifest["part"])
        catalog = FeatureCatalog.from_table(
            materialize(spark.read.parquet(f"{model_dir}/features"))
        )
        return cls(
            catalog,
            RandomForestRegressionModel.load(f"{model_dir}/forest"),
            manifest["train_mean"],
        )

    def save(self, path: str) -> None:
        """Replace the model at ``path``. If the write fails, the previous version stays active."""
        versions = Versions(self.catalog.table.sparkSession, path, _KIND)
        part = versions.new_part("model")
        self.forest.write().save(f"{versions.location(part)}/forest")
        self.catalog.table.write.parquet(f"{versions.location(part)}/features")
        versions.commit({"part": part, "train_mean": self.train_mean}, [part])

    def score(self, aligned_df: DataFrame) -> DataFrame:
        """Score each aligned row with the forest and add ``predicted_pay``.

        Sorting improves CPU cache locality, because adjacent rows follow similar paths through the trees.
        """
        sorted_df = repartition_by_row_count(
            aligned_df, ROWS_PER_SCORING_TASK
        ).sortWithinPartitions(*self.catalog.inputs)
        scored_df = self.forest.transform(self.catalog.with_vector(sorted_df))
        return scored_df.withColumnRenamed("prediction", "predicted_pay").drop(
            "features"
        )

    def estimate(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Align rows that have a cleaned posting's feature columns, and add ``predicted_pay``.

        Tree traversal costs far more than a lookup, so each distinct feature combination is scored once and joined back.
        """
        aligned_df = self.catalog.align(df, salt_cols)
        input_cols = self.catalog.inputs
        return LookupTable.of(
            self.score(aligned_df.select(*input_cols).distinct()), input_cols
        ).join(aligned_df, salt_cols, "left")

    def importances(self) -> DataFrame:
        """Rank features by importance (share of total impurity reduction) and flag the top ten."""
        importance = F.get(
            F.lit(self.forest.featureImportances.toArray()), "feature_index"
        ).alias("importance")
        features_df = self.catalog.table.select(
            "feature_name", "feature_index", importance
        )
        ranked_df = with_rank(features_df, [F.desc("importance"), "feature_name"])
        return ranked_df.withColumn("in_top_ten", F.col("rank_no") <= 10)


def _as_mllib_model(
    nodes_df: DataFrame, n_features: int, mean_pay: float, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Write the trees in MLlib's model format and load them back. A tree with an empty sample predicts ``mean_pay``."""
    spark = nodes_df.sparkSession
    model_dir = new_scratch_path(spark, "forest")
    n = F.col("n")
    is_split = F.col("feature").isNotNull()
    # MLlib uses contiguous node IDs within each tree. In level order, the k-th split has children 2k - 1 and 2k.
    tree_window = Window.partitionBy("tree").orderBy("node")
    right_child = 2 * F.count("feature").over(tree_window)
    mean = F.try_divide("pay", n)
    fields = {
        "id": F.row_number().over(tree_window) - 1,
        "prediction": F.coalesce(mean, F.lit(mean_pay)),
        "impurity": F.greatest(F.try_divide("squares", n) - mean * mean, F.lit(0.0)),
        "impurityStats": F.array(n, "pay", "squares"),
        "rawCount": n.cast("long"),
        "gain": F.coalesce("gain", F.lit(-1.0)),
        "leftChild": F.when(is_split, right_child - 1).otherwise(-1).cast("int"),
        "rightChild": F.when(is_split, right_child).otherwise(-1).cast("int"),
        "split": F.struct(
            F.coalesce("feature", F.lit(-1)).alias("featureIndex"),
            F.when(is_split, F.array("threshold"))
            .otherwise(F.array())
            .alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ),
    }
    node_data = F.struct(*(column.alias(name) for name, column in fields.items()))
    nodes_df.select(
        F.col("tree").alias("treeID"), node_data.alias("nodeData")
    ).write.parquet(f"{model_dir}/data")

    def build_metadata(
        class_name: str, params: dict[str, int | str], **extra_fields: int
    ) -> Column:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        write_info = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        return F.lit(
            json.dumps(
                {
                    **identifiers,
                    **write_info,
                    "paramMap": params,
                    "defaultParamMap": {},
                    **extra_fields,
                }
            )
        )

    limits = {
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_postings,
    }
    tree_params = {**limits, "impurity": "variance", "seed": settings.seed}
    forest_params = {
        **tree_params,
        "numTrees": settings.trees,
        "featureSubsetStrategy": "all",
    }
    tree_cols = [
        F.col("id").cast("int"),
        build_metadata("DecisionTreeRegressionModel", tree_params),
        F.lit(1.0),
    ]
    tree_metadata_df = (
        spark.range(settings.trees, numPartitions=1)
        .select(*tree_cols)
        .toDF("_1", "_2", "_3")
    )
    tree_metadata_df.write.parquet(f"{model_dir}/treesMetadata")
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        forest_params,
        numFeatures=n_features,
        numTrees=settings.trees,
    )
    spark.range(1, numPartitions=1).select(forest_metadata).write.text(
        f"{model_dir}/metadata"
    )
    return RandomForestRegressionModel.load(model_dir)
