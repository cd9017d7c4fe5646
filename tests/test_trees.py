"""Tests for training trees on aggregated posting counts. All postings are synthetic."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor

from tests.support import collect_tuples
from wagelens.model import trees
from wagelens.model.features import FeatureCatalog
from wagelens.model.forest import ForestSettings, SalaryModel

COUNTS = "years double, active array<int>, avg_salary double, weight long"
EXAMPLES = "exp_years double, city_clean string, degree_value int, avg_salary double, weight long"


def random_examples():
    rng = random.Random(7)
    return [
        (
            years,
            f"city {city}",
            degree,
            2000 * degree + 500 * years + noise / 2,
            rng.randint(1, 3),
        )
        for years in (0.0, 0.5, 2.0, 4.0, 7.5)
        for city in range(4)
        for degree in (1, 2, 3)
        for noise in rng.sample(range(20_000), 2)
    ]


def as_counts(spark, examples):
    rows = [
        (years, [1 + int(city[-1]), 4 + degree], salary, weight)
        for years, city, degree, salary, weight in examples
    ]
    return spark.createDataFrame(rows, COUNTS)


def test_learns_rare_city_among_trillions_of_postings(spark):
    rows = [
        (4.0, "南京", 2, 10_000.0, 10**12),
        (4.0, "北京", 2, 12_000.0, 10**12),
        (4.0, "合肥", 2, 40_000.0, 40),
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLES)
    model = SalaryModel.fit(
        examples_df, FeatureCatalog.of(examples_df), ForestSettings(trees=5)
    )
    predictions = dict(
        collect_tuples(
            model.estimate(examples_df, ["avg_salary"]).select(
                "city_clean", "predicted_pay"
            )
        )
    )
    assert predictions == pytest.approx(
        {"南京": 10_000, "北京": 12_000, "合肥": 40_000}
    )


def test_bootstrap_samples_individual_postings_not_aggregated_rows(spark):
    counts_df = spark.createDataFrame(
        [(1.0, [1], 0.0, 300), (1.0, [1], 2.0, 100), (2.0, [1], 5.0, 1)], COUNTS
    )
    samples_pdf = trees.draw_bootstrap_samples(counts_df, 4000, 42).toPandas()
    common_pdf = samples_pdf[samples_pdf.years == 1]
    rare_pdf = samples_pdf[samples_pdf.years == 2]
    assert sorted(common_pdf.node) == list(range(4000, 8000))
    assert (
        common_pdf.n.mean(),
        common_pdf.pay.mean(),
        common_pdf.squares.mean(),
    ) == pytest.approx((400, 200, 400), rel=0.01)
    assert (common_pdf.n.var(), common_pdf.pay.var()) == pytest.approx(
        (400, 400), rel=0.1
    )
    assert (len(rare_pdf) / 4000, rare_pdf.n.sum() / 4000) == pytest.approx(
        (1 - np.exp(-1), 1), rel=0.05
    )


def test_tree_matches_mllib_on_same_bootstrap_sample(spark):
    examples_with_rare_years = [
        *random_examples(),
        *((years, "city 0", 1, 8000.0, 6) for years in (1.0, 3.0, 5.0)),
    ]
    examples_df = spark.createDataFrame(examples_with_rare_years, EXAMPLES)
    settings = ForestSettings(trees=1, max_depth=4, min_leaf_postings=9)
    forest = SalaryModel.fit(
        examples_df, FeatureCatalog.of(examples_df), settings
    ).forest
    postings = [
        (
            Vectors.dense([row.years, *(index in row.active for index in range(1, 8))]),
            row.pay / row.n,
        )
        for row in trees.draw_bootstrap_samples(
            as_counts(spark, examples_with_rare_years), 1, settings.seed
        ).collect()
        for _ in range(int(row.n))
    ]
    regressor = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=9)
    mllib_tree = regressor.fit(spark.createDataFrame(postings, ["features", "label"]))
    vectors = {
        Vectors.dense([quarters / 4, *vector[1:]])
        for vector, _ in postings
        for quarters in range(32)
    }
    assert forest.totalNumNodes == mllib_tree.numNodes > 15
    assert list(map(forest.predict, vectors)) == pytest.approx(
        list(map(mllib_tree.predict, vectors))
    )
    assert forest.featureImportances[0] == pytest.approx(
        mllib_tree.featureImportances[0]
    )


def test_distributed_splits_match_local_splits_and_limit_subtree_size(
    spark, monkeypatch
):
    sparse_examples = random.Random(3).sample(random_examples(), 50)
    samples_df = trees.draw_bootstrap_samples(as_counts(spark, sparse_examples), 3, 42)
    expected = sorted(collect_tuples(trees.grow(samples_df, 3, 6, 3)))
    group_sizes = []
    original_subtrees = trees._subtrees

    def spy_on_subtrees(df, *limits):
        group_sizes.extend(
            size for _, size in collect_tuples(df.groupBy("node").count())
        )
        return original_subtrees(df, *limits)

    monkeypatch.setattr(trees, "ROWS_PER_SUBTREE", 14)
    monkeypatch.setattr(trees, "_subtrees", spy_on_subtrees)
    assert sorted(collect_tuples(trees.grow(samples_df, 3, 6, 3))) == expected
    assert 1 < max(group_sizes) <= 14


def test_tree_with_empty_bootstrap_sample_predicts_mean(spark):
    examples_df = spark.createDataFrame([(4.0, "南京", 2, 15_000.0, 1)], EXAMPLES)
    model = SalaryModel.fit(
        examples_df, FeatureCatalog.of(examples_df), ForestSettings(trees=20)
    )
    assert model.estimate(examples_df, ["avg_salary"]).first().predicted_pay == 15_000
