"""Model evaluation: holdout metrics, cross-validation, depth tuning and per-segment error."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.sampling import uniform_draw
from wagelens.model.examples import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    WeightedExamples,
    feature_columns,
    split_name,
)
from wagelens.model.features import FeatureCatalog
from wagelens.model.forest import DEFAULT_SETTINGS, ForestSettings, SalaryModel
from wagelens.operators import pay_counts
from wagelens.operators.ordering import with_rank_single_partition
from wagelens.sources.schemas import get_posting_key
from wagelens.sources.scratch import materialize

CANDIDATE_DEPTHS = (2, 4, 8, 12)
CURRENT, CANDIDATE = "current", "candidate"


def train(
    rows: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> tuple[SalaryModel, DataFrame]:
    """Fit a model using an 80/20 train/test split and return it with metrics for both splits."""
    examples = WeightedExamples.of(rows, split_name(rows, settings.seed))
    catalog = FeatureCatalog.of(examples.table)
    train_df = examples.table.filter(F.col("part") == TRAIN)
    model = SalaryModel.fit(train_df, catalog, settings)
    metrics_df = _compute_metrics(model, examples.table, [TRAIN, TEST]).select(
        F.col("part").alias("split_name"),
        _n_total(examples),
        F.lit(catalog.n_features).alias("n_features"),
        "n_rows",
        "r2",
        "mae",
        "baseline_mae",
    )
    return model, metrics_df


def train_challenger(
    current_model: SalaryModel,
    rows: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> tuple[SalaryModel, DataFrame]:
    """Fit a candidate model and return it with both models' test metrics. The current model is chosen on a tie.

    The split reuses the current model's seed, so no test rows leak into either model's training data.
    """
    settings = replace(settings, seed=current_model.forest.getSeed())
    examples = WeightedExamples.of(rows, split_name(rows, settings.seed))
    train_df = examples.table.filter(F.col("part") == TRAIN)
    candidate_model = SalaryModel.fit(
        train_df, FeatureCatalog.of(examples.table), settings
    )

    def evaluate_model(name: str, model: SalaryModel) -> DataFrame:
        n_features = F.lit(model.catalog.n_features).alias("n_features")
        count_cols = [_n_total(examples), F.col("n_rows").alias("n_test"), n_features]
        metrics_df = _compute_metrics(model, examples.table, [TEST])
        return metrics_df.select(
            F.lit(name).alias("model_name"), *count_cols, "r2", "mae", "baseline_mae"
        )

    def get_mae(name: str) -> Column:
        return F.max(F.when(F.col("model_name") == name, F.col("mae"))).over(
            Window.partitionBy()
        )

    best_model_name = F.when(
        get_mae(CANDIDATE) < get_mae(CURRENT), CANDIDATE
    ).otherwise(CURRENT)
    comparison_df = evaluate_model(CURRENT, current_model).union(
        evaluate_model(CANDIDATE, candidate_model)
    )
    return candidate_model, materialize(
        comparison_df.withColumn("chosen", F.col("model_name") == best_model_name)
    )


def cross_validate(
    rows: DataFrame, folds: int = 5, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run k-fold cross-validation and return the metrics for each held-out fold."""
    fold_no = (
        F.floor(uniform_draw(get_posting_key(rows), "fold", settings.seed) * folds) + 1
    ).cast("int")
    examples = WeightedExamples.of(rows, fold_no)
    catalog = FeatureCatalog.of(examples.table)

    def evaluate_fold(fold: int) -> DataFrame:
        train_df = examples.table.filter(F.col("part") != fold)
        return _compute_metrics(
            SalaryModel.fit(train_df, catalog, settings), examples.table, [fold]
        )

    return _run_parallel_trials(examples, evaluate_fold, range(1, folds + 1)).select(
        F.col("part").alias("fold_no"),
        _n_total(examples),
        F.col("n_rows").alias("n_test"),
        "r2",
        "mae",
        "baseline_mae",
    )


def tune_depth(
    rows: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate each depth on 20% of the train split and flag the lowest MAE. The test split stays held out."""
    is_validation = (
        uniform_draw(get_posting_key(rows), "validation", settings.seed) < TEST_FRACTION
    )
    part = (
        F.when(split_name(rows, settings.seed) == TEST, TEST)
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    examples = WeightedExamples.of(rows, part)
    fit_df = examples.table.filter(F.col("part") == "fit")
    models = SalaryModel.fit_depths(
        fit_df, FeatureCatalog.of(examples.table), depths, settings
    )

    def get_metric(part_name: str, metric: str) -> Column:
        return F.max(F.when(F.col("part") == part_name, F.col(metric)))

    def evaluate_depth(depth: int) -> DataFrame:
        return _compute_metrics(
            models[depth], examples.table, ["fit", "validation"]
        ).agg(
            F.lit(depth).alias("max_depth"),
            _n_total(examples),
            get_metric("fit", "n_rows").alias("n_fit"),
            get_metric("validation", "n_rows").alias("n_validation"),
            get_metric("fit", "mae").alias("fit_mae"),
            get_metric("validation", "mae").alias("validation_mae"),
        )

    ranked_df = with_rank_single_partition(
        _run_parallel_trials(examples, evaluate_depth, depths),
        ["validation_mae", "max_depth"],
    )
    return ranked_df.withColumn("chosen", F.col("rank_no") == 1).drop("rank_no")


def compute_residuals(model: SalaryModel, rows: DataFrame) -> DataFrame:
    """Return each training row's split, prediction and residual (actual minus predicted pay)."""
    key_cols = get_posting_key(rows)
    scored_df = model.estimate(materialize(rows), key_cols).withColumn(
        "split_name", split_name(rows, model.forest.getSeed())
    )
    return scored_df.select(
        *key_cols,
        "avg_salary",
        "split_name",
        "predicted_pay",
        _residual().alias("residual"),
    )


def error_by_segment(model: SalaryModel, rows: DataFrame) -> DataFrame:
    """Compute test MAE and bias (mean residual) for each city and degree."""
    examples_df = WeightedExamples.of(
        rows, split_name(rows, model.forest.getSeed())
    ).table
    is_test = F.col("part") == TEST
    return (
        model.estimate(examples_df, examples_df.columns)
        .groupBy("city_clean", "degree_value")
        .agg(
            pay_counts.n_postings().alias("n_postings"),
            pay_counts.mean().alias("mean_pay"),
            pay_counts.n_postings(is_test).alias("n_test"),
            pay_counts.mean(F.when(is_test, F.abs(_residual()))).alias("mae"),
            pay_counts.mean(F.when(is_test, _residual())).alias("bias"),
        )
    )


def _compute_metrics(
    model: SalaryModel, examples_df: DataFrame, parts: list
) -> DataFrame:
    """Return one row of metrics per part, including empty parts. The baseline always predicts the training mean."""
    scored_df = model.estimate(
        examples_df.filter(F.col("part").isin(parts)),
        [*feature_columns(examples_df), "avg_salary"],
    )
    baseline_error = F.col("avg_salary") - model.train_mean
    variance = (
        pay_counts.mean(baseline_error * baseline_error)
        - pay_counts.mean(baseline_error) ** 2
    )
    has_variance = F.min("avg_salary") < F.max("avg_salary")
    metrics_df = scored_df.groupBy("part").agg(
        pay_counts.n_postings().alias("n_rows"),
        F.when(
            has_variance, 1 - F.try_divide(pay_counts.mean(_residual() ** 2), variance)
        ).alias("r2"),
        pay_counts.mean(F.abs(_residual())).alias("mae"),
        pay_counts.mean(F.abs(baseline_error)).alias("baseline_mae"),
    )
    parts_df = examples_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(parts)).alias("part")
    )
    return parts_df.join(metrics_df, "part", "left").fillna(0, "n_rows")


def _run_parallel_trials(
    examples: WeightedExamples,
    trial_fn: Callable[[int], DataFrame],
    params: Sequence[int],
) -> DataFrame:
    """Run trials concurrently and union the results. A single fit would leave executors idle between tree levels."""
    with ThreadPoolExecutor(len(params)) as pool:
        inherit_properties = inheritable_thread_target(examples.table.sparkSession)
        futures = [pool.submit(inherit_properties(trial_fn), param) for param in params]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))


def _residual() -> Column:
    return F.col("avg_salary") - F.col("predicted_pay")


def _n_total(examples: WeightedExamples) -> Column:
    return F.lit(examples.n_postings).cast("long").alias("n_total")
