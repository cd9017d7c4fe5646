"""Queries for salary model feature preparation, training, evaluation and prediction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wagelens.functions.skills import get_skill_columns
from wagelens.jobs.cleaning import revise_table
from wagelens.jobs.modelling import predict_pay, refresh_model
from wagelens.model import drift, effects, evaluation, examples, prediction
from wagelens.model.features import FeatureCatalog
from wagelens.operators.capture import deduplicate_postings
from wagelens.operators.cleaning import clean, parse_postings
from wagelens.operators.matching import profiles_to_postings
from wagelens.plans import inputs
from wagelens.plans.model.saved import saved_model, saved_model_path, train_and_save
from wagelens.sources.scratch import materialize, new_scratch_path
from wagelens.sources.tables import table_path

log = logging.getLogger(__name__)


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Select the training columns from postings that specify a degree."""
    return examples.training_rows(inputs.cleaned(spark, tables))


def feature_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List the model's feature names in order, with the number of training rows that have each."""
    catalog = FeatureCatalog.of(training_rows(spark, tables))
    log.info("skills that a profile can list: %s", ", ".join(catalog.skill_choices))
    return catalog.features()


def encode_features(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each training row as years of experience and the indexes of its skill, city and degree features."""
    df = materialize(training_rows(spark, tables))
    catalog = FeatureCatalog.of(df)
    return catalog.align(df, ["posting_id"]).select(
        "posting_id", "exp_years", catalog.active_indexes(), "avg_salary"
    )


def align_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Align each profile to the model's feature order, flagging cities and degrees unseen in training."""
    catalog = FeatureCatalog.of(training_rows(spark, tables))
    aligned = prediction.align_profiles(catalog, inputs.profiles(spark, tables))
    return aligned.select(
        "profile_id",
        "exp_years",
        catalog.active_indexes(),
        "unseen_city",
        "unseen_degree",
    )


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the training rows to a reproducible random 80/20 train/test split."""
    df = training_rows(spark, tables)
    split = examples.split_name(df).alias("split_name")
    return df.select("posting_id", "city_clean", "degree_value", "avg_salary", split)


def train_salary_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a random forest, and return its train and test metrics."""
    return train_and_save(spark, tables)


def refresh_salary_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compare a copy of the saved model with one retrained on the revised postings, and report which is kept."""
    model_copy_path = new_scratch_path(spark, "model")
    cleaned = inputs.stored_cleaned(spark, tables)
    saved_model(spark, tables, cleaned).save(model_copy_path)
    revise_table(spark, table_path(tables, "posting_revisions"), cleaned.path)
    return refresh_model(spark, cleaned.path, model_copy_path)


def model_input_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-feature drift of captured postings and candidate profiles from the training data."""
    baseline = training_rows(spark, tables)
    captured = examples.training_rows(
        clean(deduplicate_postings(inputs.elements(spark, tables)))
    )
    profiles = profiles_to_postings(
        inputs.profiles(spark, tables), get_skill_columns(baseline.schema)
    )
    return drift.compute_input_drift(
        baseline, {"captured": captured, "profiles": profiles}
    )


def cross_validate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Run five-fold cross-validation and return per-fold metrics to assess model stability."""
    return evaluation.cross_validate(training_rows(spark, tables))


def tune_forest_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the random forest's error at several tree depths and flag the best depth."""
    return evaluation.tune_depth(training_rows(spark, tables))


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by importance and flag the top ten."""
    return saved_model(spark, tables).importances()


def score_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the saved model's prediction and residual for each training row."""
    return evaluation.compute_residuals(
        saved_model(spark, tables), training_rows(spark, tables)
    )


def model_error_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the model's error and bias on the test set, per city and degree."""
    return evaluation.error_by_segment(
        saved_model(spark, tables), training_rows(spark, tables)
    )


def predict_salaries(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each candidate's monthly and annual market salary with the saved model."""
    return predict_pay(
        spark, table_path(tables, "candidate_profiles"), saved_model_path(spark, tables)
    )


def profile_skill_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the predicted salary uplift from each skill a candidate lacks."""
    return prediction.skill_uplift(
        saved_model(spark, tables), inputs.profiles(spark, tables)
    )


def predicted_degree_order(spark: SparkSession, tables: str) -> DataFrame:
    """Check per city whether predicted salary increases with degree, holding other features constant."""
    return prediction.degree_uplift(
        saved_model(spark, tables), inputs.profiles(spark, tables)
    )


def estimate_missing_salaries(spark: SparkSession, tables: str) -> DataFrame:
    """Impute salaries for postings whose salary is negotiable or unparseable."""
    return prediction.estimate_missing_pay(
        saved_model(spark, tables), parse_postings(inputs.raw(spark, tables))
    )


def additive_salary_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the effect in yuan of a year of experience and each skill, city and degree, holding the rest fixed."""
    return effects.additive_effects(training_rows(spark, tables))
