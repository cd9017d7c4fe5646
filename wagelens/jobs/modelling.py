"""Jobs that train the salary model and run batch inference."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.model import evaluation, prediction
from wagelens.model.examples import is_eligible, training_rows
from wagelens.model.forest import DEFAULT_SETTINGS, ForestSettings, SalaryModel
from wagelens.sources.tables import read_input
from wagelens.stores.cleaned import CleanedTable

log = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    table: str,
    model: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the cleaned table, replace the saved model, and return its accuracy on both splits."""
    fitted_model, metrics_df = evaluation.train(
        _load_training_rows(spark, table), settings
    )
    fitted_model.save(model)
    top_features = fitted_model.importances().filter("in_top_ten").collect()
    ranking = (
        f"{row.feature_name} {row.importance:.3f}"
        for row in sorted(top_features, key=lambda row: row.rank_no)
    )
    log.info(
        "train: model with %d features saved to %s",
        fitted_model.catalog.n_features,
        model,
    )
    log.info("train: most important features: %s", ", ".join(ranking))
    log.info(
        "train: skills that a profile can list: %s",
        ", ".join(fitted_model.catalog.skill_choices),
    )
    return metrics_df


def refresh_model(
    spark: SparkSession,
    table: str,
    model: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a candidate on the cleaned table, and let it replace the saved model only if its test error is lower.

    Returns the accuracy of both, with the winner marked as ``chosen``.
    """
    current_model = SalaryModel.load(spark, model)
    candidate, comparison_df = evaluation.train_challenger(
        current_model, _load_training_rows(spark, table), settings
    )
    selected = comparison_df.filter("chosen").first()
    if selected.model_name == evaluation.CANDIDATE:
        candidate.save(model)
    log.info(
        "refresh: %s holds the %s model, with a test mae of %s",
        model,
        selected.model_name,
        selected.mae,
    )
    return comparison_df


def predict_pay(spark: SparkSession, profiles: str, model: str) -> DataFrame:
    """Predict monthly and annual pay for every candidate profile using the saved model."""
    return prediction.predict(
        SalaryModel.load(spark, model),
        read_input(spark, profiles, "candidate_profiles"),
    )


def _load_training_rows(spark: SparkSession, table: str) -> DataFrame:
    cleaned_df = CleanedTable(spark, table).read()
    n_stored, n_eligible = cleaned_df.agg(
        F.count("*"), F.count_if(is_eligible(cleaned_df))
    ).first()
    log.info(
        "train: %d postings stored, %d lost to the degree filter, %d left",
        n_stored,
        n_stored - n_eligible,
        n_eligible,
    )
    return training_rows(cleaned_df)
