"""Cache of the saved model for each directory of input tables.

Queries that apply the model load it from its saved path, so they all share the same model. They only run the
training job first if this Spark application has not yet trained on the current raw postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.jobs.modelling import train_model
from wagelens.model.forest import SalaryModel
from wagelens.plans import inputs
from wagelens.sources import folders
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import table_path
from wagelens.stores.cleaned import CleanedTable

_model_paths: dict[tuple, str] = {}


def train_and_save(
    spark: SparkSession, tables: str, cleaned: CleanedTable | None = None
) -> DataFrame:
    """Train and save a new model, cache its path, and return its evaluation metrics.

    Pass ``cleaned`` to avoid cleaning twice. It must hold these tables' postings with no revisions applied.
    """
    cache_key = _source(spark, tables)
    model_path = new_scratch_path(spark, "model")
    metrics = train_model(
        spark, (cleaned or inputs.stored_cleaned(spark, tables)).path, model_path
    )
    _model_paths[cache_key] = model_path
    return metrics


def saved_model_path(
    spark: SparkSession, tables: str, cleaned: CleanedTable | None = None
) -> str:
    """Return the path of the saved model for these tables, training it first if needed."""
    cache_key = _source(spark, tables)
    if cache_key not in _model_paths or not folders.exists(
        spark, _model_paths[cache_key]
    ):
        train_and_save(spark, tables, cleaned)
    return _model_paths[cache_key]


def saved_model(
    spark: SparkSession, tables: str, cleaned: CleanedTable | None = None
) -> SalaryModel:
    """Load the saved model for these tables, training it first if needed."""
    return SalaryModel.load(spark, saved_model_path(spark, tables, cleaned))


def _source(spark: SparkSession, tables: str) -> tuple:
    postings_path = table_path(tables, "raw_postings")
    folders.require(spark, postings_path, "raw_postings")
    return (
        spark.sparkContext.applicationId,
        postings_path,
        folders.fingerprint(spark, postings_path),
    )
