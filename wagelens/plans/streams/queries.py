"""Each query replays an input table through a streaming job, with restarts, and returns the job's final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators.cleaning import clean
from wagelens.plans import inputs
from wagelens.plans.model.saved import saved_model
from wagelens.sources import folders
from wagelens.sources.schemas import FILE_POSTINGS
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import create_empty_df, read_or_empty
from wagelens.stores.archive import PostingArchive
from wagelens.stores.cleaned import CleanedTable
from wagelens.streaming import capture, postings, predictions
from wagelens.streaming.replay import replay


def stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest postings deduplicated by card text, appending each in the first micro-batch with a valid occurrence."""
    archive = PostingArchive(spark, new_scratch_path(spark, "archive"))
    replay(
        spark,
        tables,
        "captured_elements",
        partial(capture.start_ingest, archive=archive.path),
    )
    ingested = archive.read().withColumnRenamed("source_id", "element_id")
    return ingested.select("raw_text", "element_id", "title", "salary", "city")


def stream_capture_health(spark: SparkSession, tables: str) -> DataFrame:
    """Report hourly counts of elements and of those marked as cards, and the share of cards with no valid salary."""
    output_path = new_scratch_path(spark, "health")
    replay(
        spark,
        tables,
        "captured_elements",
        partial(capture.start_health, output=output_path),
    )
    return capture.read_health(spark, output_path)


def stream_listing_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Build each card's listing sessions, starting a new session after a gap of more than a week."""
    output_path = new_scratch_path(spark, "spells")
    replay(
        spark,
        tables,
        "captured_elements",
        partial(capture.start_spells, output=output_path),
    )
    return capture.read_listing_sessions(spark, output_path)


def stream_clean_files(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned table built up from delivered files as they arrive, each exactly once."""
    table = CleanedTable(spark, new_scratch_path(spark, "cleaned"))
    replay(
        spark,
        tables,
        "posting_files",
        partial(postings.start_cleaning, table=table.path),
    )
    return (
        table.read()
        if folders.exists(spark, table.path)
        else clean(create_empty_df(spark, FILE_POSTINGS))
    )


def stream_market_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the posting count and mean and maximum salary per city and degree as raw postings arrive."""
    output_path = new_scratch_path(spark, "totals")
    replay(
        spark,
        tables,
        "raw_postings",
        partial(postings.start_totals, output=output_path),
    )
    return postings.read_totals(spark, output_path)


def stream_apply_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """The stored cleaned table after revisions have been applied as they arrived, out of order."""
    table = inputs.stored_cleaned(spark, tables)
    replay(
        spark,
        tables,
        "posting_revisions",
        partial(postings.start_revising, table=table.path),
    )
    return table.read_with_revision_ids()


def stream_predict_salaries(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each candidate's monthly and annual salary with the saved model as profiles arrive."""
    model = saved_model(spark, tables)
    output_path = new_scratch_path(spark, "answers")
    replay(
        spark,
        tables,
        "candidate_profiles",
        partial(predictions.start_predicting, model=model, output=output_path),
    )
    return read_or_empty(spark, output_path, predictions.PREDICTION_SCHEMA)
