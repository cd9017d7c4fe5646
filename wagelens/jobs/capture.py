"""Jobs that convert captured page elements into raw postings and persist them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators import capture
from wagelens.sources import csv_files, folders
from wagelens.sources.schemas import POSTING_FIELDS
from wagelens.sources.scratch import materialize, materialize_with_metrics, tidying
from wagelens.sources.tables import read_input
from wagelens.stores.archive import PostingArchive

log = logging.getLogger(__name__)


def save_postings(spark: SparkSession, elements: str, output: str) -> DataFrame:
    """Deduplicate the valid job cards, write them to CSV as raw postings, and return the postings."""
    folders.require_disjoint_paths(spark, elements, output)
    postings_df = materialize(
        capture.deduplicate_postings(read_input(spark, elements, "captured_elements"))
    )
    n_written = csv_files.write_csv(postings_df.select(*POSTING_FIELDS), output)
    log.info("capture: %d postings written to %s", n_written, output)
    return postings_df


def save_run_files(
    spark: SparkSession,
    elements: str,
    output: str,
    target: int = capture.DEFAULT_TARGET,
) -> DataFrame:
    """Write each run's first ``target`` postings to CSV, one directory per run, and return them."""
    limited_df = capture.take_first_postings(
        read_input(spark, elements, "captured_elements"), target, ["run_id"]
    )
    postings_df, metrics = materialize_with_metrics(
        limited_df, postings=F.count("*"), runs=F.count_if(F.col("record_no") == 1)
    )
    if metrics["postings"]:
        csv_files.write_csv_per_group(
            postings_df.drop("element_id"), output, "run_id", "record_no"
        )
    log.info(
        "capture: %d postings of %d runs written to %s",
        metrics["postings"],
        metrics["runs"],
        output,
    )
    return postings_df


@tidying
def merge_postings(
    spark: SparkSession, elements: str, archive: str, raw_postings: str | None = None
) -> int:
    """Insert the postings that are not yet in the archive, and return the number inserted.

    A new archive is seeded from ``raw_postings``, if provided.
    """
    table = PostingArchive(spark, archive)
    elements_df = read_input(spark, elements, "captured_elements")
    if raw_postings:
        table.start_from(read_input(spark, raw_postings, "raw_postings"))
    n_inserted = table.add_unseen(capture.deduplicate_postings(elements_df))
    log.info("merge: %d new postings added to %s", n_inserted, archive)
    return n_inserted
