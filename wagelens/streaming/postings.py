"""Streaming jobs for delivered files, raw postings and revisions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagelens.operators.cleaning import clean
from wagelens.operators.deliveries import Delivery
from wagelens.operators.market import segment_totals
from wagelens.stores.cleaned import CleanedTable
from wagelens.stores.table import StoredTable
from wagelens.streaming.runtime import Schedule
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules

log = logging.getLogger(__name__)

TOTALS_SCHEMA = "city_clean string, degree_value int, n_postings bigint, mean_pay double, top_pay double"
_TOTALS_OUTPUT_KIND = "market totals"


def start_cleaning(
    files: DataFrame,
    schedule: Schedule,
    table: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append the cleaned postings of each arriving file to a cleaned table, and list unreadable files with it."""
    schedule.require_own(files.sparkSession, table)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery.of(batch_df)
        unreadable_df = delivery.unreadable if delivery.n_unreadable else None
        CleanedTable(batch_df.sparkSession, table).append(
            batch_id, clean(delivery.postings, rules), unreadable_df
        )
        if delivery.n_unreadable:
            log.warning(
                "clean: %d more unreadable files, listed with the table %s",
                delivery.n_unreadable,
                table,
            )

    return schedule.each_batch(files, load_batch)


def start_totals(
    postings: DataFrame,
    schedule: Schedule,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish the running posting count, mean pay and maximum pay per city and degree."""
    table = StoredTable(postings.sparkSession, output, _TOTALS_OUTPUT_KIND)
    return schedule.publish_totals(segment_totals(clean(postings, rules)), table)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the totals as of the last completed micro-batch."""
    return StoredTable(spark, output, _TOTALS_OUTPUT_KIND).read(TOTALS_SCHEMA)


def start_revising(
    revisions: DataFrame, schedule: Schedule, table: str
) -> StreamingQuery:
    """Apply revisions to the cleaned table as they arrive.

    The table records which revision each posting is at, removed ones included, so the query needs no state
    and a stale or replayed revision changes nothing.
    """

    def apply_revisions(batch_df: DataFrame, batch_id: int) -> None:
        counts = CleanedTable(batch_df.sparkSession, table).revise(batch_df)
        log.info(
            "revise: batch %d wrote %d postings and removed %d",
            batch_id,
            counts.written,
            counts.removed,
        )

    CleanedTable(revisions.sparkSession, table).require()
    return schedule.each_batch(revisions, apply_revisions)
