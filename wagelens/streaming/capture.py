"""Streaming jobs for captured page elements."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagelens.functions.cards import has_card_class
from wagelens.functions.periods import period_start
from wagelens.operators import spells
from wagelens.operators.capture import deduplicate_postings
from wagelens.operators.parsing import with_repaired_salary
from wagelens.sources.tables import read_or_empty
from wagelens.stores.archive import PostingArchive
from wagelens.stores.table import StoredTable
from wagelens.streaming.runtime import Schedule, write_batch

log = logging.getLogger(__name__)

HEALTH_SCHEMA = "hour_start timestamp, n_elements bigint, n_marked bigint, n_unreadable bigint, unreadable_share double"
_HEALTH_OUTPUT_KIND = "capture health"


def start_ingest(
    elements: DataFrame, schedule: Schedule, archive: str
) -> StreamingQuery:
    """Append valid, previously unseen cards to the posting archive. A page must not be split across micro-batches."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        num_added = PostingArchive(batch_df.sparkSession, archive).add_unseen(
            deduplicate_postings(batch_df)
        )
        log.info("ingest: batch %d added %d postings", batch_id, num_added)

    return schedule.each_batch(elements, ingest_batch)


def start_health(
    elements: DataFrame, schedule: Schedule, output: str
) -> StreamingQuery:
    """Publish counts per UTC hour of all elements, elements marked as cards, and cards without a valid salary.

    A drop in ``n_marked`` indicates a page layout change, and a rise in ``n_unreadable`` indicates that text
    recognition is failing. Elements are reduced to two flags before the deduplication shuffle.
    """
    is_card = has_card_class(F.col("css_class"))
    flags_df = with_repaired_salary(elements).select(
        "element_id",
        period_start(F.col("captured_at"), timedelta(hours=1)).alias("hour_start"),
        is_card.alias("marked"),
        (is_card & F.col("salary").isNull()).alias("unreadable"),
    )
    hourly_df = (
        flags_df.dropDuplicates(["element_id"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_elements"),
            F.count_if("marked").alias("n_marked"),
            F.count_if("unreadable").alias("n_unreadable"),
        )
        .withColumn("unreadable_share", F.try_divide("n_unreadable", "n_marked"))
    )
    return schedule.publish_totals(
        hourly_df, StoredTable(elements.sparkSession, output, _HEALTH_OUTPUT_KIND)
    )


def read_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly health metrics as of the last completed micro-batch."""
    return StoredTable(spark, output, _HEALTH_OUTPUT_KIND).read(HEALTH_SCHEMA)


def start_spells(
    elements: DataFrame, schedule: Schedule, output: str
) -> StreamingQuery:
    """Track when each marked card is listed. Use ``read_listing_sessions`` to read the resulting sessions.

    Streaming state holds only element IDs. The output is append-only: each micro-batch adds its partial sessions.
    """
    schedule.require_own(elements.sparkSession, output)
    cards_df = elements.filter(
        has_card_class(F.col("css_class")) & F.col("text").isNotNull()
    )
    observations_df = cards_df.select(
        "element_id", "text", "captured_at"
    ).dropDuplicates(["element_id"])

    def write_partial_sessions(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            spells.build_partial_sessions(batch_df), output, "listing spells", batch_id
        )

    return schedule.each_batch(observations_df, write_partial_sessions)


def read_listing_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return the listing sessions for all observations recorded so far, including open sessions."""
    return spells.spells(read_or_empty(spark, output, spells.SPELL_SCHEMA))
