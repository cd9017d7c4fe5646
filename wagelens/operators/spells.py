"""Sessionize job card observations into listing sessions (spells).

Observations are first aggregated into *partial sessions*: one row per card and tumbling window, where the window
length equals the session gap. Observations in the same window always share a session, so this step is lossless.
Partial sessions can be built batch by batch in any order, and even a card that appears on every page produces only
one row per window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wagelens.functions.periods import to_microseconds, period_start

# A card that is not observed for longer than this is considered delisted.
SESSION_GAP = timedelta(hours=168)

SPELL_SCHEMA = (
    "raw_text string, first_seen timestamp, last_seen timestamp, n_sightings bigint"
)


def build_partial_sessions(
    observations: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate observations with ``text`` and ``captured_at`` columns into partial sessions."""
    spans = observations.select("text", "captured_at", "captured_at", F.lit(1))
    return _merge_spans_by_period(
        spans.toDF("raw_text", "first_seen", "last_seen", "n_sightings"), max_gap
    )


def spells(partial_sessions: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial sessions from any number of batches. ``max_gap`` must match the value used to build them."""
    card_window = Window.partitionBy("raw_text").orderBy("first_seen")
    gap = F.unix_micros("first_seen") - F.unix_micros(
        F.lag("last_seen").over(card_window)
    )
    sessionized = (
        _merge_spans_by_period(partial_sessions, max_gap)
        .withColumn("comes_back", gap > to_microseconds(max_gap))
        .withColumn("spell_no", F.count_if("comes_back").over(card_window))
    )
    return _span(sessionized.groupBy("raw_text", "spell_no")).drop("spell_no")


def _merge_spans_by_period(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    return _span(
        spans.groupBy(
            "raw_text", period_start(F.col("first_seen"), max_gap).alias("period")
        )
    ).drop("period")


def _span(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_sightings").alias("n_sightings"),
    )
