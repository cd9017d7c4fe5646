"""Jobs that build the cleaned table and keep it current."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from wagelens.operators import audit, deliveries, history
from wagelens.operators.cleaning import clean
from wagelens.sources import folders
from wagelens.sources.csv_files import read_delivered_folder
from wagelens.sources.scratch import tidying
from wagelens.sources.tables import read_input
from wagelens.stores.archive import read_postings
from wagelens.stores.cleaned import CleanedTable, RevisionCounts
from wagelens.stores.table import StoredTable
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules

log = logging.getLogger(__name__)

_HISTORY_KIND = "posting history"


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of the postings a cleaning job loaded, dropped and stored, and of the files it skipped."""

    loaded: int
    without_pay: int
    outside_band: int
    stored: int
    unreadable_files: int = 0


def clean_table(
    spark: SparkSession,
    raw_postings: str,
    table: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningCounts:
    """Replace the cleaned table with the cleaned raw postings, in one pass."""
    folders.require_disjoint_paths(spark, raw_postings, table)
    return _clean_and_write(
        read_postings(spark, raw_postings), CleanedTable(spark, table), rules
    )


@tidying
def clean_files(
    spark: SparkSession, files: str, table: str, rules: CleaningRules = DEFAULT_RULES
) -> CleaningCounts:
    """Replace the cleaned table with the cleaned postings of delivered CSV files.

    ``files`` is a ``posting_files`` table if it ends in ``.parquet``, and otherwise a CSV file or a folder of
    them. Unreadable files are skipped and listed with the table.
    """
    folders.require_disjoint_paths(spark, files, table)
    is_table = files.rstrip("/").endswith(".parquet")
    files_df = (
        read_input(spark, files, "posting_files")
        if is_table
        else read_delivered_folder(spark, files)
    )
    delivery = deliveries.Delivery.of(files_df)
    unreadable_df = delivery.unreadable if delivery.n_unreadable else None
    counts = _clean_and_write(
        delivery.postings, CleanedTable(spark, table), rules, unreadable_df
    )
    if delivery.n_unreadable:
        log.warning(
            "clean: %d unreadable files, listed with the table %s",
            delivery.n_unreadable,
            table,
        )
    return replace(counts, unreadable_files=delivery.n_unreadable)


@tidying
def revise_table(spark: SparkSession, revisions: str, table: str) -> RevisionCounts:
    """Apply corrected, new and withdrawn postings to the cleaned table, cleaning only those, by its own rules."""
    counts = CleanedTable(spark, table).revise(
        read_input(spark, revisions, "posting_revisions")
    )
    log.info(
        "revise: %d postings inserted or replaced and %d removed in %s",
        counts.written,
        counts.removed,
        table,
    )
    return counts


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the table's revisions to avoid merge-on-read. Readers are unaffected while compaction runs."""
    compacted = CleanedTable(spark, table).compact()
    log.info(
        "compact: %s %s",
        table,
        "now has its revisions merged in" if compacted else "has nothing to merge",
    )


@tidying
def store_history(
    spark: SparkSession,
    raw_postings: str,
    revisions: str,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the history table with every cleaned posting version and its validity period, and return it."""
    inputs = read_input(spark, raw_postings, "raw_postings"), read_input(
        spark, revisions, "posting_revisions"
    )
    table = StoredTable(spark, output, _HISTORY_KIND)
    table.replace(history.posting_history(*inputs, rules))
    log.info("history: written to %s", output)
    return table.read()


def read_as_of(
    spark: SparkSession, history_path: str, timestamp: datetime
) -> DataFrame:
    """The cleaned table as it stood at an instant, from the stored history."""
    return history.as_of(
        StoredTable(spark, history_path, _HISTORY_KIND).read(), timestamp
    )


def _clean_and_write(
    postings_df: DataFrame,
    table: CleanedTable,
    rules: CleaningRules,
    unreadable_df: DataFrame | None = None,
) -> CleaningCounts:
    observation = Observation()
    table.replace(clean(postings_df, rules, observation), unreadable_df)
    n_loaded, n_parsed, n_stored = (
        observation.get[name] for name in ("loaded", "parsed", "kept")
    )
    log.info(
        "clean: %d postings loaded, %d without readable pay, %d outside the pay band, %d stored in %s",
        n_loaded,
        n_loaded - n_parsed,
        n_parsed - n_stored,
        n_stored,
        table.path,
    )
    if log.isEnabledFor(logging.INFO):
        for row in audit.latest_postings(table.read()).collect():
            log.info(
                "clean: spot check, %s was read from %r", row.city_clean, row.raw_text
            )
    return CleaningCounts(n_loaded, n_loaded - n_parsed, n_parsed - n_stored, n_stored)
