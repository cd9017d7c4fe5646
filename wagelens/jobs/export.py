"""The job that publishes the cleaned table as a CSV data set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wagelens.operators.export import export_rows, export_summary, with_headers
from wagelens.sources import folders
from wagelens.sources.csv_files import write_csv
from wagelens.stores.cleaned import CleanedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportCounts:
    """Rows in the cleaned table, and records in the written CSV."""

    stored: int
    written: int


def export_table(
    spark: SparkSession, table: str, output: str, band: Sequence[float] | None = None
) -> ExportCounts:
    """Overwrite the CSV export with the cleaned postings, using Chinese headers. An empty result is not written."""
    folders.require_disjoint_paths(spark, table, output)
    cleaned_df = CleanedTable(spark, table).read()
    n_stored = cleaned_df.count()
    n_written = write_csv(with_headers(export_rows(cleaned_df, band)), output)
    log.info(
        "export: %d postings stored, %d outside the pay band, %d written",
        n_stored,
        n_stored - n_written,
        n_written,
    )
    if not n_written:
        log.warning("export: nothing to write, so %s is left as it was", output)
    elif log.isEnabledFor(logging.INFO):
        summary_rows = export_summary(cleaned_df, band).orderBy("rank_no").collect()
        by_degree = ", ".join(
            f"{row.degree_label} {row.mean_pay:.0f}" for row in summary_rows
        )
        log.info(
            "export: mean pay is %d yuan a month; by degree: %s",
            summary_rows[0].overall_mean_pay,
            by_degree,
        )
    return ExportCounts(n_stored, n_written)
