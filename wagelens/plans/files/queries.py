"""Queries for CSV ingestion and dataset export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.jobs.cleaning import clean_files
from wagelens.jobs.export import export_table
from wagelens.jobs.stages import run_stages
from wagelens.operators import deliveries, export
from wagelens.plans import inputs
from wagelens.sources.csv_files import read_csv, write_csv
from wagelens.sources.schemas import POSTING_FIELDS
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import read_table, table_path
from wagelens.stores.cleaned import CleanedTable


def read_posting_files(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw postings from input files encoded in UTF-8 or GBK."""
    return deliveries.parse_posting_files(read_table(spark, tables, "posting_files"))


def posting_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report each input file's encoding, whether it is readable, and its record count."""
    return deliveries.file_report(read_table(spark, tables, "posting_files"))


def load_and_clean_files(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned table that the cleaning job stores for the delivered files."""
    table = CleanedTable(spark, new_scratch_path(spark, "cleaned"))
    clean_files(spark, table_path(tables, "posting_files"), table.path)
    return table.read()


def raw_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the raw postings to CSV and read them back. The only change is that empty strings become null."""
    postings = inputs.raw(spark, tables).select(*POSTING_FIELDS)
    csv_dir = new_scratch_path(spark, "csv")
    return read_csv(spark, csv_dir) if write_csv(postings, csv_dir) else postings


def export_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Return cleaned postings with degree labels and skill tags, and write them to CSV with Chinese headers."""
    table = inputs.stored_cleaned(spark, tables)
    export_table(spark, table.path, new_scratch_path(spark, "export"))
    return export.export_rows(table.read())


def export_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the export's row count and mean salary, overall and per degree label."""
    return export.export_summary(inputs.cleaned(spark, tables))


def run_all_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Run the file cleaning, training and export stages and return one status row per stage."""
    return run_stages(
        spark, new_scratch_path(spark, "stages"), table_path(tables, "posting_files")
    )
