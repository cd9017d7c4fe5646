"""Input loaders shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.jobs.cleaning import clean_table, revise_table
from wagelens.operators.cleaning import clean
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import read_table, table_path
from wagelens.stores.cleaned import CleanedTable


def elements(spark: SparkSession, tables: str) -> DataFrame:
    """Read the captured page elements."""
    return read_table(spark, tables, "captured_elements")


def raw(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw postings."""
    return read_table(spark, tables, "raw_postings")


def profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Read the candidate profiles."""
    return read_table(spark, tables, "candidate_profiles")


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw postings lazily, so column pruning skips the parsers a query does not need."""
    return clean(raw(spark, tables))


def stored_cleaned(spark: SparkSession, tables: str) -> CleanedTable:
    """A new cleaned table, written by the cleaning job."""
    table = CleanedTable(spark, new_scratch_path(spark, "cleaned"))
    clean_table(spark, table_path(tables, "raw_postings"), table.path)
    return table


def stored_revised(spark: SparkSession, tables: str) -> CleanedTable:
    """A new cleaned table to which all revisions have been applied."""
    table = stored_cleaned(spark, tables)
    revise_table(spark, table_path(tables, "posting_revisions"), table.path)
    return table
