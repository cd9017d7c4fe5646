"""Each parser on its own, and the cleaned table that they build together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.requirements import degree_label
from wagelens.functions.skills import get_skill_columns, skill_tags
from wagelens.jobs.cleaning import compact_table, store_history
from wagelens.operators import parsing, revisions
from wagelens.plans import inputs
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import read_table, table_path

# Number of batches in which revisions are applied before compaction.
REVISION_BATCHES = 3


def resolve_city(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each posting's city from the bottom of its card, ignoring cities in employer names."""
    return parsing.with_city(inputs.raw(spark, tables)).select(
        "posting_id", "city_clean"
    )


def parse_salary(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each posting's minimum, maximum and midpoint monthly salary in yuan."""
    return parsing.with_pay(inputs.raw(spark, tables)).select(
        "posting_id", *parsing.PAY_COLUMNS
    )


def parse_experience(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each posting's required years of experience."""
    return parsing.with_experience(inputs.raw(spark, tables)).select(
        "posting_id", "exp_years"
    )


def parse_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each posting's required degree into a code and a label."""
    degrees = parsing.with_degree(inputs.raw(spark, tables))
    return degrees.select(
        "posting_id",
        "degree_value",
        degree_label(F.col("degree_value")).alias("degree_label"),
    )


def skill_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Return which of the nine built-in skills each posting mentions, as flags and as readable tags."""
    flagged = parsing.with_skill_flags(inputs.raw(spark, tables))
    skill_cols = get_skill_columns(flagged.schema)
    return flagged.select(
        "posting_id", *skill_cols, skill_tags(skill_cols).alias("skill_tags")
    )


def clean_postings(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned table that the cleaning job stores for the raw postings."""
    return inputs.stored_cleaned(spark, tables).read()


def upsert_cleaned_postings(spark: SparkSession, tables: str) -> DataFrame:
    """The stored cleaned table after each posting's latest revision has been applied to it."""
    return inputs.stored_revised(spark, tables).read_with_revision_ids()


def compact_cleaned_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Apply revisions, compact the table, replay the stale revisions and return each posting's stored record."""
    table = inputs.stored_cleaned(spark, tables)
    all_revisions = read_table(spark, tables, "posting_revisions")
    for batch_id in range(REVISION_BATCHES):
        table.revise(
            all_revisions.filter(
                F.pmod(F.xxhash64("revision_id"), F.lit(REVISION_BATCHES)) == batch_id
            )
        )
    compact_table(spark, table.path)
    table.revise(
        all_revisions.join(revisions.newest(all_revisions), "revision_id", "left_anti")
    )
    return table.records()


def posting_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return every cleaned version of each posting with its validity interval (SCD Type 2)."""
    source_paths = (
        table_path(tables, name) for name in ("raw_postings", "posting_revisions")
    )
    return store_history(spark, *source_paths, new_scratch_path(spark, "history"))
