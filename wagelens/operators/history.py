"""SCD Type 2 history of cleaned postings, for point-in-time reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.cleaning import clean
from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import with_rank
from wagelens.operators.revisions import VERSION_COLUMNS, to_change_records
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules

VALIDITY_COLUMNS = ("version_no", "revision_id", "valid_from", "valid_to")


def posting_history(
    raw_postings: DataFrame, revisions: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """One row per version that was ever in the cleaned table, numbered from 1 within its posting.

    A period includes its start and excludes its end, and null means unbounded. A withdrawal, a version that cleaning
    drops and one that is superseded at its own instant give no row, but still end the version before. Only revised
    postings are sorted, and by ranges, so one with endless revisions spans many tasks.
    """
    revised_ids = LookupTable.of(
        revisions.select("posting_id").distinct(), ["posting_id"]
    )
    unchanged = clean(
        revised_ids.join(raw_postings, ["posting_id"], "left_anti"), rules
    )
    originals = revised_ids.join(raw_postings, ["posting_id"], "left_semi").withColumn(
        "withdrawn", F.lit(False)
    )
    versions = revisions.dropDuplicates(["revision_id"]).unionByName(
        originals, allowMissingColumns=True
    )

    ordered = with_rank(
        to_change_records(versions, rules), VERSION_COLUMNS, ["posting_id"], "step"
    )
    end_times = ordered.select(
        "posting_id",
        (F.col("step") - 1).alias("step"),
        F.col("revised_at").alias("valid_to"),
    )
    periods = ordered.join(end_times, ["posting_id", "step"], "left").withColumnRenamed(
        "revised_at", "valid_from"
    )
    effective = periods.filter(
        F.col("live") & F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    )
    numbered = with_rank(effective, ["step"], ["posting_id"], "version_no")
    history = numbered.unionByName(
        unchanged.withColumn("version_no", F.lit(1)), allowMissingColumns=True
    )
    return history.select(
        "posting_id", *VALIDITY_COLUMNS, *unchanged.drop("posting_id").columns
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """The cleaned table as it stood at an instant."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).drop(*VALIDITY_COLUMNS)
