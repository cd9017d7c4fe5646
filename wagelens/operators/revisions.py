"""Apply corrections, additions and withdrawals to cleaned postings.

A *change record* is a cleaned revision. It is an upsert if ``live`` is true and a delete otherwise.
The latest version of each posting takes precedence, so out-of-order and duplicate changes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.cleaning import in_pay_band, parse_postings
from wagelens.operators.ordering import top_n_per_group
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules

# Revisions of one posting are ordered by these columns.
VERSION_COLUMNS = ("revised_at", "revision_id")


def newest(revisions: DataFrame) -> DataFrame:
    """Return the latest revision or change record for each posting."""
    return top_n_per_group(
        revisions, 1, [F.desc(name) for name in VERSION_COLUMNS], ["posting_id"]
    ).drop("rank_no")


def filter_newer_revisions(revisions: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the revisions that are newer than every applied revision of the same posting."""
    existing = applied.select(
        F.col("posting_id").alias("known_id"),
        F.struct(*VERSION_COLUMNS).alias("known_version"),
    )
    is_stale = (F.col("posting_id") == F.col("known_id")) & (
        F.struct(*VERSION_COLUMNS) <= F.col("known_version")
    )
    return revisions.join(existing.hint("merge"), is_stale, "left_anti")


def to_change_records(
    revisions: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean revisions into change records. Withdrawals and revisions without plausible pay become deletes."""
    is_live = F.coalesce(~F.col("withdrawn") & in_pay_band(rules), F.lit(False))
    return (
        parse_postings(revisions, rules).withColumn("live", is_live).drop("withdrawn")
    )


def with_revision_ids(cleaned: DataFrame) -> DataFrame:
    """Return cleaned postings with ``revision_id`` after the key column; it is null for unrevised postings."""
    revision_id = (
        F.col("revision_id")
        if "revision_id" in cleaned.columns
        else F.lit(None).cast("long")
    )
    data_cols = cleaned.drop("posting_id", "revision_id").columns
    return cleaned.select("posting_id", revision_id.alias("revision_id"), *data_cols)


def apply_changes(cleaned: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to cleaned postings, recording each row's source ``revision_id``, if any."""
    unchanged = with_revision_ids(
        cleaned.join(
            changes.select("posting_id").hint("merge"), "posting_id", "left_anti"
        )
    )
    return unchanged.unionByName(
        newest(changes).filter("live").select(*unchanged.columns)
    )
