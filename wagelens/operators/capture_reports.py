"""Capture quality reports: yield per run and page, and consistency of the salary OCR readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.periods import utc_day
from wagelens.functions.text import text_digest
from wagelens.operators.capture import filter_valid_observations, find_card_observations
from wagelens.operators.ordering import with_running_totals
from wagelens.operators.parsing import with_repaired_salary
from wagelens.operators.tasks import repartition_by_salted_text
from wagelens.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6 percent.
SKETCH_BITS = 15


def run_yield(elements: DataFrame) -> DataFrame:
    """Count the pages, elements and cards in each run, with the cards broken down by outcome."""
    is_valid = F.col("digest").isNotNull()
    n_observations = F.col("sightings")
    digest_counts = materialize(
        _card_digests(elements)
        .groupBy("run_id", "digest")
        .agg(F.count("*").alias("sightings"), F.min("element_id").alias("first_id"))
    )
    page_counts = _count_page_elements(elements).select(
        "run_id", F.lit(1).alias("n_pages"), "n_elements"
    )
    outcomes = digest_counts.select(
        "run_id",
        n_observations.alias("n_cards"),
        F.when(~is_valid, n_observations).alias("n_rejected"),
        is_valid.cast("long").alias("n_postings"),
        F.when(is_valid, n_observations - 1).alias("n_repeats"),
    )
    first_runs = digest_counts.groupBy("digest").agg(
        F.min_by("run_id", "first_id").alias("run_id")
    )
    return _merge_counts(
        ["run_id"],
        page_counts,
        outcomes,
        first_runs.select("run_id", is_valid.cast("long").alias("n_first_found")),
    )


def page_progress(elements: DataFrame) -> DataFrame:
    """Count cards and postings new to the run per page, with a running total of saved postings in scan order."""
    page_key = ["run_id", "page_id"]
    cards = _card_digests(elements)
    # Rejected cards count as zero instead of being filtered out, so both uses of the cards share one shuffle.
    first_pages = cards.groupBy("run_id", "digest").agg(
        F.min_by("page_id", "element_id").alias("page_id")
    )
    counts = _merge_counts(
        page_key,
        elements.select(*page_key),
        cards.select(*page_key, F.lit(1).alias("n_cards")),
        first_pages.select(
            *page_key, F.col("digest").isNotNull().cast("int").alias("n_new")
        ),
    )
    progress = with_running_totals(
        counts,
        {"scan_no": F.lit(1), "n_saved": F.col("n_new")},
        ["page_id"],
        ["run_id"],
    )
    return progress.select(*page_key, "scan_no", "n_cards", "n_new", "n_saved")


def reading_consensus(elements: DataFrame) -> DataFrame:
    """Return the cards with conflicting salary readings, along with the first and the most frequent reading."""
    readings = _find_ambiguous_readings(elements)
    variants = readings.groupBy("raw_text", "salary").agg(
        F.count("*").alias("votes"), F.min("element_id").alias("first_id")
    )
    return (
        variants.groupBy("raw_text")
        .agg(
            F.sum("votes").alias("n_readings"),
            F.count("*").alias("n_variants"),
            F.min_by("salary", "first_id").alias("first_salary"),
            F.min_by("salary", F.struct(-F.col("votes"), "first_id")).alias(
                "majority_salary"
            ),
            F.max("votes").alias("n_majority"),
        )
        .filter(F.col("n_variants") > 1)
    )


def daily_coverage(elements: DataFrame) -> DataFrame:
    """Count valid observations per UTC day, with approximate daily and cumulative distinct card counts.

    Each day is reduced to one HyperLogLog sketch, so the running union reads one small row per day.
    """
    observations = filter_valid_observations(elements).select(
        "element_id",
        utc_day(F.col("captured_at")).alias("capture_day"),
        F.xxhash64("raw_text").alias("card"),
    )
    daily_sketches = (
        observations.distinct()
        .groupBy("capture_day")
        .agg(
            F.count("*").alias("n_sightings"),
            F.hll_sketch_agg("card", SKETCH_BITS).alias("sketch"),
        )
    )
    return daily_sketches.select(
        "capture_day",
        "n_sightings",
        F.hll_sketch_estimate("sketch").alias("cards_on_day"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy("capture_day"))
        ).alias("cards_to_date"),
    )


def _find_ambiguous_readings(elements: DataFrame) -> DataFrame:
    """Deduplicate valid observations and drop the cards known to have only one distinct salary reading.

    That drops most cards, so their texts are shuffled only here. Salted cards span tasks and are always kept.
    """
    observations = filter_valid_observations(elements).select(
        "element_id", "raw_text", "salary"
    )
    salted = repartition_by_salted_text(
        observations,
        "raw_text",
        "element_id",
        sized_by=elements.withColumnRenamed("text", "raw_text"),
    )
    ordered_window = Window.partitionBy("raw_text", "salt").orderBy(
        "salary", "element_id"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = salted.select(
        *observations.columns,
        (F.row_number().over(ordered_window) > F.rank().over(ordered_window)).alias(
            "is_copy"
        ),
        (
            F.col("salt").isNotNull()
            | (F.min("salary").over(full_window) != F.max("salary").over(full_window))
        ).alias("in_doubt"),
    )
    return flagged.filter(F.col("in_doubt") & ~F.col("is_copy")).select(
        *observations.columns
    )


def _count_page_elements(elements: DataFrame) -> DataFrame:
    distinct_elements = elements.select("element_id", "run_id", "page_id").distinct()
    return distinct_elements.groupBy("run_id", "page_id").agg(
        F.count("*").alias("n_elements")
    )


def _card_digests(elements: DataFrame) -> DataFrame:
    """Return distinct card elements with a digest in place of the text. The digest is null for rejected cards."""
    digest = F.when(F.col("salary").isNotNull(), text_digest(F.col("text")))
    cards = with_repaired_salary(find_card_observations(elements))
    return cards.select(
        "element_id", "run_id", "page_id", digest.alias("digest")
    ).distinct()


def _merge_counts(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different count columns and sum per key, emulating an outer join in a single shuffle."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    count_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )
