"""Queries that extract raw postings from captured pages and report on the capture process."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.jobs import capture as jobs
from wagelens.operators import capture, capture_reports, market
from wagelens.operators.cleaning import clean
from wagelens.operators.parsing import with_repaired_salary
from wagelens.plans import inputs
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import table_path
from wagelens.stores.archive import PostingArchive


def select_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Select each page's job cards by card class, falling back to list items that look like cards."""
    return capture.select_cards(inputs.elements(spark, tables))


def repair_salary_text(spark: SparkSession, tables: str) -> DataFrame:
    """Repair each element's OCR salary text by removing noise and restoring a missing hyphen."""
    return (
        with_repaired_salary(inputs.elements(spark, tables))
        .select("element_id", "salary")
        .distinct()
    )


def cards_to_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each card with a valid salary to a raw posting with a title and a best-effort city."""
    return capture.extract_valid_cards(inputs.elements(spark, tables))


def capture_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate postings by card text, keeping the first valid occurrence, and also write them to CSV."""
    return jobs.save_postings(
        spark,
        table_path(tables, "captured_elements"),
        new_scratch_path(spark, "postings"),
    )


def capture_run_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's first 300 distinct postings and write one CSV file per run."""
    return jobs.save_run_files(
        spark, table_path(tables, "captured_elements"), new_scratch_path(spark, "runs")
    )


def first_n_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 300 postings, applying the capture limit across all runs rather than per run."""
    return capture.take_first_postings(inputs.elements(spark, tables))


def merge_new_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw postings after appending captured cards whose text is not already present."""
    archive = PostingArchive(spark, new_scratch_path(spark, "archive"))
    elements_path = table_path(tables, "captured_elements")
    postings_path = table_path(tables, "raw_postings")
    jobs.merge_postings(spark, elements_path, archive.path, postings_path)
    return archive.read()


def capture_run_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Count each run's cards: total, dropped for an unparseable salary, duplicate and new."""
    return capture_reports.run_yield(inputs.elements(spark, tables))


def capture_page_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Report each run's progress by page to show where scrolling stops yielding new postings."""
    return capture_reports.page_progress(inputs.elements(spark, tables))


def salary_reading_consensus(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the first and majority values for cards with conflicting OCR salaries."""
    return capture_reports.reading_consensus(inputs.elements(spark, tables))


def approx_distinct_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate daily and cumulative distinct card counts to assess capture coverage."""
    return capture_reports.daily_coverage(inputs.elements(spark, tables))


def capture_city_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank cities by salary directly from captured pages, after deduplicating cards."""
    return market.city_ranking(
        clean(capture.deduplicate_postings(inputs.elements(spark, tables)))
    )


def weekly_salary_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and median salary of new postings per city and week."""
    return market.weekly_trend(
        clean(
            capture.deduplicate_postings(
                inputs.elements(spark, tables), keep=["captured_at"]
            )
        )
    )
