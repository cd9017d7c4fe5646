"""Jobs that report on the stored cleaned table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.jobs.cleaning import read_as_of
from wagelens.operators import audit, export, glyphs, market, outliers, sketches, skills
from wagelens.operators.parsing import with_pay
from wagelens.sources.scratch import materialize_with_metrics
from wagelens.stores.archive import read_postings
from wagelens.stores.cleaned import CleanedTable

log = logging.getLogger(__name__)

# Reports whose only input is the cleaned postings.
TABLE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpis": market.kpis,
    "cities": market.city_ranking,
    "city-choices": market.city_choices,
    "districts": market.district_ranking,
    "employers": market.top_employers,
    "degrees": market.degree_share,
    "degree-boxes": outliers.degree_boxes,
    "benchmark": market.benchmark_cube,
    "quantiles": sketches.pay_quantiles,
    "skills": skills.skill_premium,
    "skills-like-for-like": skills.like_for_like_premium,
    "export-summary": export.export_summary,
    "pay-bands": outliers.stable_pay_bands,
    "duplicates": audit.duplicate_bias,
    "misread-salaries": glyphs.shape_mismatches,
    "latest": audit.latest_postings,
    "sample": audit.review_sample,
}


def table_report(
    spark: SparkSession, table: str, name: str, as_of: datetime | None = None
) -> DataFrame:
    """One of ``TABLE_REPORTS``, from the stored cleaned table and so without parsing the postings again.

    With ``as_of``, ``table`` is a stored history, and the report is on the market at that instant.
    """
    return TABLE_REPORTS[name](
        read_as_of(spark, table, as_of) if as_of else CleanedTable(spark, table).read()
    )


def market_overview(spark: SparkSession, table: str) -> DataFrame:
    """All panels of the market overview, from one state of the cleaned table."""
    cleaned_df = CleanedTable(spark, table).read()
    if cleaned_df.isEmpty():
        log.warning("overview: the cleaned table at %s is empty", table)
    return market.build_dashboard(cleaned_df)


def audit_table(
    spark: SparkSession, table: str, raw_postings: str | None = None
) -> DataFrame:
    """Audit the cleaned table, and warn where pay does not rise with degree.

    With ``raw_postings``, the outlier counts show what the pay band removed. Without, they show whether any
    outlier is left in the table.
    """
    cleaned_df = CleanedTable(spark, table).read()
    pay_df = (
        with_pay(read_postings(spark, raw_postings)) if raw_postings else cleaned_df
    )
    failed_check = F.when(
        (F.col("measure") == "order_ok") & (F.col("amount") == 0), F.col("subject")
    )
    report_df, metrics = materialize_with_metrics(
        audit.audit(cleaned_df, pay_df),
        failed=F.array_join(F.sort_array(F.collect_list(failed_check)), " and "),
    )
    if metrics["failed"]:
        log.warning(
            "audit: mean pay does not rise with degree; %s failed", metrics["failed"]
        )
    return report_df
