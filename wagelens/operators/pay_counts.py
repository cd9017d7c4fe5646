"""Exact pay statistics from a frequency table of pay values.

Parsed pay is a multiple of 0.5 yuan, so the default pay band allows fewer than 96,000 distinct values, and real
tables contain a few hundred. Counting postings per value, which Spark partially aggregates before the shuffle,
reduces even the largest group to that size. Medians and quartiles are then exact without sorting any postings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(cleaned: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return one row per group and ``avg_salary``, with the posting count as ``weight``."""
    return cleaned.groupBy(*group_cols, "avg_salary").agg(F.count("*").alias("weight"))


def n_postings(condition: Column | None = None) -> Column:
    """Return the total posting count, optionally restricted to rows matching ``condition``."""
    weight = (
        F.col("weight") if condition is None else F.when(condition, F.col("weight"))
    )
    return F.coalesce(F.sum(weight), F.lit(0))


def mean(value: Column | None = None) -> Column:
    """Return the mean of ``value`` (pay by default) weighted by posting count, ignoring nulls."""
    value = F.col("avg_salary") if value is None else value
    return F.sum(value * F.col("weight")) / F.sum(
        F.when(value.isNotNull(), F.col("weight"))
    )


def quantile(q: float | Sequence[float]) -> Column:
    """Return exact pay quantiles with linear interpolation."""
    return F.percentile("avg_salary", q, F.col("weight"))


def summary_aggregates() -> list[Column]:
    """Return the ``n_postings``, ``mean_pay`` and ``median_pay`` aggregate expressions."""
    return [
        n_postings().alias("n_postings"),
        mean().alias("mean_pay"),
        quantile(0.5).alias("median_pay"),
    ]
