"""Candidate benchmarking and matching queries that do not use the salary model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import matching, skills
from wagelens.plans import inputs


def profile_market_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Return the observed salary of comparable postings for each candidate, as a cross-check on the model."""
    return matching.market_benchmark(
        inputs.cleaned(spark, tables), inputs.profiles(spark, tables)
    )


def profile_best_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three highest-paying postings that each candidate qualifies for in their city."""
    return matching.match_top_postings(
        inputs.cleaned(spark, tables), inputs.profiles(spark, tables)
    )


def skill_supply_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Count the postings that require each skill and the candidates who list it, per city."""
    return skills.supply_and_demand(
        inputs.cleaned(spark, tables), inputs.profiles(spark, tables)
    )
