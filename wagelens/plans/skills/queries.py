"""Queries for skill demand and salary premiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import discovery, skills
from wagelens.plans import inputs
from wagelens.sources.tables import read_table


def skill_premium(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the salary premium of postings that mention each built-in skill."""
    return skills.skill_premium(inputs.cleaned(spark, tables))


def skill_premium_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each built-in skill's salary premium per city."""
    return skills.premium_by_group(inputs.cleaned(spark, tables), ["city_clean"])


def stratified_skill_premium(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each built-in skill's salary premium, stratified by city, degree and experience."""
    return skills.like_for_like_premium(inputs.cleaned(spark, tables))


def dictionary_skill_premium(spark: SparkSession, tables: str) -> DataFrame:
    """Compute demand and premium for each skill in the user-supplied dictionary, matching all its aliases."""
    return skills.dictionary_premium(
        inputs.cleaned(spark, tables), read_table(spark, tables, "skill_terms")
    )


def skill_bundles(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequently co-occurring sets of dictionary skills, with their mean salary."""
    return skills.skill_bundles(
        inputs.cleaned(spark, tables), read_table(spark, tables, "skill_terms")
    )


def discover_skill_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent, salary-relevant terms in titles and cards that are missing from the skill dictionary."""
    return discovery.propose_terms(
        inputs.cleaned(spark, tables), read_table(spark, tables, "skill_terms")
    )
