"""Match candidate profiles to postings without a per-city cross join.

Profiles are deduplicated on their search criteria, and each distinct query runs once against pre-aggregated or
prefiltered postings. The results are joined back to the profiles through a lookup table, which handles the skew
caused by the many candidates who keep the form's defaults.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.requirements import degree_code, sanitize_years
from wagelens.functions.skills import (
    get_skill_columns,
    has_skill,
    skill_set,
    small_subsets,
)
from wagelens.operators import pay_counts
from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import top_n_per_group
from wagelens.sources.schemas import get_posting_key
from wagelens.vocabulary import ANY_DEGREE, STATED_DEGREES


def profiles_to_postings(profiles: DataFrame, skills: Mapping[str, str]) -> DataFrame:
    """Map profiles to the columns of a cleaned posting; ``skills`` maps flag columns to skill names."""
    return profiles.select(
        "profile_id",
        sanitize_years(F.col("exp_years")).alias("exp_years"),
        F.col("city").alias("city_clean"),
        degree_code(F.col("degree")).alias("degree_value"),
        *(
            has_skill(F.col("skills"), skill).alias(flag)
            for flag, skill in skills.items()
        ),
    )


def market_benchmark(
    cleaned: DataFrame, profiles: DataFrame, tolerance_years: float = 1.0
) -> DataFrame:
    """Compute count, mean and median pay of the postings with each profile's city, degree and similar experience.

    Postings require whole or half years, so the tolerance expands to a short list of levels, allowing an equi-join.
    """
    segment_cols = ["city_clean", "degree_value"]
    query_cols = ["city_clean", "degree_value", "levels"]
    years = F.col("exp_years")
    steps = math.ceil(2 * tolerance_years) + 1
    nearby = F.transform(
        F.sequence(F.lit(-steps), F.lit(steps)),
        lambda step: _floor_to_half_year(years) + step / 2,
    )
    levels = F.array_distinct(
        F.filter(nearby, lambda level: F.abs(level - years) <= tolerance_years)
    )
    queries = profiles_to_postings(profiles, {}).select(
        "profile_id", *segment_cols, levels.alias("levels")
    )
    counts = pay_counts.count_by(
        cleaned.filter(F.col("degree_value") > ANY_DEGREE), *segment_cols, "exp_years"
    )
    benchmarks = (
        queries.select(*query_cols)
        .distinct()
        .withColumn("exp_years", F.explode_outer("levels"))
        .join(counts, [*segment_cols, "exp_years"])
        .groupBy(*query_cols)
        .agg(*pay_counts.summary_aggregates())
    )
    profile_benchmarks = LookupTable.of(benchmarks, query_cols).join(
        queries, ["profile_id"], "left"
    )
    return profile_benchmarks.select(
        "profile_id", "n_postings", "mean_pay", "median_pay"
    ).fillna(0, "n_postings")


def match_top_postings(
    cleaned: DataFrame, profiles: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` highest-paying postings that each profile qualifies for in its city.

    The degree check becomes an equi-join by exploding each posting to every degree that satisfies it. For the skill
    check, required skill sets are keyed by their first two skills. A profile joins on each of its subsets of up to
    two skills and then filters on the rest, so any number of skills may be flagged.
    """
    key = get_posting_key(cleaned)
    flags = get_skill_columns(cleaned.schema)
    order_by = [F.desc("avg_salary"), *key]
    query_cols = ["city_clean", "degree_value", "years", "skills"]
    queries = profiles_to_postings(profiles, flags).withColumns(
        {
            "years": _floor_to_half_year(F.col("exp_years")),
            "skills": skill_set(list(flags)),
        }
    )
    prefiltered = _prefilter_postings(cleaned, n, order_by).withColumn(
        "leading", F.slice("required", 1, 2)
    )
    matches = (
        queries.select(*query_cols)
        .distinct()
        .withColumn("leading", F.explode(small_subsets(F.col("skills"))))
        .join(prefiltered, ["city_clean", "degree_value", "leading"])
        .filter(F.size(F.array_except("required", "skills")) == 0)
        .filter(
            (F.col("exp_years") <= F.col("years"))
            & (F.col("years") < F.col("outranked_at"))
        )
    )
    top_matches = top_n_per_group(matches, n, order_by, query_cols).select(
        *query_cols, "rank_no", *key, "avg_salary"
    )
    profile_matches = LookupTable.of(top_matches, query_cols).join(
        queries, ["profile_id"]
    )
    return profile_matches.select("profile_id", "rank_no", *key, "avg_salary")


def _prefilter_postings(
    cleaned: DataFrame, n: int, order_by: list[Column | str]
) -> DataFrame:
    """Keep the postings that could rank in a candidate's top ``n`` for their city and required skills.

    A posting is in the top ``n`` for candidates with ``degree_value`` and experience in ``[exp_years, outranked_at)``.
    At ``outranked_at``, a candidate qualifies for ``n`` higher-ranked postings. It is the n-th lowest experience
    requirement among all higher-ranked postings; each running minimum in the loop finds the next lowest.
    """
    group_cols = ["city_clean", "required", "degree_value"]
    postings = cleaned.withColumn(
        "required", skill_set(list(get_skill_columns(cleaned.schema)))
    )
    top_postings = (
        top_n_per_group(postings, n, order_by, [*group_cols, "exp_years"])
        .select(*group_cols, "exp_years", *get_posting_key(cleaned), "avg_salary")
        .withColumn(
            "degree_value",
            F.explode(F.sequence("degree_value", F.lit(max(STATED_DEGREES)))),
        )
        .withColumn("outranked_at", F.lit(-math.inf))
    )
    higher_ranked = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for _ in range(n):
        next_lowest = F.min(F.greatest("exp_years", "outranked_at")).over(higher_ranked)
        top_postings = top_postings.withColumn(
            "outranked_at", F.coalesce(next_lowest, F.lit(math.inf))
        )
    return top_postings.filter(F.col("exp_years") < F.col("outranked_at"))


def _floor_to_half_year(years: Column) -> Column:
    """Round down to a multiple of 0.5 years, the granularity of experience in postings."""
    truncated = years - years % 0.5
    return F.when(truncated > years, truncated - 0.5).otherwise(truncated)
