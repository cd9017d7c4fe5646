"""What skills are worth: for the flagged skills of the cleaned table, and for those of a dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.skills import get_skill_columns
from wagelens.operators.dictionaries import posting_skills
from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import with_rank_single_partition
from wagelens.operators.tasks import repartition_by_row_count
from wagelens.sources.scratch import materialize_with_metrics

# Limit partition size: each single-skill itemset explodes into many larger ones without another shuffle.
_BUNDLE_SEEDS_PER_TASK = 100_000


def skill_premium(cleaned: DataFrame) -> DataFrame:
    """Rank skills by descending premium: mean salary with the skill minus mean salary without it."""
    return with_rank_single_partition(
        premium_by_group(cleaned, []), [F.desc("premium"), "skill"]
    )


def premium_by_group(cleaned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each skill's premium in every group that has postings both with and without the skill."""
    return _compute_premiums(
        _skill_totals(cleaned, group_cols), group_cols, F.col("n_all"), F.col("pay_all")
    )


def like_for_like_premium(cleaned: DataFrame) -> DataFrame:
    """Compute each skill's premium stratified by city, degree and experience, weighted by its posting count."""
    stratum_premiums = premium_by_group(
        cleaned, ["city_clean", "degree_value", "exp_years"]
    )
    return stratum_premiums.groupBy("skill").agg(
        F.count("*").alias("n_cells"),
        F.sum("n_with").alias("n_with"),
        (F.sum(F.col("premium") * F.col("n_with")) / F.sum("n_with")).alias("premium"),
    )


def supply_and_demand(cleaned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the postings that require each skill and the candidates who list it, per city."""
    skill_names = F.lit(list(get_skill_columns(cleaned.schema).values()))
    demand = (
        _skill_totals(cleaned, ["city_clean"])
        .filter(F.col("n_with") > 0)
        .select(
            F.col("city_clean").alias("city"),
            "skill",
            F.col("n_with").alias("n_postings"),
        )
    )
    supply = (
        profiles.filter(F.col("city").isNotNull())
        .select(
            "city", F.explode(F.array_intersect(skill_names, "skills")).alias("skill")
        )
        .groupBy("city", "skill")
        .agg(F.count("*").alias("n_profiles"))
    )
    joined = demand.join(supply, ["city", "skill"], "full").fillna(
        0, ["n_postings", "n_profiles"]
    )
    return joined.withColumn(
        "profiles_per_posting", F.try_divide("n_profiles", "n_postings")
    )


def dictionary_premium(cleaned: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Compute demand and premium for each dictionary skill mentioned in some, but not all, postings."""
    # Append a null skill to every posting so the same aggregation also yields the market totals.
    mentions = posting_skills(cleaned, skill_terms).select(
        F.explode(F.array_append("skills", F.lit(None).cast("string"))).alias("skill"),
        "avg_salary",
    )
    totals, metrics = materialize_with_metrics(
        mentions.groupBy("skill").agg(
            F.count("*").alias("n_with"), F.sum("avg_salary").alias("pay_with")
        ),
        n=F.max(F.when(F.col("skill").isNull(), F.col("n_with"))),
        pay=F.max(F.when(F.col("skill").isNull(), F.col("pay_with"))),
    )
    return _compute_premiums(
        totals, [], F.lit(metrics["n"] or 0), F.lit(metrics["pay"] or 0.0)
    )


def skill_bundles(
    cleaned: DataFrame,
    skill_terms: DataFrame,
    max_skills: int = 4,
    support_divisor: int = 1000,
    min_postings: int = 2,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_skills`` dictionary skills, with their mean salary.

    An itemset is frequent if it occurs in at least ``min_postings`` postings and has a support of at least
    ``1 / support_divisor``. Postings are pre-aggregated by skill set. Each level then extends only the frequent
    itemsets by one skill (Apriori pruning), which avoids enumerating every subset of a posting with many skills.
    """
    skill_sets, metrics = materialize_with_metrics(
        posting_skills(cleaned, skill_terms)
        .groupBy("skills")
        .agg(F.count("*").alias("n_postings"), F.sum("avg_salary").alias("pay")),
        n=F.sum("n_postings"),
    )
    is_frequent = (F.col("n_postings") >= min_postings) & (
        F.col("n_postings") * support_divisor >= (metrics["n"] or 0)
    )
    itemsets = skill_sets.withColumn("members", F.array().cast("array<string>"))
    levels: list[LookupTable] = []
    for _ in range(max_skills):
        if levels:
            itemsets = levels[-1].join(itemsets, ["skills"], "left_semi")
        if len(levels) == 1:
            itemsets = repartition_by_row_count(itemsets, _BUNDLE_SEEDS_PER_TASK)
        itemsets = _extend_itemsets(itemsets)
        totals = itemsets.groupBy("members").agg(
            F.sum("n_postings").alias("n_postings"), F.sum("pay").alias("pay")
        )
        levels.append(LookupTable.of(totals.filter(is_frequent), ["members"]))
    return reduce(DataFrame.unionByName, (level.table for level in levels[1:])).select(
        F.array_join("members", ",").alias("bundle"),
        F.size("members").alias("n_skills"),
        "n_postings",
        (F.col("pay") / F.col("n_postings")).alias("mean_pay"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``members`` by each of the remaining ``skills``, keeping only later skills to avoid duplicate itemsets."""
    return itemsets.select(
        "*", F.posexplode("skills").alias("position", "skill")
    ).select(
        F.array_append("members", F.col("skill")).alias("members"),
        F.slice("skills", F.col("position") + 2, F.size("skills")).alias("skills"),
        "n_postings",
        "pay",
    )


def _skill_totals(cleaned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's posting count and salary sum, overall and per skill, in a single aggregation."""
    skill_aggs = (
        F.struct(
            F.lit(skill).alias("skill"),
            F.sum(flag_col).alias("n_with"),
            F.sum(F.col(flag_col) * F.col("avg_salary")).alias("pay_with"),
        )
        for flag_col, skill in get_skill_columns(cleaned.schema).items()
    )
    totals = cleaned.groupBy(*group_cols).agg(
        F.count("*").alias("n_all"),
        F.sum("avg_salary").alias("pay_all"),
        F.array(*skill_aggs).alias("per_skill"),
    )
    return totals.select(*group_cols, "n_all", "pay_all", F.inline("per_skill"))


def _compute_premiums(
    totals: DataFrame, group_cols: Sequence[str], n_all: Column, pay_all: Column
) -> DataFrame:
    n_with = F.col("n_with")
    pay_with = F.col("pay_with")
    n_without = n_all - n_with
    premium = pay_with / n_with - (pay_all - pay_with) / n_without
    comparable = totals.filter((n_with > 0) & (n_without > 0))
    return comparable.select(
        *group_cols,
        "skill",
        n_with,
        n_without.alias("n_without"),
        premium.alias("premium"),
    )
