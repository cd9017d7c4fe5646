"""Job market reports, computed from cleaned postings.

The city is parsed from free text before a card's first dot, so its cardinality is unbounded. Per-city reports
therefore use range-partitioned ranking, while reports per degree or built-in skill are always small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.cards import card_employer
from wagelens.functions.periods import utc_week
from wagelens.functions.requirements import degree_label, experience_band
from wagelens.operators import pay_counts
from wagelens.operators.cleaning import get_cleaning_rules
from wagelens.operators.dictionaries import with_dictionary_city
from wagelens.operators.ordering import (
    top_n_per_group,
    with_rank,
    with_rank_single_partition,
)
from wagelens.operators.parsing import with_district
from wagelens.operators.skills import skill_premium
from wagelens.sources.scratch import materialize
from wagelens.vocabulary import ANY_DEGREE

# Placeholder for a rolled-up dimension in a subtotal row.
ALL = "all"
# Months of pay per year at the top of the market, including bonuses.
TOP_YEAR_MONTHS = 14
# Minimum sample size for ranking a location, since a single posting is not representative.
MIN_RANKED_POSTINGS = 2


def kpis(cleaned: DataFrame, months: int = TOP_YEAR_MONTHS) -> DataFrame:
    """Return one row: posting count, mean and median pay (whole yuan), top annual pay (10k yuan) and city count."""
    return pay_counts.count_by(cleaned, "city_clean").agg(
        pay_counts.n_postings().alias("n_postings"),
        F.floor(pay_counts.mean()).alias("mean_pay"),
        F.floor(pay_counts.quantile(0.5)).alias("median_pay"),
        F.floor(F.max("avg_salary") * months / 10000).alias("top_annual_10k"),
        F.count_distinct("city_clean").alias("n_cities"),
    )


def city_ranking(cleaned: DataFrame) -> DataFrame:
    """Rank cities by ascending mean pay, the order used by a horizontal bar chart."""
    return with_rank(
        _pay_by_location(cleaned, ["city_clean"]), ["mean_pay", "city_clean"]
    )


def dictionary_city_ranking(cleaned: DataFrame, city_names: DataFrame) -> DataFrame:
    """Rank cities using a user-supplied city list, and count the postings reassigned to each city."""
    n_changed = F.count_if(F.col("city") != F.col("city_clean")).alias("n_changed")
    remapped = with_dictionary_city(
        cleaned, city_names, get_cleaning_rules(cleaned).company_words
    )
    return with_rank(
        _pay_by_location(remapped, ["city"], n_changed), ["mean_pay", "city"]
    )


def district_ranking(cleaned: DataFrame) -> DataFrame:
    """Rank the districts within each city by descending mean pay."""
    district_postings = with_district(cleaned, get_cleaning_rules(cleaned)).dropna(
        subset="district"
    )
    districts = _pay_by_location(district_postings, ["city_clean", "district"])
    return with_rank(districts, [F.desc("mean_pay"), "district"], ["city_clean"])


def city_choices(cleaned: DataFrame) -> DataFrame:
    """List all cities in alphabetical order, flagging those for which the model has training data."""
    cities = cleaned.groupBy("city_clean").agg(
        F.max(F.col("degree_value") > ANY_DEGREE).alias("known_to_model")
    )
    return with_rank(cities, ["city_clean"], name="sort_no").select(
        "city_clean", "sort_no", "known_to_model"
    )


def degree_share(cleaned: DataFrame) -> DataFrame:
    """Return the count and share of postings per degree, most common first."""
    degrees = cleaned.groupBy(_degree_label()).agg(F.count("*").alias("n_postings"))
    shares = degrees.withColumn(
        "posting_share",
        F.col("n_postings") / F.sum("n_postings").over(Window.partitionBy()),
    )
    return with_rank_single_partition(shares, [F.desc("n_postings"), "degree_label"])


def build_dashboard(cleaned: DataFrame) -> DataFrame:
    """Union the four market overview panels into one table of ``panel``, ``item``, ``item_no`` and ``amount``."""

    def build_panel(
        name: str, report: DataFrame, item_col: str, amount_col: str
    ) -> DataFrame:
        panel = report.select(
            F.lit(name), item_col, "rank_no", F.col(amount_col).cast("double")
        )
        return panel.toDF("panel", "item", "item_no", "amount")

    kpi_report = kpis(cleaned)
    kpi_structs = (
        F.struct(
            F.lit(name).alias("figure"),
            F.lit(position).alias("rank_no"),
            F.col(name).alias("value"),
        )
        for position, name in enumerate(kpi_report.columns, start=1)
    )
    panels = [
        build_panel(
            "kpi", kpi_report.select(F.inline(F.array(*kpi_structs))), "figure", "value"
        ),
        build_panel("city", city_ranking(cleaned), "city_clean", "mean_pay"),
        build_panel("degree", degree_share(cleaned), "degree_label", "posting_share"),
        build_panel("skill", skill_premium(cleaned), "skill", "premium"),
    ]
    return reduce(DataFrame.unionByName, panels)


def segment_totals(cleaned: DataFrame) -> DataFrame:
    """Compute posting count, mean pay and maximum pay per city and degree. Supports streaming input."""
    return cleaned.groupBy("city_clean", "degree_value").agg(
        F.count("*").alias("n_postings"),
        F.avg("avg_salary").alias("mean_pay"),
        F.max("avg_salary").alias("top_pay"),
    )


def benchmark_cube(cleaned: DataFrame) -> DataFrame:
    """Compute posting count, mean and median pay by city, degree and experience band, with all subtotals.

    Postings are pre-aggregated to pay counts before the cube expands each row eightfold.
    """
    dimensions = ["city_clean", "degree_label", "exp_band"]
    band = experience_band(F.col("exp_years")).alias("exp_band")
    counts = pay_counts.count_by(cleaned, "city_clean", _degree_label(), band)
    return (
        counts.cube(*dimensions)
        .agg(*pay_counts.summary_aggregates())
        .fillna(ALL, dimensions)
    )


def top_employers(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Return each city's top ``n`` employers by posting count, with their share of its postings and mean pay."""
    employers = materialize(
        cleaned.groupBy(
            "city_clean", card_employer(F.col("raw_text")).alias("employer")
        ).agg(F.count("*").alias("n_postings"), F.avg("avg_salary").alias("mean_pay"))
    )
    city_totals = employers.groupBy("city_clean").agg(
        F.sum("n_postings").alias("n_in_city")
    )
    top_n = top_n_per_group(
        employers.dropna(subset="employer"),
        n,
        [F.desc("n_postings"), "employer"],
        ["city_clean"],
    )
    share = (F.col("n_postings") / F.col("n_in_city")).alias("city_share")
    return top_n.join(city_totals, "city_clean").select(
        "city_clean", "employer", "n_postings", share, "mean_pay", "rank_no"
    )


def weekly_trend(cleaned: DataFrame) -> DataFrame:
    """Compute posting count, median pay and the previous week's median per city and UTC week of ``captured_at``."""
    weekly_stats = (
        pay_counts.count_by(
            cleaned, "city_clean", utc_week(F.col("captured_at")).alias("week_start")
        )
        .groupBy("city_clean", "week_start")
        .agg(
            pay_counts.n_postings().alias("n_postings"),
            pay_counts.quantile(0.5).alias("median_pay"),
        )
    )
    previous_week = (
        Window.partitionBy("city_clean")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_median_pay", F.max("median_pay").over(previous_week)
    )


def _pay_by_location(
    postings: DataFrame, location_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    aggs = [
        F.count("*").alias("n_postings"),
        *extra_aggs,
        F.avg("avg_salary").alias("mean_pay"),
    ]
    return (
        postings.groupBy(*location_cols)
        .agg(*aggs)
        .filter(F.col("n_postings") >= MIN_RANKED_POSTINGS)
    )


def _degree_label() -> Column:
    return degree_label(F.col("degree_value")).alias("degree_label")
