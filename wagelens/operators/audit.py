"""Checks on the cleaned table: is it plausible, and does a person agree with how it was parsed?"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.sampling import DEFAULT_SEED, uniform_draw
from wagelens.functions.text import text_digest
from wagelens.operators import pay_counts
from wagelens.operators.cleaning import get_cleaning_rules
from wagelens.operators.market import ALL
from wagelens.operators.ordering import top_n_per_group, with_rank_single_partition
from wagelens.sources.schemas import get_posting_key
from wagelens.sources.scratch import materialize
from wagelens.vocabulary import ANY_DEGREE, DEFAULT_RULES, CleaningRules

# Associate, bachelor and master. Doctorates are excluded from the order check: too rare for a reliable mean.
ORDERED_DEGREES = (1, 2, 3)


def pay_by_degree(cleaned: DataFrame) -> DataFrame:
    """Return the posting count, mean pay and median pay per degree code."""
    return (
        pay_counts.count_by(cleaned, "degree_value")
        .groupBy("degree_value")
        .agg(*pay_counts.summary_aggregates())
    )


def count_outliers(
    pay_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the postings with pay strictly above and strictly below the pay band."""
    return pay_df.agg(
        F.count_if(F.col("avg_salary") > rules.pay_ceiling).alias("high_outliers"),
        F.count_if(F.col("avg_salary") < rules.pay_floor).alias("low_outliers"),
    )


def check_degree_order(cleaned: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Check whether each degree has a higher mean pay than the one below it, overall or per ``group_cols``."""
    degree_stats = cleaned.groupBy(*group_cols, "degree_value").agg(
        F.count("*").alias("n_postings"), F.avg("avg_salary").alias("mean_pay")
    )
    return _compare_adjacent_degrees(degree_stats, group_cols)


def audit(cleaned: DataFrame, pay_df: DataFrame) -> DataFrame:
    """Return all audit metrics in long format, with columns ``measure``, ``subject`` and ``amount``.

    Outliers are counted in ``pay_df``: the postings with parsed pay, before the pay band filter.
    """

    def unpivot_metrics(
        metrics: DataFrame, subject: Column, *metric_cols: str
    ) -> DataFrame:
        amounts = metrics.select(
            subject.alias("subject"),
            *(F.col(name).cast("double") for name in metric_cols),
        )
        return amounts.unpivot(
            "subject", list(metric_cols), "measure", "amount"
        ).select("measure", "subject", "amount")

    degree_stats = materialize(pay_by_degree(cleaned))
    degree = F.col("degree_value")
    higher = F.col("higher_degree")
    totals = degree_stats.withColumnRenamed("n_postings", "weight").agg(
        pay_counts.n_postings().alias("total_rows"),
        pay_counts.n_postings(degree == ANY_DEGREE).alias("no_degree_rows"),
        pay_counts.n_postings(degree > ANY_DEGREE).alias("eligible_rows"),
    )
    metric_dfs = [
        unpivot_metrics(totals, F.lit(ALL), *totals.columns),
        unpivot_metrics(
            count_outliers(pay_df, get_cleaning_rules(cleaned)),
            F.lit(ALL),
            "high_outliers",
            "low_outliers",
        ),
        unpivot_metrics(
            degree_stats.withColumnRenamed("n_postings", "degree_rows"),
            degree.cast("string"),
            "degree_rows",
        ),
        unpivot_metrics(
            degree_stats.filter(degree > ANY_DEGREE),
            degree.cast("string"),
            "mean_pay",
            "median_pay",
        ),
        unpivot_metrics(
            _compare_adjacent_degrees(degree_stats, ()),
            F.concat_ws(">", higher, higher - 1),
            "order_ok",
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def duplicate_bias(cleaned: DataFrame) -> DataFrame:
    """Return each city's count and mean pay before and after deduplicating on card text, keeping the first row."""
    key = get_posting_key(cleaned)
    load_order = F.struct(*key) if len(key) > 1 else F.col(key[0])
    card_text = F.col("raw_text")
    card_stats = cleaned.groupBy(
        "city_clean", text_digest(card_text), F.when(card_text.isNull(), load_order)
    ).agg(
        F.count("*").alias("n"),
        F.sum("avg_salary").alias("pay"),
        F.min_by("avg_salary", load_order).alias("first_pay"),
    )
    return card_stats.groupBy("city_clean").agg(
        F.sum("n").alias("n_postings"),
        (F.sum("pay") / F.sum("n")).alias("mean_pay"),
        F.count("*").alias("n_unique"),
        F.avg("first_pay").alias("unique_mean_pay"),
    )


def latest_postings(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Return the last ``n`` postings in load order, with their resolved city and card text."""
    key = get_posting_key(cleaned)
    latest = cleaned.orderBy(*map(F.desc, key)).limit(n)
    return with_rank_single_partition(latest, key).select(
        F.col("rank_no").alias("row_no"), *key, "city_clean", "raw_text"
    )


def review_sample(
    cleaned: DataFrame, per_city: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible simple random sample of each city's postings, with the city's posting count."""
    key = get_posting_key(cleaned)
    parsed = materialize(
        cleaned.select(*key, "city_clean", "salary", "avg_salary", "raw_text")
    )
    sampled = top_n_per_group(
        parsed,
        per_city,
        [uniform_draw(key, "review", seed), *key],
        ["city_clean"],
        "sample_no",
    )
    city_counts = parsed.groupBy("city_clean").agg(F.count("*").alias("n_postings"))
    return sampled.join(city_counts, "city_clean").select(
        "city_clean",
        "sample_no",
        "n_postings",
        *key,
        "salary",
        "avg_salary",
        "raw_text",
    )


def _compare_adjacent_degrees(
    degree_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    degree = F.col("degree_value")
    lower = F.col("lower")
    previous = F.lag(F.struct(degree, "n_postings", "mean_pay")).over(
        Window.partitionBy(*group_cols).orderBy(degree)
    )
    pairs = degree_stats.withColumn("lower", previous).filter(
        degree.isin(*ORDERED_DEGREES[1:])
    )
    return pairs.filter(lower["degree_value"] == degree - 1).select(
        *group_cols,
        degree.alias("higher_degree"),
        lower["n_postings"].alias("n_lower"),
        F.col("n_postings").alias("n_higher"),
        lower["mean_pay"].alias("lower_mean_pay"),
        F.col("mean_pay").alias("higher_mean_pay"),
        (F.col("mean_pay") > lower["mean_pay"]).alias("order_ok"),
    )
