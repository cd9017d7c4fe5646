"""Cleaning reports: which raw postings are rejected and why, and which values are corrected."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators import pay_counts
from wagelens.operators.cleaning import in_pay_band
from wagelens.operators.parsing import (
    with_city,
    with_degree,
    with_pay,
    with_repaired_salary,
)
from wagelens.vocabulary import (
    ANY_DEGREE,
    DEFAULT_RULES,
    MIN_TRAINING_ROWS,
    CleaningRules,
)


def find_rejected_postings(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the postings that cleaning rejects, with their parsed ``avg_salary`` and the rejection ``reason``."""
    pay = F.col("avg_salary")
    reason = (
        F.when(F.col("salary").isNull(), "missing")
        .when(pay.isNull(), "unparsed")
        .when(pay <= rules.pay_floor, "too_low")
        .otherwise("too_high")
    )
    rejected = with_pay(postings).filter(pay.isNull() | ~in_pay_band(rules))
    return rejected.select(*postings.columns, pay, reason.alias("reason"))


def filter_funnel(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the input, kept and dropped rows at each filter stage before training, in a single pass."""
    stage_aggs = {
        "loaded": F.count("*"),
        "salary_parsed": F.count("avg_salary"),
        "salary_band": F.count_if(in_pay_band(rules)),
        "degree_stated": F.count_if(
            in_pay_band(rules) & (F.col("degree_value") > ANY_DEGREE)
        ),
    }
    counts = with_degree(with_pay(postings)).agg(
        *(count.alias(stage) for stage, count in stage_aggs.items())
    )
    stages = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(prev_stage).alias("rows_in"),
            F.col(stage).alias("rows_kept"),
            (F.col(prev_stage) - F.col(stage)).alias("rows_dropped"),
            (F.col(stage) >= MIN_TRAINING_ROWS).alias("enough_to_train"),
        )
        for stage_no, (prev_stage, stage) in enumerate(pairwise(stage_aggs), start=1)
    )
    return counts.select(F.inline(F.array(*stages)))


def salary_forms(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the total, parsed and kept postings per salary format, with the mean pay of those kept."""
    pay = F.col("avg_salary")
    is_in_band = in_pay_band(rules)
    return (
        with_pay(_count_salary_texts(postings))
        .groupBy("salary_form")
        .agg(
            pay_counts.n_postings().alias("n_postings"),
            pay_counts.n_postings(pay.isNotNull()).alias("n_parsed"),
            pay_counts.n_postings(is_in_band).alias("n_kept"),
            pay_counts.mean(F.when(is_in_band, pay)).alias("mean_pay"),
        )
    )


def salary_rule_conflicts(postings: DataFrame) -> DataFrame:
    """Return the salary texts whose parsed pay changes when the capture step's salary repair is applied."""
    salary_texts = with_repaired_salary(
        _count_salary_texts(postings), source="salary", target="repaired"
    )
    parsed = with_pay(salary_texts).withColumnRenamed("avg_salary", "direct_pay")
    comparison = with_pay(parsed, source="repaired").withColumnRenamed(
        "avg_salary", "repaired_pay"
    )
    return comparison.filter(
        ~F.col("direct_pay").eqNullSafe(F.col("repaired_pay"))
    ).select(
        "salary",
        "repaired",
        "direct_pay",
        "repaired_pay",
        F.col("weight").alias("n_postings"),
    )


def city_corrections(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """For each resolved city, count the city hints that match exactly, have extra text, are wrong or are missing."""
    hint, city = F.col("city"), F.col("city_clean")
    return (
        with_city(postings, rules)
        .groupBy(city)
        .agg(
            F.count("*").alias("n_postings"),
            F.count_if(hint == city).alias("n_same"),
            F.count_if((hint != city) & hint.contains(city)).alias("n_longer"),
            F.count_if(~hint.contains(city)).alias("n_wrong"),
            F.count_if(hint.isNull()).alias("n_missing"),
        )
    )


def _count_salary_texts(postings: DataFrame) -> DataFrame:
    """Count postings per distinct salary text. Cardinality is low, so pre-aggregating avoids most of the parsing."""
    return postings.groupBy("salary").agg(F.count("*").alias("weight"))
