"""Model inference: pay predictions for candidate profiles, missing salary imputation and what-if analysis."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.model.examples import feature_columns
from wagelens.model.features import FeatureCatalog
from wagelens.model.forest import SalaryModel
from wagelens.operators import pay_counts
from wagelens.operators.audit import ORDERED_DEGREES
from wagelens.operators.lookup import LookupTable
from wagelens.operators.matching import profiles_to_postings
from wagelens.sources.schemas import get_posting_key
from wagelens.sources.scratch import materialize
from wagelens.vocabulary import ANY_DEGREE

# Months of pay in a typical year, including the customary bonus month.
PAY_MONTHS_PER_YEAR = 13


def align_profiles(catalog: FeatureCatalog, profiles_df: DataFrame) -> DataFrame:
    """Convert profiles to the catalog's input columns, ignoring skills that are not in the catalog."""
    return catalog.align(
        profiles_to_postings(profiles_df, catalog.skills), ["profile_id"]
    )


def predict(
    model: SalaryModel, profiles_df: DataFrame, months: int = PAY_MONTHS_PER_YEAR
) -> DataFrame:
    """Predict each profile's monthly and annual pay, rounded down to whole yuan."""
    pay = F.col("predicted_pay")
    return model.estimate(
        profiles_to_postings(profiles_df, model.catalog.skills), ["profile_id"]
    ).select(
        "profile_id",
        "unseen_city",
        "unseen_degree",
        pay,
        F.floor(pay).alias("monthly_pay"),
        F.floor(pay * months).alias("annual_pay"),
    )


def estimate_missing_pay(model: SalaryModel, parsed_df: DataFrame) -> DataFrame:
    """Predict pay for parsed postings that state a degree but whose salary is negotiable or unparseable."""
    key_cols = get_posting_key(parsed_df)
    missing_pay_df = parsed_df.filter(
        F.col("avg_salary").isNull() & (F.col("degree_value") > ANY_DEGREE)
    )
    scored_df = model.estimate(
        materialize(missing_pay_df.select(*key_cols, *feature_columns(parsed_df))),
        key_cols,
    )
    return scored_df.select(
        *key_cols,
        "city_clean",
        "degree_value",
        "exp_years",
        "unseen_city",
        "predicted_pay",
    )


def skill_uplift(model: SalaryModel, profiles_df: DataFrame) -> DataFrame:
    """Compute the uplift in predicted pay from adding each skill that a profile lacks."""
    flags = model.catalog.skills
    input_cols = model.catalog.inputs
    aligned_df = align_profiles(model.catalog, profiles_df)
    skill = F.col("skill")
    pay = F.col("predicted_pay")
    missing_skills = F.array_compact(
        F.array(*(F.when(F.col(flag) == 0, name) for flag, name in flags.items()))
    )

    def set_skill_flag(value: int) -> dict[str, Column]:
        return {
            flag: F.when(skill == name, value).otherwise(F.col(flag))
            for flag, name in flags.items()
        }

    # The variant with a null skill is the unmodified baseline. Identical variants from different profiles are scored
    # once, and clearing the added skill's flag afterwards recovers each original profile.
    variants_df = (
        aligned_df.select(*input_cols)
        .distinct()
        .withColumn(
            "skill",
            F.explode(F.array_append(missing_skills, F.lit(None).cast("string"))),
        )
        .withColumns(set_skill_flag(1))
        .groupBy(*input_cols)
        .agg(F.collect_list(F.struct(skill)).alias("added"))
    )
    profile_window = Window.partitionBy(*input_cols)
    uplift_df = (
        model.score(variants_df)
        .select(*input_cols, pay, F.inline("added"))
        .withColumns(set_skill_flag(0))
        .withColumn("base_pay", F.max(F.when(skill.isNull(), pay)).over(profile_window))
        .filter(skill.isNotNull())
        .withColumn("uplift", pay - F.col("base_pay"))
        .withColumn(
            "rank_no",
            F.row_number().over(profile_window.orderBy(F.desc("uplift"), skill)),
        )
        .groupBy(*input_cols)
        .agg(
            F.collect_list(F.struct(skill, "base_pay", "uplift", "rank_no")).alias(
                "advice"
            )
        )
    )
    return (
        LookupTable.of(uplift_df, input_cols)
        .join(aligned_df, ["profile_id"])
        .select("profile_id", F.inline("advice"))
    )


def degree_uplift(model: SalaryModel, profiles_df: DataFrame) -> DataFrame:
    """Compute each degree's mean predicted uplift over the previous one per known city, holding other features fixed."""
    catalog = model.catalog
    target_degrees = [
        higher
        for lower, higher in pairwise(ORDERED_DEGREES)
        if {lower, higher} <= set(catalog.degrees)
    ]
    fixed_cols = [
        "city_clean",
        *(name for name in catalog.inputs if name != "degree_index"),
    ]
    degree = F.col("higher_degree")
    gain = F.col("gain")
    variants_df = (
        align_profiles(catalog, profiles_df)
        .filter(~F.col("unseen_city"))
        .groupBy(*fixed_cols)
        .agg(F.count("*").alias("weight"))
        .withColumn("higher_degree", F.explode(F.lit(list(ORDERED_DEGREES))))
        .withColumn("degree_index", catalog.degree_index(degree))
    )
    lower_degree_pay = F.lag("predicted_pay").over(
        Window.partitionBy(*fixed_cols).orderBy(degree)
    )
    return (
        model.score(variants_df)
        .withColumn("gain", F.col("predicted_pay") - lower_degree_pay)
        .filter(degree.isin(target_degrees))
        .groupBy(F.col("city_clean").alias("city"), degree)
        .agg(
            F.sum("weight").alias("n_profiles"),
            pay_counts.mean(gain).alias("mean_gain"),
            F.sum(F.when(gain <= 0, F.col("weight")).otherwise(0)).alias(
                "n_not_rising"
            ),
        )
        .withColumn("order_ok", F.col("mean_gain") > 0)
    )
