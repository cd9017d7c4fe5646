"""Box-plot statistics for pay. Both reports use pre-aggregated pay counts, so groups stay small at any scale."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.requirements import degree_label
from wagelens.operators import pay_counts
from wagelens.vocabulary import STATED_DEGREES

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def degree_boxes(cleaned: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of pay for each stated degree."""
    counts = pay_counts.count_by(
        cleaned.where(F.col("degree_value").isin(*STATED_DEGREES)), "degree_value"
    )
    stats = counts.withColumn(
        "box",
        pay_counts.quantile([0.25, 0.5, 0.75]).over(Window.partitionBy("degree_value")),
    )
    pay, (p25, p50, p75) = F.col("avg_salary"), (
        F.col("box")[index] for index in range(3)
    )
    low_fence = p25 - IQR_MULTIPLIER * (p75 - p25)
    high_fence = p75 + IQR_MULTIPLIER * (p75 - p25)
    inlier_pay = F.when(pay.between(low_fence, high_fence), pay)
    return stats.groupBy("degree_value").agg(
        degree_label(F.col("degree_value")).alias("degree_label"),
        pay_counts.n_postings().alias("n_postings"),
        F.first(p25).alias("p25"),
        F.first(p50).alias("p50"),
        F.first(p75).alias("p75"),
        F.min(inlier_pay).alias("whisker_low"),
        F.max(inlier_pay).alias("whisker_high"),
        pay_counts.n_postings(pay < low_fence).alias("n_low_outliers"),
        pay_counts.n_postings(pay > high_fence).alias("n_high_outliers"),
    )


def stable_pay_bands(cleaned: DataFrame) -> DataFrame:
    """Compute the pay band per city and degree by iteratively removing IQR outliers until none remain.

    The number of iterations is not known in advance. They run on each group's pay counts within a single task,
    which avoids launching a Spark job per iteration.
    """

    def trim_outliers(group_key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        ordered = counts.sort_values("avg_salary")
        pay, weight, n_rounds = (
            ordered["avg_salary"].to_numpy(),
            ordered["weight"].to_numpy(),
            0,
        )
        while True:
            cum_weight = np.cumsum(weight)
            position = np.array([0.25, 0.75]) * (cum_weight[-1] - 1)
            lower, upper = (
                pay[np.searchsorted(cum_weight, fn(position), "right")]
                for fn in (np.floor, np.ceil)
            )
            p25, p75 = lower + (upper - lower) * (position % 1)
            is_inlier = (pay >= p25 - IQR_MULTIPLIER * (p75 - p25)) & (
                pay <= p75 + IQR_MULTIPLIER * (p75 - p25)
            )
            if is_inlier.all():
                band = (pay[0], pay[-1], pay @ weight / cum_weight[-1])
                return pd.DataFrame(
                    [
                        (
                            *group_key,
                            counts["weight"].sum(),
                            cum_weight[-1],
                            n_rounds,
                            *band,
                        )
                    ]
                )
            pay, weight, n_rounds = pay[is_inlier], weight[is_inlier], n_rounds + 1

    schema = (
        "city_clean string, degree_value int, n_postings bigint, n_kept bigint, n_rounds int, "
        "low_pay double, high_pay double, mean_pay double"
    )
    segment_cols = ["city_clean", "degree_value"]
    return (
        pay_counts.count_by(cleaned, *segment_cols)
        .groupBy(*segment_cols)
        .applyInPandas(trim_outliers, schema)
    )
