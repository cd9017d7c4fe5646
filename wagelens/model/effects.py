"""Estimate each feature's effect in yuan with an exact ridge regression of pay on the model's features.

Each posting belongs to exactly one city, so given the other coefficients, a city's effect is its residual sum divided
by the sum of its posting count and the penalty. Substituting this into the normal equations leaves a system for only
the intercept, experience, skills and degrees: about fifteen unknowns, regardless of the number of cities.
Spark aggregates this system, NumPy solves it, and Spark then derives the city effects.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.skills import FLAG_PREFIX, get_skill_columns
from wagelens.model.examples import feature_columns, require_min_postings
from wagelens.sources.scratch import materialize_with_metrics

# Larger values are mostly calendar years parsed from titles, and these outliers would dominate a linear fit.
MAX_EXPERIENCE_YEARS = 10.0


def additive_effects(rows: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Fit the intercept and effects that minimize mean squared error plus ``penalty`` times the squared effects."""
    grouped_df, metrics = materialize_with_metrics(
        rows.withColumn("exp_years", F.least("exp_years", F.lit(MAX_EXPERIENCE_YEARS)))
        .groupBy(*feature_columns(rows))
        .agg(F.count("*").alias("n"), F.avg("avg_salary").alias("pay")),
        n=F.coalesce(F.sum("n"), F.lit(0)),
        degrees=F.bit_or(F.expr("shiftleft(1, degree_value)")),
    )
    require_min_postings(metrics["n"])
    degree_codes = [
        code
        for code in range(metrics["degrees"].bit_length())
        if metrics["degrees"] >> code & 1
    ]
    regressors = {
        "intercept": F.lit(1),
        "exp_years": F.col("exp_years"),
        **{
            FLAG_PREFIX + skill: F.col(flag)
            for flag, skill in get_skill_columns(rows.schema).items()
        },
        **{
            f"degree_value_{code}": F.col("degree_value") == code
            for code in degree_codes
        },
    }
    terms = [term.cast("double") for term in (*regressors.values(), F.col("pay"))]
    alpha = penalty * metrics["n"]
    city_sums_df = grouped_df.groupBy("city_clean").agg(
        F.array(*(F.sum(F.col("n") * term) for term in terms)).alias("sums"),
        (F.sum("n") + alpha).alias("shrunk_n"),
    )

    gram_matrix = _weighted_gram_matrix(
        grouped_df, F.array(*terms), F.col("n"), len(terms)
    )
    gram_matrix -= _weighted_gram_matrix(
        city_sums_df, F.col("sums"), 1 / F.col("shrunk_n"), len(terms)
    )
    penalty_matrix = np.diag(
        [0.0 if name == "intercept" else alpha for name in regressors]
    )
    coefficients = np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1]
    ).tolist()

    fitted_sum = sum(
        F.col("sums")[index] * effect for index, effect in enumerate(coefficients)
    )
    city_effects_df = city_sums_df.select(
        F.concat(F.lit("city_clean_"), "city_clean").alias("feature_name"),
        ((F.element_at("sums", -1) - fitted_sum) / F.col("shrunk_n")).alias("effect"),
    )
    coefficient_map = F.map_from_arrays(F.lit(list(regressors)), F.lit(coefficients))
    single_row_df = rows.sparkSession.range(0, 1, numPartitions=1)
    return single_row_df.select(
        F.explode(coefficient_map).alias("feature_name", "effect")
    ).unionByName(city_effects_df)


def _weighted_gram_matrix(
    rows: DataFrame, vector: Column, weight: Column, size: int
) -> np.ndarray:
    """Return the ``size`` by ``size`` weighted sum of the outer product of each row's vector with itself."""
    factors = rows.select(
        vector.alias("vector"),
        weight.alias("weight"),
        F.posexplode(vector).alias("line", "factor"),
    )
    sums = (
        F.sum(F.col("weight") * F.col("factor") * F.col("vector")[index])
        for index in range(size)
    )
    matrix = np.zeros((size, size))
    for row_index, values in (
        factors.filter(F.col("factor") != 0)
        .groupBy("line")
        .agg(F.array(*sums))
        .collect()
    ):
        matrix[row_index] = values
    return matrix
