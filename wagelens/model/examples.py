"""Training data preparation.

All features are coarse-grained, so billions of postings reduce to thousands or millions of distinct combinations.
Fitting and evaluation therefore use weighted *examples*: one row per combination of features and pay, with its
posting count as ``weight``. The aggregation takes a single pass, regardless of how many forests are fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.errors import TooFewRowsError
from wagelens.functions.sampling import DEFAULT_SEED, uniform_draw
from wagelens.functions.skills import get_skill_columns
from wagelens.operators import pay_counts
from wagelens.operators.cleaning import get_cleaning_rules
from wagelens.sources.schemas import get_posting_key
from wagelens.sources.scratch import materialize_with_metrics
from wagelens.vocabulary import ANY_DEGREE, MIN_TRAINING_ROWS

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2


def feature_columns(postings_df: DataFrame) -> list[str]:
    """Return the feature column names: experience, city, degree and every skill flag in the schema."""
    return [
        "exp_years",
        "city_clean",
        "degree_value",
        *get_skill_columns(postings_df.schema),
    ]


def is_eligible(cleaned_df: DataFrame) -> Column:
    """Return the training eligibility predicate. Postings open to any degree carry no degree signal and are excluded."""
    return (F.col("degree_value") > ANY_DEGREE) & (
        F.col("avg_salary") < get_cleaning_rules(cleaned_df).pay_ceiling
    )


def training_rows(cleaned_df: DataFrame) -> DataFrame:
    """Select the key, feature and pay columns of postings eligible for training."""
    return cleaned_df.filter(is_eligible(cleaned_df)).select(
        *get_posting_key(cleaned_df), *feature_columns(cleaned_df), "avg_salary"
    )


def split_name(df: DataFrame, seed: int = DEFAULT_SEED) -> Column:
    """Assign about 20% of rows to ``test`` and the rest to ``train``, deterministically by key and seed."""
    return F.when(
        uniform_draw(get_posting_key(df), "split", seed) < TEST_FRACTION, TEST
    ).otherwise(TRAIN)


@dataclass(frozen=True)
class WeightedExamples:
    """Materialized weighted examples, each assigned to a split or fold (``part``), and their total posting count."""

    table: DataFrame
    n_postings: int

    @classmethod
    def of(cls, df: DataFrame, part: Column) -> WeightedExamples:
        """Aggregate training rows into weighted examples. Raise ``TooFewRowsError`` if there are too few rows."""
        counts_df = pay_counts.count_by(df, *feature_columns(df), part.alias("part"))
        table, metrics = materialize_with_metrics(counts_df, n=pay_counts.n_postings())
        require_min_postings(metrics["n"])
        return cls(table, metrics["n"])


def require_min_postings(n_postings: int) -> None:
    """Raise ``TooFewRowsError`` if there are fewer than ``MIN_TRAINING_ROWS`` postings."""
    if n_postings < MIN_TRAINING_ROWS:
        raise TooFewRowsError(
            f"training needs {MIN_TRAINING_ROWS} postings with a stated degree, found {n_postings}"
        )
