"""The feature catalog and vector layout, fixed at training time and reused for every prediction.

The order is experience, skill flags, one-hot city and one-hot degree. Degree is categorical because the pay
difference between consecutive degrees is not constant. City cardinality is unbounded, so the catalog is a lookup
table that rows are joined to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.skills import FLAG_PREFIX, get_skill_columns
from wagelens.operators.lookup import LookupTable, estimate_table_bytes
from wagelens.operators.ordering import with_rank
from wagelens.sources.scratch import materialize
from wagelens.vocabulary import ANY_DEGREE

# The blocks of the feature vector, in order.
EXPERIENCE, SKILL, CITY, DEGREE = range(4)
# Sentinel index for a city or degree not seen in training. Its one-hot block is all zeros.
UNSEEN_INDEX = -1

# Very long digit strings parse to infinity, which MLlib rejects. Trees only compare values, so any large cap works.
_MAX_FINITE_YEARS = 1e300


@dataclass(frozen=True)
class FeatureCatalog:
    """A materialized feature ``table`` and the driver-side metadata needed to build column expressions."""

    table: DataFrame
    skills: dict[str, str]
    degrees: dict[int, int]
    n_features: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> FeatureCatalog:
        """Build a catalog from training rows or weighted examples."""
        weight = F.col("weight") if "weight" in df.columns else F.lit(1)
        grouped = _count_feature_occurrences(df, weight).groupBy(
            "block", "position", "level", "feature_name"
        )
        ranked_df = with_rank(
            grouped.agg(F.sum("n").alias("n_nonzero")), ["block", "position", "level"]
        )
        index = (F.col("rank_no") - 1).alias("feature_index")
        return cls.from_table(
            materialize(
                ranked_df.select(index, "feature_name", "n_nonzero", "block", "level")
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureCatalog:
        """Load a stored catalog. Skills and degrees are collected to the driver; cities stay in the table."""
        is_skill = F.col("block") == SKILL
        is_degree = F.col("block") == DEGREE
        entry = F.struct("feature_index", "feature_name", "level")
        skills, degrees, *sizes = table.agg(
            F.sort_array(F.collect_list(F.when(is_skill, entry))),
            F.sort_array(F.collect_list(F.when(is_degree, entry))),
            F.count("*"),
            estimate_table_bytes(table),
        ).first()
        degree_to_index = {
            int(degree.level): degree.feature_index for degree in degrees
        }
        if ANY_DEGREE in degree_to_index:
            raise ValueError(
                "postings without a stated degree must not become a feature"
            )
        flag_to_name = {
            skill.level: skill.feature_name.removeprefix(FLAG_PREFIX)
            for skill in skills
        }
        return cls(table, flag_to_name, degree_to_index, *sizes)

    @property
    def skill_choices(self) -> list[str]:
        """The sorted names of the skills that the model recognizes in a profile."""
        return sorted(self.skills.values())

    @property
    def inputs(self) -> list[str]:
        """The columns that determine an aligned row's feature vector."""
        return ["exp_years", "degree_index", *self.skills, "city_index"]

    def features(self) -> DataFrame:
        """Return each feature's index, name and nonzero count in the training rows."""
        return self.table.select("feature_index", "feature_name", "n_nonzero")

    def degree_index(self, degree_value: Column) -> Column:
        """Map a degree to its feature index, or to ``UNSEEN_INDEX`` if it is not in the catalog."""
        indexes = (
            F.when(degree_value == code, index) for code, index in self.degrees.items()
        )
        return F.coalesce(*indexes, F.lit(UNSEEN_INDEX))

    def align(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add ``city_index`` and ``degree_index``, and the flags ``unseen_city`` and ``unseen_degree``."""
        cities_df = self.table.filter(F.col("block") == CITY).select(
            "level", "feature_index"
        )
        lookup = LookupTable(
            cities_df.toDF("city_clean", "city_index"), ["city_clean"], self.n_bytes
        )
        city = F.coalesce("city_index", F.lit(UNSEEN_INDEX))
        degree = self.degree_index(F.col("degree_value"))
        flags = {
            "unseen_city": city == UNSEEN_INDEX,
            "unseen_degree": degree == UNSEEN_INDEX,
        }
        return lookup.join(df, salt_cols, "left").withColumns(
            {"city_index": city, "degree_index": degree, **flags}
        )

    def active_indexes(self) -> Column:
        """Return the indexes of an aligned row's nonzero indicator features, in ascending order."""
        skill_indexes = (
            F.when(F.col(flag) == 1, index).otherwise(UNSEEN_INDEX)
            for index, flag in enumerate(self.skills, start=1)
        )
        return F.array_remove(
            F.array(*skill_indexes, "city_index", "degree_index"), UNSEEN_INDEX
        ).alias("active_indexes")

    def with_vector(self, aligned_df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector in catalog order, with indicators marked as binary in the ML metadata."""
        city_offset = 1 + len(self.skills)
        degree_offset = self.n_features - len(self.degrees)
        binary_attr = {"ml_attr": {"type": "binary"}}
        numeric_cols = {
            "_years": finite_years().alias("_years"),
            **{
                f"_{flag}": F.col(flag)
                .cast("double")
                .alias(f"_{flag}", metadata=binary_attr)
                for flag in self.skills
            },
        }
        category_cols = {
            "_city": _category_index("city_index", city_offset, degree_offset, "_city"),
            "_degree": _category_index(
                "degree_index", degree_offset, self.n_features, "_degree"
            ),
        }
        df = aligned_df.select("*", *numeric_cols.values(), *category_cols.values())
        onehot_cols = [f"{name}_block" for name in category_cols]
        encoded_df = (
            OneHotEncoder(inputCols=list(category_cols), outputCols=onehot_cols)
            .fit(df)
            .transform(df)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *onehot_cols], outputCol="features"
        )
        return assembler.transform(encoded_df).select(*aligned_df.columns, "features")


def finite_years() -> Column:
    """Return years of experience, capped at a finite value."""
    return F.least("exp_years", F.lit(_MAX_FINITE_YEARS))


def _category_index(index_col: str, start: int, end: int, output_col: str) -> Column:
    """Return a feature's index within its block. ``UNSEEN_INDEX`` maps to an extra last category the encoder drops."""
    position = (
        F.when(F.col(index_col) == UNSEEN_INDEX, end).otherwise(F.col(index_col))
        - start
    )
    return position.cast("double").alias(
        output_col,
        metadata={"ml_attr": {"type": "nominal", "num_vals": end - start + 1}},
    )


def _count_feature_occurrences(df: DataFrame, weight: Column) -> DataFrame:
    """Return one row per city, degree and feature, with the count ``n`` of postings where the feature is nonzero."""
    skills = get_skill_columns(df.schema)
    numeric_cols = ["exp_years", *skills]
    category_cols = ["city_clean", "degree_value"]
    nonzero_counts = (
        F.sum(F.when(F.col(column) != 0, weight)).alias(column)
        for column in numeric_cols
    )
    segments_df = df.groupBy(*category_cols).agg(
        F.sum(weight).alias("n"), *nonzero_counts
    )
    # A placeholder row keeps the experience and skill features in the catalog when the input is empty.
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1)
    levels = [F.col(column).cast("string") for column in category_cols]
    names = [
        F.concat(F.lit(f"{column}_"), level)
        for column, level in zip(category_cols, levels)
    ]
    feature_arrays = {
        "block": F.lit([EXPERIENCE, *[SKILL] * len(skills), CITY, DEGREE]),
        "position": F.sequence(F.lit(1), F.lit(len(numeric_cols) + len(category_cols))),
        "level": F.array(*map(F.lit, numeric_cols), *levels),
        "feature_name": F.array(
            F.lit("exp_years"),
            *(F.lit(FLAG_PREFIX + name) for name in skills.values()),
            *names,
        ),
        "n": F.array(*numeric_cols, "n", "n"),
    }
    exploded = F.inline(F.arrays_zip(*feature_arrays.values())).alias(*feature_arrays)
    return (
        segments_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select(exploded)
        .dropna(subset="level")
        .fillna(0, "n")
    )
