"""Joins between a large DataFrame with potentially skewed keys and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.sources.scratch import materialize, materialize_with_metrics

# Broadcast threshold for lookup tables, as measured by ``estimate_table_bytes``.
BROADCAST_BYTES = 64 << 20
# Target number of rows per salt bucket of a join key.
ROWS_PER_SALT = 250_000
# Only the most frequent keys are salted. Any other key holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def estimate_table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that conservatively estimates a table's uncompressed size from its size as JSON."""
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))), F.lit(0)
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per join key, and its estimated size."""

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialize ``rows`` as a lookup table and estimate its size."""
        table, metrics = materialize_with_metrics(
            rows, n_bytes=estimate_table_bytes(rows)
        )
        return cls(table, keys, metrics["n_bytes"])

    @property
    def can_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, salt_cols: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        A small lookup is broadcast to avoid shuffling ``rows``. A larger one falls back to ``salted_join``.
        """
        if self.can_broadcast:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        return salted_join(rows, self.table, self.keys, salt_cols, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join ``rows`` to a table with few rows per key, salting hot keys to reduce skew.

    Rows with a hot key are assigned a salt by hashing ``salt_cols``, and only the table rows for that key are
    replicated to each salt. ``rows`` is scanned twice; the first scan reads only the join keys.
    """
    keys = list(keys)
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = materialize(
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*salt_cols), n_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
