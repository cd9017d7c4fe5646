"""Deterministic hash-based sampling on row keys, reproducible across retries and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_HEX_DIGITS = 12


def uniform_draw(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts produce independent values."""
    digest = F.md5(F.concat_ws(":", F.lit(f"{salt}:{seed}"), *key_cols))
    return F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long") / float(
        16**_HEX_DIGITS
    )
