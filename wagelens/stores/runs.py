"""Storage for batched data as LSM-style runs that share one bucket spec.

Each batch is written as a level-0 run, and a full level is compacted into one run at the next level. Run count and
write amplification are therefore logarithmic, and joining a batch against all runs shuffles only the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypedDict

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wagelens.sources import folders
from wagelens.sources.buckets import BucketSpec
from wagelens.sources.tables import create_empty_df
from wagelens.sources.versions import Versions


class RunMetadata(TypedDict):
    """Manifest entry for a run."""

    part: str
    level: int


@dataclass(frozen=True)
class RunStore:
    """Reads and writes the runs of one versioned output. The caller is responsible for committing the run list."""

    versions: Versions
    layout: BucketSpec
    schema: StructType | str
    fan_in: int = 4

    def read(self, run: RunMetadata) -> DataFrame:
        """Read a single run, exposing its bucketing to the query planner."""
        return self.layout.read(
            self.versions.spark, self.versions.location(run["part"]), self.schema
        )

    def read_all(self, runs: Sequence[RunMetadata]) -> DataFrame:
        """Read the given runs into one DataFrame, which is empty if there are no runs."""
        if not runs:
            return create_empty_df(self.versions.spark, self.schema)
        return self.versions.spark.read.schema(self.schema).parquet(
            *(self.versions.location(r["part"]) for r in runs)
        )

    def write(self, df: DataFrame, level: int = 0, dealt: bool = False) -> RunMetadata:
        """Write ``df`` as a new run. Set ``dealt`` if it is already partitioned by the bucket spec."""
        part = self.versions.new_part("run")
        self.layout.write(df, self.versions.location(part), dealt)
        return RunMetadata(part=part, level=level)

    def extended(
        self,
        runs: Sequence[RunMetadata],
        batch_df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        dealt: bool = False,
        skip_empty: bool = False,
    ) -> list[RunMetadata]:
        """Append a batch and return the updated run list. ``compact_fn`` may drop superseded rows during compaction.

        With ``skip_empty``, an empty batch leaves the run list unchanged.
        """
        new_run = self.write(batch_df, dealt=dealt)
        if skip_empty and not folders.has_data(
            self.versions.spark, self.versions.location(new_run["part"])
        ):
            self.versions.discard(new_run["part"])
            return list(runs)
        runs = [*runs, new_run]
        while (
            len(runs) >= self.fan_in
            and runs[-self.fan_in]["level"] == runs[-1]["level"]
        ):
            compacted_df = compact_fn(
                reduce(DataFrame.union, map(self.read, runs[-self.fan_in :]))
            )
            runs[-self.fan_in :] = [self.write(compacted_df, runs[-1]["level"] + 1)]
        return runs
