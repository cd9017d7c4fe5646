"""An incremental store of per-line document counts, kept as LSM-style levelled runs sorted by line hash.

Each batch adds one run at level 0. When a level has ``fan_in`` runs they are compacted into one run at the next
level, so the number of runs grows logarithmically. All runs share one bucket layout: a batch is partitioned into
those buckets and merge-joined with each run, so stored runs are never shuffled for a join.

An entry holds its line's cumulative count as of that batch, so the maximum across runs is the current count. Counting
stops once a line is frequent, and a line is frequent if and only if its count reaches ``min_docs`` in some run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.sources import buckets
from wagelens.sources.versions import Versions
from wagelens.stores.runs import RunStore

_RUN_SCHEMA = "line_hash binary, n_docs bigint"


class LineRuns:
    """The line-count runs stored at one path. ``min_docs`` and ``n_buckets`` are fixed when the first batch is added."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        fan_in: int = 2,
        n_buckets: int | None = None,
    ) -> None:
        if min_docs < 1 or fan_in < 2:
            raise ValueError("min_docs must be at least 1 and fan_in at least 2")
        self._versions = Versions(spark, path, "line runs")
        initial_state = {
            "min_docs": min_docs,
            "n_buckets": n_buckets or buckets.default_bucket_count(spark),
            "runs": [],
        }
        self._state = self._versions.current() or {**initial_state, "last_batch": None}
        if self._state["min_docs"] != min_docs:
            raise ValueError(
                f"the runs at {path} stop counting at {self._state['min_docs']} documents"
            )
        self._runs = RunStore(
            self._versions,
            buckets.BucketSpec("line_hash", self._state["n_buckets"]),
            _RUN_SCHEMA,
            fan_in,
        )

    @property
    def levels(self) -> list[int]:
        """The level of each run, oldest first."""
        return [run["level"] for run in self._state["runs"]]

    def add(self, counts: DataFrame, batch_no: int) -> None:
        """Add a batch's ``n_docs`` per ``line_hash``. Batch numbers must increase; a replayed batch is skipped."""
        if (
            self._state["last_batch"] is not None
            and batch_no <= self._state["last_batch"]
        ):
            return
        df = self._without_frequent(self._runs.layout.deal(counts)).withColumn(
            "before", F.lit(0)
        )
        for run in self._state["runs"]:
            stored_counts = (
                self._runs.read(run).withColumnRenamed("n_docs", "stored").hint("merge")
            )
            df = df.join(stored_counts, "line_hash", "left")
            df = df.select(
                "line_hash", "n_docs", F.greatest("before", "stored").alias("before")
            )
        totals = df.select(
            "line_hash", (F.col("n_docs") + F.col("before")).alias("n_docs")
        )
        runs = self._runs.extended(self._state["runs"], totals, _max_doc_counts)
        state = {**self._state, "runs": runs, "last_batch": batch_no}
        self._versions.commit(state, (run["part"] for run in runs))
        self._state = state

    def frequent_among(self, lines: DataFrame) -> DataFrame:
        """Return the distinct ``line_hash`` values in ``lines`` that occur in at least ``min_docs`` recorded documents."""
        hashes = self._runs.layout.deal(lines.select("line_hash").distinct())
        return hashes.join(
            self._without_frequent(hashes).hint("merge"), "line_hash", "left_anti"
        )

    def _without_frequent(self, df: DataFrame) -> DataFrame:
        for run in self._state["runs"]:
            frequent_lines = self._runs.read(run).filter(
                F.col("n_docs") >= self._state["min_docs"]
            )
            df = df.join(frequent_lines.hint("merge"), "line_hash", "left_anti")
        return df


def _max_doc_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(F.max("n_docs").alias("n_docs"))
