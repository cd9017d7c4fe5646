"""Append-only archive of raw postings, with each capture deduplicated against the cards already stored.

Captured postings are kept in a ``RunStore``, bucketed by a digest of the card text. Deduplication reads 32 bytes
per stored card and shuffles only the incoming capture. Stored rows are immutable and no separate checkpoint is
needed: retrying an interrupted capture inserts only the missing postings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.text import text_digest
from wagelens.sources import buckets, folders, tables
from wagelens.sources.schemas import POSTING_CSV, POSTING_FIELDS
from wagelens.sources.versions import Versions
from wagelens.stores.runs import RunMetadata, RunStore

_KIND = "posting archive"
_ARCHIVE_SCHEMA = f"origin string, source_id bigint, {POSTING_CSV}, text_digest binary"


class _ArchiveState(TypedDict):
    """Archive state. Duplicate cards can heavily skew the initial load, so only its distinct digests are bucketed."""

    n_buckets: int
    first_rows: str | None
    first_digests: list[RunMetadata]
    captures: list[RunMetadata]


@dataclass(frozen=True)
class PostingArchive:
    """The raw postings stored at ``path``, keyed by ``origin`` and ``source_id``."""

    spark: SparkSession
    path: str

    def start_from(self, raw_postings_df: DataFrame) -> None:
        """Seed the archive with existing postings (origin ``stored``), keeping duplicates. No-op if already seeded."""
        state = self._state()
        if state["first_rows"] is None:
            state["first_rows"] = part = self._versions.new_part("first")
            _to_archive_schema(raw_postings_df, "stored", "posting_id").write.parquet(
                self._versions.location(part)
            )
            digests_df = (
                self._first_rows(part).select("text_digest").dropna().distinct()
            )
            self._commit(
                {**state, "first_digests": [self._runs(state).write(digests_df)]}
            )

    def unseen(self, captured_df: DataFrame) -> DataFrame:
        """Return postings whose card is not yet archived, in the archive schema. The input must be deduplicated."""
        state = self._state()
        run_store = self._runs(state)
        new_df = run_store.layout.deal(
            _to_archive_schema(captured_df, "captured", "element_id")
        )
        for run in state["first_digests"] + state["captures"]:
            new_df = new_df.join(
                run_store.read(run).select("text_digest").hint("merge"),
                "text_digest",
                "left_anti",
            )
        return new_df

    def add_unseen(self, captured_df: DataFrame) -> int:
        """Append the ``unseen`` postings and return their count. The anti-join, count and write share one pass."""
        # Writing claims the output directory, which an empty capture must not do.
        if (
            folders.get_output_kind(self.spark, self.path) != _KIND
            and captured_df.isEmpty()
        ):
            return 0
        state, observation = self._state(), Observation()
        new_df = self.unseen(captured_df).observe(observation, F.count("*").alias("n"))
        capture_runs = self._runs(state).extended(
            state["captures"], new_df, dealt=True, skip_empty=True
        )
        if capture_runs == state["captures"]:
            return 0
        self._commit({**state, "captures": capture_runs})
        return observation.get["n"]

    def read(self) -> DataFrame:
        """Return all archived postings, or an empty DataFrame if nothing has been stored yet."""
        state = self._state()
        df = self._runs(state).read_all(state["captures"])
        return (
            df.union(self._first_rows(state["first_rows"]))
            if state["first_rows"]
            else df
        ).drop("text_digest")

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.path, _KIND)

    def _state(self) -> _ArchiveState:
        initial_state = _ArchiveState(
            n_buckets=buckets.default_bucket_count(self.spark),
            first_rows=None,
            first_digests=[],
            captures=[],
        )
        return self._versions.current() or initial_state

    def _runs(self, state: _ArchiveState) -> RunStore:
        return RunStore(
            self._versions,
            buckets.BucketSpec("text_digest", state["n_buckets"]),
            _ARCHIVE_SCHEMA,
        )

    def _first_rows(self, part: str) -> DataFrame:
        return self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(
            self._versions.location(part)
        )

    def _commit(self, state: _ArchiveState) -> None:
        runs = state["first_digests"] + state["captures"]
        self._versions.commit(
            state, filter(None, [state["first_rows"], *(run["part"] for run in runs)])
        )


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw postings from an archive or from plain Parquet."""
    is_archive = folders.get_output_kind(spark, path) == _KIND
    return (
        PostingArchive(spark, path).read()
        if is_archive
        else tables.read_postings(spark, path)
    )


def _to_archive_schema(postings_df: DataFrame, origin: str, id_col: str) -> DataFrame:
    return postings_df.select(
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("source_id"),
        *POSTING_FIELDS,
        text_digest(F.col("raw_text")).alias("text_digest"),
    )
