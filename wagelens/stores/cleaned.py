"""Merge-on-read table of cleaned postings, written by cleaning and consumed by reports, export and training.

Cleaning writes the base rows without a shuffle. They are bucketed by ``posting_id`` once, on the first revision.
After that, revisions only append change runs with the same bucketing (see ``RunStore``). Readers merge them bucket
by bucket, so the base rows are not shuffled again. Compaction merges the changes into a new base and a ledger of
each posting's latest revision. Every operation commits atomically (see ``Versions``).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.operators import revisions
from wagelens.operators.cleaning import get_cleaning_rules
from wagelens.sources import buckets, folders
from wagelens.sources.schemas import require_columns
from wagelens.sources.scratch import materialize_with_metrics
from wagelens.sources.tables import create_empty_df
from wagelens.sources.versions import Versions
from wagelens.stores.runs import RunMetadata, RunStore

_LEDGER_SCHEMA = (
    "posting_id bigint, revision_id bigint, revised_at timestamp, live boolean"
)
_UNREADABLE_SCHEMA = (
    "file_id bigint, file_name string, file_encoding string, status string"
)


@dataclass(frozen=True)
class RevisionCounts:
    """Counts of postings upserted and marked as deleted by a batch of revisions."""

    written: int
    removed: int


@dataclass(frozen=True)
class _TableState:
    """Metadata for one table version. ``n_buckets`` is set once bucketed; ``last_batch`` is set by streaming writes."""

    schema: dict
    base: str
    unreadable: str
    n_buckets: int | None = None
    last_batch: int | None = None
    changes: list[RunMetadata] = field(default_factory=list)
    ledger: list[RunMetadata] = field(default_factory=list)


@dataclass(frozen=True)
class CleanedTable:
    """The cleaned postings stored at ``path``."""

    spark: SparkSession
    path: str

    def replace(
        self, cleaned_df: DataFrame, unreadable_df: DataFrame | None = None
    ) -> None:
        """Overwrite the table and its list of unreadable files, discarding previous revisions."""
        state = self._new_state(cleaned_df)
        cleaned_df.write.parquet(self._versions.location(state.base))
        if unreadable_df is not None:
            unreadable_df.write.parquet(self._versions.location(state.unreadable))
        self._commit(state)

    def append(
        self,
        batch_no: int,
        cleaned_df: DataFrame,
        unreadable_df: DataFrame | None = None,
    ) -> None:
        """Append a streaming micro-batch, skipping it if it has already been committed."""
        state = (
            self._state()
            if self._versions.current()
            else replace(self._new_state(cleaned_df), last_batch=-1)
        )
        if batch_no > state.last_batch:
            for df, part in (
                (cleaned_df, state.base),
                (unreadable_df, state.unreadable),
            ):
                if df is not None:
                    with folders.replacing(
                        self.spark, self._versions.location(part)
                    ) as staging_dir:
                        df.write.parquet(
                            folders.batch_partition_path(staging_dir, batch_no)
                        )
            self._commit(replace(state, last_batch=batch_no))

    def require(self) -> None:
        """Raise ``MissingInputError`` if the table has no committed version."""
        self._versions.require()

    def read(self) -> DataFrame:
        """Return the current snapshot. Files are listed once, so every action on the result sees the same version."""
        return self._current(self._state()).drop("revision_id")

    def read_with_revision_ids(self) -> DataFrame:
        """Return the current snapshot with each row's ``revision_id``, which is null for unrevised rows."""
        return revisions.with_revision_ids(self._current(self._state()))

    def records(self) -> DataFrame:
        """Return each posting's latest revision, ``removed`` flag and current data, including deleted postings."""
        state = self._state()
        ledger_store = self._runs(state, _LEDGER_SCHEMA)
        latest_df = ledger_store.layout.deal(
            revisions.newest(ledger_store.read_all(state.ledger + state.changes))
        )
        current_df = self._current(state).drop("revision_id")
        is_removed = F.coalesce(~F.col("live"), F.lit(False)).alias("removed")
        columns = [
            "posting_id",
            "revision_id",
            "revised_at",
            is_removed,
            *current_df.drop("posting_id").columns,
        ]
        return current_df.join(latest_df, "posting_id", "full").select(columns)

    def unreadable_files(self) -> DataFrame:
        """Return the delivered files that produced no postings, with the reason in ``status``."""
        state = self._state()
        return self._plain(state, state.unreadable, _UNREADABLE_SCHEMA)

    def revise(self, revisions_df: DataFrame) -> RevisionCounts:
        """Apply revisions as upserts and deletes, skipping any that are stale or already applied."""
        state = self._state()
        base_df = self._base(state)
        ledger_store = self._runs(state, _LEDGER_SCHEMA)
        change_store = self._change_runs(state)
        require_columns(base_df, ["posting_id"], "a table that takes revisions")
        pending_df = change_store.layout.deal(revisions.newest(revisions_df))
        for run in state.ledger + state.changes:
            pending_df = revisions.filter_newer_revisions(
                pending_df, ledger_store.read(run)
            )
        changes_df, counts = materialize_with_metrics(
            revisions.to_change_records(pending_df, get_cleaning_rules(base_df)).select(
                *change_store.schema.names
            ),
            written=F.count_if("live"),
            removed=F.count_if(~F.col("live")),
        )
        if any(counts.values()):
            if state.n_buckets is None:
                state = replace(
                    state,
                    base=change_store.write(base_df)["part"],
                    n_buckets=change_store.layout.count,
                )
            self._commit(
                replace(
                    state,
                    changes=change_store.extended(
                        state.changes, changes_df, revisions.newest
                    ),
                )
            )
        return RevisionCounts(**counts)

    def compact(self) -> bool:
        """Merge all changes into the base and return whether there were any. Stale revisions are still rejected."""
        state = self._state()
        if state.changes:
            ledger_store = self._runs(state, _LEDGER_SCHEMA)
            current_df = self._current(state)
            ledger = ledger_store.write(
                revisions.newest(ledger_store.read_all(state.ledger + state.changes))
            )
            base = ledger_store.write(current_df)["part"]
            self._commit(
                replace(
                    state,
                    schema=current_df.schema.jsonValue(),
                    base=base,
                    changes=[],
                    ledger=[ledger],
                )
            )
        return bool(state.changes)

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.path, "cleaned table")

    def _state(self) -> _TableState:
        return _TableState(**self._versions.require())

    def _new_state(self, cleaned_df: DataFrame) -> _TableState:
        return _TableState(
            cleaned_df.schema.jsonValue(),
            *map(self._versions.new_part, ("rows", "unreadable-files")),
        )

    def _commit(self, state: _TableState) -> None:
        run_parts = (run["part"] for run in state.changes + state.ledger)
        self._versions.commit(asdict(state), [state.base, state.unreadable, *run_parts])

    def _current(self, state: _TableState) -> DataFrame:
        if not state.changes:
            return self._base(state)
        run_store = self._change_runs(state)
        return revisions.apply_changes(
            self._base(state), run_store.layout.deal(run_store.read_all(state.changes))
        )

    def _base(self, state: _TableState) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        base_path = self._versions.location(state.base)
        folders.require(self.spark, base_path, "cleaned rows")
        if state.n_buckets is None:
            return self._plain(state, state.base, schema)
        return self._runs(state, schema).layout.read(self.spark, base_path, schema)

    def _plain(
        self, state: _TableState, part: str, schema: StructType | str
    ) -> DataFrame:
        part_path = self._versions.location(part)
        if not folders.exists(self.spark, part_path):
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(part_path)
        if folders.BATCH_COLUMN in df.columns:
            return df.filter(F.col(folders.BATCH_COLUMN) <= state.last_batch).drop(
                folders.BATCH_COLUMN
            )
        return df

    def _runs(self, state: _TableState, schema: StructType | str) -> RunStore:
        bucket_spec = buckets.BucketSpec(
            "posting_id", state.n_buckets or buckets.default_bucket_count(self.spark)
        )
        return RunStore(self._versions, bucket_spec, schema)

    def _change_runs(self, state: _TableState) -> RunStore:
        ledger_schema = StructType.fromDDL(_LEDGER_SCHEMA)
        data_fields = (
            column
            for column in StructType.fromJson(state.schema)
            if column.name not in ledger_schema.names
        )
        return self._runs(state, StructType([*ledger_schema, *data_fields]))
