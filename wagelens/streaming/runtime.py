"""Shared streaming utilities for reading input directories, starting queries and publishing results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wagelens.errors import UnsafeLocationError
from wagelens.sources import folders, scratch
from wagelens.sources.tables import INPUT_SCHEMAS
from wagelens.sources.versions import Versions
from wagelens.stores.table import StoredTable

# Spark ignores files that are older than the newest file by more than maxFileAge (one week by default). Moved or
# copied files can have any modification time, so the limit is effectively disabled.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval (e.g. ``"5 minutes"``) for a streaming query.

    If ``every`` is unset, the query processes all available data and stops. A restart resumes from the checkpoint.
    """

    checkpoint: str
    every: str | None = None

    def require_own(self, spark: SparkSession, output: str) -> None:
        """Raise if a new query targets an output with existing data, which reused batch IDs would overwrite."""
        has_rows = (
            folders.has_success_marker(spark, folders.batch_partition_path(output, 0))
            or Versions.at(spark, output).current()
        )
        if has_rows and not folders.exists(spark, f"{self.checkpoint}/offsets"):
            raise UnsafeLocationError(
                f"{output} was not written under the checkpoint {self.checkpoint}"
            )

    def each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be reprocessed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.short_lived(batch_df.sparkSession):
                batch_fn(batch_df, batch_id)

        return self._writer(stream_df).foreachBatch(process_with_cleanup).start()

    def publish_totals(
        self, totals_df: DataFrame, table: StoredTable
    ) -> StreamingQuery:
        """Overwrite ``table`` with the full result of a streaming aggregation after each micro-batch."""
        return (
            self._writer(totals_df)
            .outputMode("complete")
            .foreachBatch(lambda df, _: table.replace(df))
            .start()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


def read_input_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` as a stream, using the schema of the given input table."""
    folders.require(spark, input_dir, f"inbox for {table_name}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).parquet(
        input_dir
    )


def write_batch(df: DataFrame, path: str, kind: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition so that retries are idempotent."""
    folders.claim_output_dir(df.sparkSession, path, kind)
    with folders.replacing(df.sparkSession, path) as staging_dir:
        df.write.parquet(folders.batch_partition_path(staging_dir, batch_id))
