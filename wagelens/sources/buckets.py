"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata in the catalog rather than in the files. These directories must outlive any catalog,
so each is registered as an external table only while it is being written or opened.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wagelens.sources import folders

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Threads can share a session, so one must not restore the setting while another still depends on it.
_max_writers_lock = threading.Lock()


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count as the default number of buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by ``key`` into ``count`` bucket files."""

    key: str
    count: int

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the bucket layout."""
        return rows.repartition(self.count, self.key)

    def write(self, rows: DataFrame, path: str, dealt: bool = False) -> None:
        """Write rows to a new bucketed directory.

        Set ``dealt`` if the rows are already partitioned by bucket, so the tasks that compute them also write them.
        If a sort-merge join has already sorted them, the writer does not buffer and sort them a second time.
        """
        spark, rows = rows.sparkSession, self.deal(rows)
        if dealt:
            with _preserve_row_order(spark, self.count):
                self._save(spark, rows.sortWithinPartitions(self.key).write, path)
        else:
            self._save(spark, rows.write.sortBy(self.key), path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read a directory written with this bucket spec, preserving the schema's column metadata."""
        table_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        location = (
            folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({table_schema.toDDL()}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            df = spark.table(table_name)
        for field in table_schema:
            if field.metadata:
                df = df.withMetadata(field.name, field.metadata)
        return df

    def _save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        bucketed_writer = writer.bucketBy(self.count, self.key)
        with _temp_table_name(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, format="parquet", path=folders.qualify_path(spark, path)
            )


@contextmanager
def _preserve_row_order(spark: SparkSession, n_buckets: int) -> Iterator[None]:
    """Temporarily allow more concurrent file writers than buckets, so Spark skips its per-task sort by bucket."""
    with _max_writers_lock:
        previous_value = spark.conf.get(_MAX_WRITERS_CONF_KEY)
        spark.conf.set(_MAX_WRITERS_CONF_KEY, n_buckets + 1)
        try:
            yield
        finally:
            spark.conf.set(_MAX_WRITERS_CONF_KEY, previous_value)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"wagelens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
