"""Replay a stored table through a streaming job to backfill its output and state from historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagelens.sources import folders
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import read_table
from wagelens.streaming.runtime import Schedule, read_input_stream

# Batching key per input table: rows that share a key arrive together. Card selection requires complete pages.
ARRIVAL_KEY_COLUMNS = {
    "captured_elements": "page_id",
    "raw_postings": "posting_id",
    "posting_files": "file_id",
    "posting_revisions": "revision_id",
    "candidate_profiles": "profile_id",
}


def replay(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    start_query: Callable[[DataFrame, Schedule], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Run a streaming job over all rows of an input table, unchanged, in several batches.

    Rows are hash-partitioned into batches, so they are not ordered by time or ID. Each batch is moved into
    the input directory while the job is stopped, and the job then resumes from its checkpoint. A batch can
    therefore span any number of files without the job ever reading a partial batch.
    """
    work_dir = new_scratch_path(spark, "replay")
    batch_col = F.pmod(F.xxhash64(ARRIVAL_KEY_COLUMNS[table_name]), F.lit(num_batches))
    read_table(spark, tables_dir, table_name).withColumn(
        "batch", batch_col
    ).write.partitionBy("batch").parquet(f"{work_dir}/waiting")
    fs, input_dir = folders.get_fs_and_path(spark, f"{work_dir}/inbox")
    fs.mkdirs(input_dir)
    stream_df = read_input_stream(spark, f"{work_dir}/inbox", table_name)
    config = Schedule(f"{work_dir}/checkpoint")
    for batch_id in range(num_batches):
        _, staging_dir = folders.get_fs_and_path(
            spark, f"{work_dir}/waiting/batch={batch_id}"
        )
        if fs.exists(staging_dir) and not fs.rename(staging_dir, input_dir):
            raise OSError(f"could not move {staging_dir} into {input_dir}")
        start_query(stream_df, config).awaitTermination()
