"""Read and write spreadsheet-compatible CSV: UTF-8 with a BOM, a header row, and quotes escaped by doubling."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagelens.errors import UnsafeLocationError
from wagelens.sources import folders, schemas

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Larger groups are split across tasks and written to files whose names sort in record order.
RECORDS_PER_TASK = 1_000_000

# Java's names for the filename encoding of the POSIX locale.
_ASCII_CHARSET_NAMES = ("ANSI_X3.4-1968", "US-ASCII")

# Spark's partition directory naming: the characters it escapes and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Set the line separator explicitly, because an auto-detected CRLF would also be normalized inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite the output with one CSV file per partition and return the record count.

    Only CSV output with the same columns can be overwritten. It is preserved if the input is empty or the write fails.
    """
    if rows.isEmpty():
        return 0
    observation = Observation()
    output_df = _with_bom(rows.observe(observation, F.count("*").alias("records")))
    folders.claim_output_dir(
        rows.sparkSession, path, f"CSV of {', '.join(rows.columns)}"
    )
    with folders.replacing(rows.sparkSession, path) as staging_dir:
        output_df.write.options(**_CSV_OPTIONS).csv(staging_dir)
    return observation.get["records"]


def write_csv_per_group(
    rows: DataFrame, path: str, group_col: str, record_no_col: str
) -> None:
    """Write each group to a ``<group_col>=<value>`` partition, ordered by the 1-based ``record_no_col``.

    Only partitions present in the input are overwritten. Both columns are omitted from the files.
    """
    folders.claim_output_dir(rows.sparkSession, path, f"CSV per {group_col}")
    block = F.floor((F.col(record_no_col) - 1) / RECORDS_PER_TASK)
    fields = [name for name in rows.columns if name not in (group_col, record_no_col)]
    sorted_df = rows.repartitionByRange(group_col, block).sortWithinPartitions(
        group_col, record_no_col
    )
    with folders.replacing(rows.sparkSession, path) as staging_dir:
        if local_dir := folders.on_disk(rows.sparkSession, staging_dir):
            _write_groups_to_disk(sorted_df, local_dir, group_col, block, fields)
            folders.write_success_marker(rows.sparkSession, staging_dir)
        else:
            _with_bom(sorted_df.select(*fields, group_col)).write.partitionBy(
                group_col
            ).options(**_CSV_OPTIONS).csv(staging_dir)


def read_csv(
    spark: SparkSession, path: str, schema: str = schemas.POSTING_CSV
) -> DataFrame:
    """Read ``write_csv`` output of any size. Empty fields become null, and malformed records raise an error."""
    folders.require(spark, path, "CSV files")
    # charToEscapeQuoteEscaping defaults to NUL, which would make the reader drop NUL characters from values.
    read_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **read_options).csv(path)


def read_delivered_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively load ``.csv`` files as ``posting_files`` rows for per-file decoding and validation.

    ``file_id`` is a hash of the relative path. Each file is loaded as a single binary value, so files over Spark's
    size limit (2 GB by default) have null ``file_bytes``.
    """
    folders.require(spark, path, "delivered files")
    fs, hadoop_path = folders.get_fs_and_path(spark, path)
    filename_encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    if fs.getScheme() == "file" and filename_encoding in _ASCII_CHARSET_NAMES:
        raise UnsafeLocationError(
            "start Spark in a UTF-8 locale, or it silently skips local files with Chinese names"
        )
    root = fs.makeQualified(
        hadoop_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else hadoop_path.getParent()
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    binary_df = reader.load(path)
    files_df = binary_df.withColumn(
        "file_name", F.substr("path", F.lit(len(root.toString().rstrip("/")) + 2))
    )
    within_size_limit = F.col("length") <= int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    # Spark lists zero-byte files, but the scan returns no rows for them.
    prefix = root.toUri().getPath().rstrip("/") + "/"
    names = pa.array(
        [
            unquote(urlsplit(uri).path).removeprefix(prefix)
            for uri in binary_df.inputFiles()
        ],
        pa.string(),
    )
    empty_files_df = spark.createDataFrame(pa.table({"file_name": names})).join(
        files_df, "file_name", "left_anti"
    )
    contents_df = (
        files_df.filter(within_size_limit)
        .select("file_name", F.col("content").alias("file_bytes"))
        .union(files_df.filter(~within_size_limit).select("file_name", F.lit(None)))
        .union(empty_files_df.select("file_name", F.lit(b"")))
    )
    return contents_df.select(
        F.xxhash64("file_name").alias("file_id"), "file_name", "file_bytes"
    )


def _write_groups_to_disk(
    sorted_df: DataFrame, folder: str, group_col: str, block: Column, fields: list[str]
) -> None:
    """Write Spark-formatted CSV lines directly from the tasks, one file per group and block.

    On a local filesystem, Spark's writer may spawn a process to set permissions on each directory and file, and its
    commit moves directories sequentially. Here each file is renamed to a deterministic name once complete, so task
    retries are idempotent.
    """
    csv_options = {name: str(value) for name, value in _CSV_OPTIONS.items()}
    header_struct = F.struct(*map(F.lit, _with_bom(sorted_df.select(*fields)).columns))

    def to_csv_line(record: Column) -> Column:
        return F.concat(F.to_csv(record, csv_options), F.lit("\n")).cast("binary")

    header = bytes(
        sorted_df.sparkSession.range(1, numPartitions=1)
        .select(to_csv_line(header_struct))
        .first()[0]
    )

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file"])
            empty_bytes = pa.scalar(b"", batch["line"].type)
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"].fill_null(empty_bytes)
            )
            yield from zip(
                runs.values.to_pylist(), pc.binary_join(lines, empty_bytes).to_pylist()
            )

    def escape_path_name(name: str) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", name
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_key, chunks in groupby(
            iter_file_chunks(batches), lambda chunk: chunk[0]
        ):
            block_no, value = file_key.split(" ", 1)
            group_dir = f"{folder}/{escape_path_name(group_col)}={escape_path_name(value) or _DEFAULT_PARTITION_NAME}"
            os.makedirs(group_dir, exist_ok=True)
            with open(f"{group_dir}/.{uuid.uuid4().hex}.draft", "xb") as temp_file:
                temp_file.write(header)
                temp_file.writelines(content for _, content in chunks)
            os.replace(temp_file.name, f"{group_dir}/part-{int(block_no):09d}.csv")
        yield from ()

    file_key = F.concat_ws(
        " ", block, F.coalesce(F.col(group_col).cast("string"), F.lit(""))
    )
    lines_df = sorted_df.select(
        file_key.alias("file"), to_csv_line(F.struct(*fields)).alias("line")
    )
    lines_df.mapInArrow(write_partition, "file string").collect()


def _with_bom(rows: DataFrame) -> DataFrame:
    """Prefix the first column name with a BOM so that every output file starts with one."""
    first_col, *other_cols = rows.columns
    return rows.toDF(BYTE_ORDER_MARK + first_col, *other_cols)
