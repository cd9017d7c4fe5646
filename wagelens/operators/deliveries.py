"""Parse delivered CSV files that arrive as binary rows, in mixed encodings and possibly malformed.

Spark's CSV reader takes paths and one encoding, and it neither numbers records nor rejects a file as a
whole. Records are therefore extracted with ``regexp_extract_all``, in the task that reads the file.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.parsing import with_computed
from wagelens.sources.csv_files import BYTE_ORDER_MARK
from wagelens.sources.schemas import POSTING_FIELDS
from wagelens.sources.scratch import materialize_with_metrics

STATUS_OK = "ok"

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(POSTING_FIELDS) - 1}}}+"
)
# Skips empty lines and captures one record. If no record matches, because of an unclosed quote or too many
# fields, it consumes the rest of the file and captures nothing.
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\z)(?:({_RECORD_PATTERN})(?:\r?\n|\z)|(?s:.++))"
)
_NEXT_FIELD_PATTERN = rf'\G(?:"({_QUOTED_PATTERN})")?+([^,]*+),'


@dataclass(frozen=True)
class Delivery:
    """The result of validating delivered files: parsed postings, and unreadable files with their status."""

    postings: DataFrame
    unreadable: DataFrame
    n_unreadable: int

    @classmethod
    def of(cls, files: DataFrame) -> Delivery:
        """Decode each file once and materialize its records, or its status if it has none.

        The postings are then read from that table in evenly sized tasks, regardless of individual file sizes.
        """
        is_unreadable = F.col("status") != STATUS_OK
        records, metrics = materialize_with_metrics(
            _explode_records(files), unreadable=F.count_if(is_unreadable)
        )
        return cls(
            _postings(records),
            records.where(is_unreadable).drop("position", "record"),
            metrics["unreadable"],
        )


def file_report(files: DataFrame) -> DataFrame:
    """Return the encoding, status and record count of each file."""
    n_records = F.coalesce(F.array_size("records"), F.lit(0)).cast("long")
    return _decode_files(files).withColumn("n_records", n_records).drop("records")


def parse_posting_files(files: DataFrame) -> DataFrame:
    """Parse readable files into raw postings keyed by ``file_id`` and ``record_no``. Empty fields become null."""
    return _postings(_explode_records(files))


def _explode_records(files: DataFrame) -> DataFrame:
    """Return one row per record. A file with no records yields one row with a null ``record``."""
    return (
        _decode_files(files)
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .drop("records")
    )


def _postings(records: DataFrame) -> DataFrame:
    postings = _with_fields(records.where(F.col("record").isNotNull()), F.col("record"))
    return postings.select(
        "file_id", (F.col("position") + 1).alias("record_no"), *POSTING_FIELDS
    )


def _decode_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``file_encoding``, ``status`` and, if it is readable, data ``records``."""
    utf8_text = F.col("file_bytes").cast("string")
    is_utf8 = F.col("_is_utf8")
    gbk_text = F.col("_gbk_text")
    decoded = files.withColumn("_is_utf8", F.is_valid_utf8(utf8_text)).withColumn(
        "_gbk_text", _decode_gbk(F.when(~is_utf8, F.col("file_bytes")))
    )
    text = F.when(~is_utf8, gbk_text).when(
        utf8_text.startswith(BYTE_ORDER_MARK), F.substr(utf8_text, F.lit(2))
    )
    matches = F.col("_found")
    status = (
        F.when(F.col("file_bytes").isNull(), "too_large")
        .when(matches.isNull(), "undecodable")
        .when(F.size(matches) == 0, "empty")
        .when(F.element_at(matches, -1) == "", "malformed")
        .when(F.array(*POSTING_FIELDS) != F.lit(list(POSTING_FIELDS)), "bad_header")
        .otherwise(STATUS_OK)
    )
    return (
        with_computed(
            decoded,
            _found=F.regexp_extract_all(
                text.otherwise(utf8_text), F.lit(_NEXT_RECORD_PATTERN), 1
            ),
        )
        .transform(_with_fields, F.get(matches, 0))
        .transform(with_computed, status=status)
        .select(
            "file_id",
            "file_name",
            F.when(is_utf8, "utf-8")
            .when(matches.isNotNull(), "gbk")
            .alias("file_encoding"),
            "status",
            F.when(
                F.col("status") == STATUS_OK, F.slice(matches, 2, F.size(matches))
            ).alias("records"),
        )
    )


def _with_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add a record's four fields as columns. Each is its quoted part, if any, followed by the unquoted remainder."""
    quoted, unquoted = (
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), group
        )
        for group in (1, 2)
    )
    values = {
        name: F.concat(
            F.replace(F.get("_quoted", index), F.lit('""'), F.lit('"')),
            F.get("_plain", index),
        )
        for index, name in enumerate(POSTING_FIELDS)
    }
    split_df = rows.withColumns({"_quoted": quoted, "_plain": unquoted})
    return split_df.withColumns(
        {name: F.nullif(value, F.lit("")) for name, value in values.items()}
    )


def _decode_gbk(content: Column) -> Column:
    """Decode GBK strictly, returning null for invalid input. Spark's built-in ``decode`` does not support GBK."""

    def try_decode(data: bytes) -> str | None:
        try:
            return data.decode("gbk")
        except UnicodeDecodeError:
            return None

    @F.pandas_udf("string")
    def decode_gbk(batch: pd.Series) -> pd.Series:
        return batch.map(try_decode, na_action="ignore")

    return decode_gbk(content)
