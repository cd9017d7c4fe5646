"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pyarrow.parquet as pq

from tests.made_up import CSV_HEADER
from wagelens.sources.tables import table_path


def input_rows(tables_dir, table_name):
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(tables_dir, table_name)).to_pylist()
    ]


def parse_csv_file(content):
    """Parse the bytes of a CSV file and return its encoding, status and data records."""
    for codec, encoding in (("utf-8-sig", "utf-8"), ("gbk", "gbk")):
        try:
            records = _split_records(content.decode(codec))
        except UnicodeDecodeError:
            continue
        if records == []:
            return encoding, "empty", []
        if records is None or any(len(record) > 4 for record in records):
            return encoding, "malformed", []
        if records[0] != CSV_HEADER.split(","):
            return encoding, "bad_header", []
        return (
            encoding,
            "ok",
            [
                tuple(field or None for field in (record + [""] * 4)[:4])
                for record in records[1:]
            ],
        )
    return None, "undecodable", []


def trim_outliers_iteratively(salaries):
    """Drop IQR outliers until none remain. Return the remaining values and the number of passes that dropped any."""
    values, n_passes = np.array(salaries), 0
    while True:
        p25, p75 = np.percentile(values, [25, 75])
        inliers = values[
            (values >= p25 - 1.5 * (p75 - p25)) & (values <= p75 + 1.5 * (p75 - p25))
        ]
        if len(inliers) == len(values):
            return values, n_passes
        values, n_passes = inliers, n_passes + 1


def _split_records(text):
    """Parse CSV text into records character by character. Return ``None`` on an unterminated quote."""
    records = []
    fields = []
    value = ""
    field_started = False
    in_quotes = False
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        pair = text[pos : pos + 2]
        if in_quotes and not char:
            return None
        if in_quotes and pair == '""':
            value += '"'
            pos += 1
        elif in_quotes:
            in_quotes = char != '"'
            value += char if in_quotes else ""
        elif char == '"' and not field_started:
            field_started = in_quotes = True
        elif char == ",":
            fields = [*fields, value]
            value = ""
            field_started = False
        elif char in ("", "\n") or pair == "\r\n":
            if fields or field_started:
                records.append([*fields, value])
            fields, value, field_started = [], "", False
        else:
            value, field_started = value + char, True
        pos += 1
    return records
