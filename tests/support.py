"""Test helpers for building small DataFrames and comparing results."""

import math
from configparser import ConfigParser
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np

from tests import made_up
from wagelens.plans import statements
from wagelens.sources.tables import INPUT_SCHEMAS, table_path

FAILURE_MESSAGE = "made to fail"


def with_injected_failure(df):
    """Return a DataFrame with the same schema that fails with ``FAILURE_MESSAGE`` when evaluated."""
    return df.filter(f"assert_true(rand() > 1, '{FAILURE_MESSAGE}') IS NULL")


def create_input_df(spark, name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(made_up.arrow_table(name, rows))


def collect_tuples(df):
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def stated(tables_dir, name):
    """Run the named reference SQL statement in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(tables_dir, table)}'"
            )
        result = conn.sql(statements.build_statement(name))
        return list(result.columns), result.fetchall()


def expected_columns(name):
    """Return the expected column names and types for the named query."""
    schema_config = ConfigParser()
    schema_config.read(Path(__file__).with_name("result_columns.ini"))
    return [
        tuple(column.split()) for column in schema_config["columns"][name].split(",")
    ]


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or row lists are equal, ignoring row order and float rounding."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


def physical_plan(df):
    """Return the physical plan as text. This is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_scans(df):
    """Yield the file scans in the physical plan that have an Exchange ancestor."""
    ancestors = []
    for line in physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [node for node in ancestors if node[0] < depth]
        if "FileScan" in line and any("Exchange" in node for _, node in ancestors):
            yield line
        ancestors.append((depth, line))


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _to_naive_utc(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row):
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, bool | np.bool_) != isinstance(wanted, bool | np.bool_):
        return False
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted
