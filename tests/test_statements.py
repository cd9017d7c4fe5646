"""Tests that each Spark query with a SQL equivalent returns the same rows as its reference SQL in DuckDB.

All queries are also checked against their expected column names and types.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up import posting, write_tables
from tests.support import assert_same_rows, expected_columns, stated
from wagelens.plans import statements
from wagelens.plans.catalog import named_queries

QUERIES = named_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in statements.names()]
)
def test_query_matches_reference_sql(
    spark, sample_tables, odd_tables, empty_tables, name
):
    def assert_matches_reference(tables):
        columns, expected = stated(tables, name)
        result_df = QUERIES[name](spark, tables)
        assert result_df.columns == columns and result_df.dtypes == expected_columns(
            name
        )
        assert_same_rows(result_df, expected)
        assert expected or tables == empty_tables

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_matches_reference, [sample_tables, odd_tables, empty_tables]
            )
        )


def test_queries_without_reference_sql_match_expected_schema(spark, tmp_path):
    tables = write_tables(tmp_path, raw_postings=[posting(i) for i in range(30)])
    names = [name for name in QUERIES if name not in statements.names()]
    with ThreadPoolExecutor(4) as pool:
        actual_dtypes = dict(
            zip(
                names, pool.map(lambda name: QUERIES[name](spark, tables).dtypes, names)
            )
        )
    assert actual_dtypes == {name: expected_columns(name) for name in names}
