"""Tests that corpus queries with a DuckDB SQL equivalent return the same rows and schema as that SQL."""

import duckdb
import pytest

from tests.support import assert_same_rows
from wagelens.llm import queries
from wagelens.llm.statements import load_statement

SPECIFIED_QUERIES = [
    queries.quality_verdicts,
    queries.line_dedup_digests,
    queries.substring_dedup_digests,
]


@pytest.mark.parametrize("query", SPECIFIED_QUERIES)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{sample_tables}/documents.parquet'"
        )
        reference = conn.sql(load_statement(query.__name__))
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in reference.types
        ]
        columns = reference.columns
        expected = reference.fetchall()
    result_df = query(spark, sample_tables)
    assert result_df.dtypes == list(zip(columns, types))
    assert_same_rows(result_df, expected)
    assert any(row[2] for row in expected)
