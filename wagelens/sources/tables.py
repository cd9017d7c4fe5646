"""Readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.sources import folders, schemas

INPUT_SCHEMAS = {
    "captured_elements": schemas.CAPTURED_ELEMENTS,
    "raw_postings": schemas.RAW_POSTINGS,
    "posting_files": schemas.POSTING_FILES,
    "posting_revisions": schemas.POSTING_REVISIONS,
    "candidate_profiles": schemas.CANDIDATE_PROFILES,
    "skill_terms": schemas.SKILL_TERMS,
    "city_names": schemas.CITY_NAMES,
}


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``tables_dir``."""
    return f"{str(tables_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``tables_dir``."""
    return read_input(spark, table_path(tables_dir, table_name), table_name)


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table's declared columns from Parquet. Missing columns raise instead of being null-filled."""
    df = read_parquet(spark, path, table_name)
    columns = StructType.fromDDL(INPUT_SCHEMAS[table_name]).names
    schemas.require_columns(df, columns, table_name)
    return df.select(*columns)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw postings with any supported key, such as the ``raw_postings`` table or a posting archive."""
    postings_df = read_parquet(spark, path, "raw postings")
    schemas.require_columns(postings_df, schemas.POSTING_FIELDS, "raw postings")
    return postings_df.select(
        *schemas.get_posting_key(postings_df), *schemas.POSTING_FIELDS
    )


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read Parquet, inferring the schema from the files."""
    folders.require(spark, path, description)
    return spark.read.parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an incrementally written table, or return an empty DataFrame if it does not exist yet."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).drop(folders.BATCH_COLUMN)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in fields
    )
    return spark.range(0).select(*null_cols).limit(0)
