"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, so extra columns pass through regardless of name or value. Every stage processes
texts of any length without truncation, accepts null ids, and returns an empty result for empty input.

``python corpus_pipeline.py TABLES OUTPUT`` persists each stage's output; a rerun resumes after the last completed one.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm import queries
from wagelens.llm.decontamination import drop_contaminated
from wagelens.llm.line_dedup import dedup_lines
from wagelens.llm.packing import pack_documents
from wagelens.llm.quality_rules import clean_lines
from wagelens.llm.simhash import drop_near_duplicates
from wagelens.llm.tokenizer import vocabulary_file
from wagelens.session import get_spark_session
from wagelens.sources import folders
from wagelens.sources.scratch import new_scratch_path, short_lived
from wagelens.sources.tables import table_path
from wagelens.sources.versions import Versions


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menus, boilerplate and junk lines, and drop rejected documents, including null and empty texts.

    Duplicate rows are all kept or all dropped. A document that loses exactly half of its text is kept.
    """
    return _apply_text_operator(docs, lambda df: clean_lines(df).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Rows are kept even if all their lines are removed.

    Null and empty texts are unchanged, and duplicate rows count as one document.
    """
    return _apply_text_operator(docs, dedup_lines)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash of 3-word shingles, Hamming distance <= 3), keeping each cluster's smallest id.

    Duplicate rows form one cluster, as do all null, empty and blank texts. Null ids sort last, and ties on id are
    broken by a hash of the text.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match.

    Duplicate rows are all kept or all dropped, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, queries.read_benchmark(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum.

    Null or empty text yields only the EOS token. Duplicate rows are each packed, and ties on length keep input order.
    """
    pieces = pack_documents(
        docs, vocabulary_file(queries.WORD_VOCABULARY), queries.WORD_END_ID
    )
    return queries.with_piece_checksums(pieces)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces."""
    docs = queries.read_documents(spark, sf_dir)
    for name, _ in STAGES:
        docs = run_stage(spark, name, docs, sf_dir)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Like ``run``, but checkpoint each stage as Parquet under ``output`` and return the locations by stage name.

    Stages already completed for the same input tables are skipped, so an application failure loses only the stage
    in progress. If a table's location, size or modification time has changed, all stages are rerun.
    """
    docs = queries.read_documents(spark, sf_dir)
    versions = Versions(spark, output, "corpus pipeline")
    fingerprints = _input_fingerprints(spark, sf_dir)
    manifest = versions.current()
    parts = manifest["parts"] if manifest and manifest["inputs"] == fingerprints else {}
    for name, _ in STAGES:
        if name in parts:
            docs = spark.read.parquet(versions.location(parts[name]))
        else:
            parts[name] = versions.new_part(name)
            docs = run_stage(spark, name, docs, sf_dir, versions.location(parts[name]))
            versions.commit({"inputs": fingerprints, "parts": parts}, parts.values())
    return {name: versions.location(part) for name, part in parts.items()}


def run_stage(
    spark: SparkSession,
    name: str,
    docs: DataFrame,
    sf_dir: str,
    path: str | None = None,
) -> DataFrame:
    """Run one stage, write its result as Parquet, clean up its intermediate data, and read the result back."""
    path = path or new_scratch_path(spark, name)
    with short_lived(spark):
        result = dict(STAGES)[name](spark, docs, sf_dir)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output location."""
    parser = ArgumentParser(
        description="Clean, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where the stages' results are kept")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session(args.master)
    for name, location in run_resumably(spark, args.tables, args.output).items():
        print(f"{name}: {spark.read.parquet(location).count()} rows in {location}")


def _input_fingerprints(spark: SparkSession, sf_dir: str) -> dict[str, list[int]]:
    fingerprints = {}
    for table in ("documents", "benchmark"):
        path = table_path(sf_dir, table)
        folders.require(spark, path, table)
        fingerprints[folders.qualify_path(spark, path)] = list(
            folders.fingerprint(spark, path)
        )
    return fingerprints


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transformation, keep exactly the columns of ``docs``, and recompute ``n_chars``."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    columns = (
        (
            F.length("text").cast(dtype)
            if name == "n_chars" and dtype in ("int", "bigint")
            else F.col(alias)
        )
        for alias, (name, dtype) in zip(aliases, docs.dtypes)
    )
    return operator(docs.toDF(*aliases)).select(*columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
