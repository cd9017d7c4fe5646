"""Queries that run each operator on a directory's ``documents`` table with production parameters.

Large outputs, such as texts and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm import documents
from wagelens.llm.decontamination import find_leaks
from wagelens.llm.line_dedup import dedup_lines
from wagelens.llm.lm_scoring import score_documents
from wagelens.llm.packing import pack_documents
from wagelens.llm.pii import replace_personal_data
from wagelens.llm.quality_rules import RESULT_COLUMNS as QUALITY_RESULTS
from wagelens.llm.quality_rules import clean_lines
from wagelens.llm.simhash import near_duplicate_groups
from wagelens.llm.substring_dedup import dedup_substrings
from wagelens.llm.token_counts import count_section_tokens
from wagelens.llm.token_files import read_token_files, write_token_files
from wagelens.llm.tokenizer import vocabulary_file
from wagelens.sources.scratch import new_scratch_path
from wagelens.sources.tables import read_parquet, table_path

# Tokenizer files and their end-of-document token ids.
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1

# Session config that holds the secret key for surrogates. Spark redacts configs with such names in its logs.
SURROGATE_KEY_SETTING = "spark.wagelens.surrogate.secret"
# For demos only: this key is public, so anyone can check guessed values against the surrogates.
_PUBLIC_DEMO_KEY = "trial"


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the document corpus."""
    return read_parquet(spark, table_path(tables, "documents"), "documents")


def read_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Read the benchmark items that training data must not contain."""
    return read_parquet(spark, table_path(tables, "benchmark"), "benchmark items")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that readers can verify their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's probability under a hidden Markov model trained on 90% of the documents."""
    return score_documents(read_documents(spark, tables))


def section_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens in each line of each document, encoding the whole document once."""
    return count_section_tokens(
        read_documents(spark, tables), vocabulary_file(BYTE_VOCABULARY)
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, the number of lines removed by each rule, and whether it is kept."""
    evaluated = clean_lines(read_documents(spark, tables))
    leading_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return evaluated.select(
        "doc_id",
        *leading_columns,
        *(name for name in QUALITY_RESULTS if name not in leading_columns),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    pieces = pack_documents(
        read_documents(spark, tables), vocabulary_file(WORD_VOCABULARY), WORD_END_ID
    )
    return with_piece_checksums(pieces).drop("ids")


def line_dedup_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's line counts and digest after removing lines shared by ten or more documents."""
    deduped = dedup_lines(read_documents(spark, tables))
    digest = F.sha2(documents.text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def surrogate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_DEMO_KEY).encode()
    pseudonymized = replace_personal_data(read_documents(spark, tables), key)
    return pseudonymized.select("doc_id", "text", "n_entities", "entity_kinds")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, tables))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    return find_leaks(read_documents(spark, tables), read_benchmark(spark, tables))


def substring_dedup_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word counts and digest after removing 50-word runs found in an earlier document."""
    deduped = dedup_substrings(read_documents(spark, tables))
    words = deduped.select(
        "doc_id", "n_removed", documents.words(documents.text_or_empty()).alias("words")
    )
    digest = F.sha2(F.array_join("words", " "), 256).alias("kept_sha256")
    return words.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        digest,
    )


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus to Simple-8b token files, read them back and return each document's checksum."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, tables),
        path,
        vocabulary_file(BYTE_VOCABULARY),
        BYTE_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
