"""Line-level deduplication: remove boilerplate shared by many documents, such as footers and notices.

Lines are compared by a normalized key: the line with whitespace trimmed and A-Z lowercased. Lines with an empty key
are always kept. Keys are shuffled as SHA-256 hashes truncated to 128 bits and are counted in ``LineRuns``.

Both operators return every row, with the remaining lines as ``text``, the original line count as ``n_lines``, and
``n_dropped``. Null texts stay null and, like empty texts, count as one empty line. Texts are never truncated.
Rows with the same id and text count as one document and get the same result; all other rows are separate
documents, even with a null or duplicate id. Empty input produces empty output. Other columns pass through unless
a result column has the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import documents
from wagelens.llm.documents import KEY_COLUMNS
from wagelens.llm.line_runs import LineRuns
from wagelens.operators.lookup import LookupTable
from wagelens.sources.scratch import materialize, new_scratch_path


def dedup_lines(docs: DataFrame, min_docs: int = 10, n_batches: int = 3) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    The corpus is added to a new ``LineRuns`` in ``n_batches`` batches to reduce the size of each shuffle. Lines are
    removed after the last batch, so the result does not depend on the batching.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, new_scratch_path(spark, "line-runs"), min_docs)
    batched_df = _hash_lines(docs).withColumn(
        "batch_no", F.pmod("key_hash", F.lit(n_batches))
    )
    path = new_scratch_path(spark, "lines")
    batched_df.write.partitionBy("batch_no").parquet(path)
    lines = spark.read.schema(batched_df.schema).parquet(path)
    for batch_no in range(n_batches):
        runs.add(
            _document_frequencies(lines.filter(F.col("batch_no") == batch_no)), batch_no
        )
    return _remove_frequent_lines(docs, lines, runs)


def dedup_batch(docs: DataFrame, runs: LineRuns, batch_no: int) -> DataFrame:
    """Add a batch of new documents to persistent ``runs``, then remove its lines that are frequent so far.

    Replaying the latest batch is idempotent, so this is safe to use with ``foreachBatch``.
    """
    lines = materialize(_hash_lines(docs))
    runs.add(_document_frequencies(lines), batch_no)
    return _remove_frequent_lines(docs, lines, runs)


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = documents.select_texts(docs, *KEY_COLUMNS).select(
        *KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    stripped = F.btrim("line", F.lit(documents.WHITESPACE_CHARS))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = F.unhex(F.substring(F.sha2(key, 256), 1, 32))
    return lines.filter(F.col("line").rlike(documents.WORD_PATTERN)).select(
        *KEY_COLUMNS, "line_no", line_hash.alias("line_hash")
    )


def _document_frequencies(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash").agg(
        F.count_distinct(*KEY_COLUMNS).alias("n_docs")
    )


def _remove_frequent_lines(
    docs: DataFrame, lines: DataFrame, runs: LineRuns
) -> DataFrame:
    frequent_df = LookupTable.of(runs.frequent_among(lines), ["line_hash"]).join(
        lines, KEY_COLUMNS, "left_semi"
    )
    dropped_df = frequent_df.groupBy(*KEY_COLUMNS).agg(
        F.collect_set("line_no").alias("dropped")
    )

    def rebuild_text(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: all_lines[index]), "\n"
        )

    is_unchanged = F.col("dropped").isNull()
    text_lines = F.split(documents.text_or_empty(), "\n")
    result_cols = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            documents.let(text_lines, rebuild_text)
        ),
        "n_lines": F.size(text_lines).cast("long"),
        "n_dropped": F.when(is_unchanged, 0).otherwise(F.size("dropped")).cast("long"),
    }
    result_df = documents.join_findings(
        documents.standardize_columns(docs), dropped_df
    ).withColumns(result_cols)
    return documents.restore_columns(result_df, docs, ["n_lines", "n_dropped"])
