"""Tests that results are unchanged when each task's first attempt fails after producing its output."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark import TaskContext

from tests.llm.corpus import create_docs_df, random_text
from tests.support import assert_same_rows
from wagelens.llm import queries, tasks
from wagelens.session import get_spark_session

# Queries that run Python code on executors. The rest use only built-in Spark operators.
QUERIES = [
    queries.language_model_scores,
    queries.section_token_counts,
    queries.packed_pieces,
    queries.surrogate_texts,
    queries.simhash_groups,
    queries.benchmark_leaks,
    queries.substring_dedup_digests,
    queries.token_file_digests,
]


def fail_first_attempts(marker_path, original_map_batches=tasks.map_batches):
    def failing_map_batches(df, batch_fn, schema, **kwargs):
        def failing_batch_fn(batches, **batch_kwargs):
            yield from batch_fn(batches, **batch_kwargs)
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise RuntimeError("lost on purpose")

        return original_map_batches(df, failing_batch_fn, schema, **kwargs)

    return patch.object(tasks, "map_batches", failing_map_batches)


def results_with_and_without_losses(folder):
    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
    }
    with get_spark_session("local[2,2]", spark_conf) as spark:
        # The email addresses and benchmark item are synthetic.
        rows = [
            (i, f"{random_text(i % 20, 70)}\nuser{i % 4}@example.com")
            for i in range(30)
        ]
        create_docs_df(spark, rows, partitions=2).write.parquet(
            f"{folder}/documents.parquet"
        )
        create_docs_df(spark, [(1, random_text(3, 70))]).toDF(
            "item_id", "text"
        ).write.parquet(f"{folder}/benchmark.parquet")
        results = {}
        for query in QUERIES:
            baseline = query(spark, str(folder)).collect()
            with fail_first_attempts(folder / query.__name__):
                results[query.__name__] = baseline, query(spark, str(folder)).collect()
        return results


def test_results_are_unchanged_after_task_retries(tmp_path):
    # The shared test SparkSession does not allow task retries, so run in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        results = pool.submit(results_with_and_without_losses, tmp_path).result()
    for name, (baseline, retried) in results.items():
        assert baseline and (tmp_path / name).exists(), name
        assert_same_rows(list(map(tuple, retried)), list(map(tuple, baseline)))
