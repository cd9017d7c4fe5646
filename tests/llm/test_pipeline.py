"""Tests for the corpus pipeline: stage chaining, resuming after failure and per-stage edge cases."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = random_text("item", 40)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    texts = {i: f"{random_text(i, 80)}\nA footer on every page." for i in range(12)}
    texts |= {20: "too short.", 21: "Home | Jobs | About\n" * 9}
    texts |= {
        22: random_text(3, 80).upper(),
        23: f"{random_text(23, 40)} {BENCHMARK_ITEM}",
    }
    texts[0] = f"Home | Jobs | About\n{texts[0]}"
    tables_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": i, "text": text, "lang": "en", "n_chars": len(text)}
        for i, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tables_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tables_dir / "benchmark.parquet",
    )
    return str(tables_dir)


def test_each_stage_consumes_previous_stage_output(spark, tables, monkeypatch):
    results, run_stage = [], corpus_pipeline.run_stage
    monkeypatch.setattr(
        corpus_pipeline,
        "run_stage",
        lambda *args: results.append(run_stage(*args)) or results[-1],
    )
    pieces = corpus_pipeline.run(spark, tables).collect()
    remaining_bad_ids = [
        {row.doc_id for row in result.collect()} - set(range(12)) for result in results
    ]
    assert remaining_bad_ids == [{22, 23}, {22, 23}, {23}, set(), set()]
    clean = results[3].orderBy("doc_id").collect()
    assert [tuple(row) for row in clean] == [
        (i, random_text(i, 80), "en", len(random_text(i, 80))) for i in range(12)
    ]
    assert sorted(piece.doc_id for piece in pieces) == list(range(12))


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, tables, tmp_path, monkeypatch, capsys
):
    calls, output = [], f"{tmp_path}/out"
    tables = shutil.copytree(tables, f"{tmp_path}/tables")

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id < 10")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 4"
            if len(calls) > 2
            else "assert_true(doc_id < 4, 'stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([tables, output])
    corpus_pipeline.main([tables, output])
    locations = corpus_pipeline.run_resumably(spark, tables, output)
    assert calls == ["first", "second", "second"]
    assert f"second: 4 rows in {locations['second']}" in capsys.readouterr().out

    pq.write_table(
        pa.table({"doc_id": [1], "text": ["New."]}), f"{tables}/documents.parquet"
    )
    assert (
        spark.read.parquet(
            corpus_pipeline.run_resumably(spark, tables, output)["second"]
        ).count()
        == 1
    )
    assert calls[3:] == ["first", "second"]


@pytest.mark.parametrize(
    "name, n_kept", list(zip(dict(corpus_pipeline.STAGES), [8, 16, 12, 16, 16]))
)
def test_stage_handles_edge_cases_and_empty_input(spark, tables, name, n_kept):
    docs = with_conflicting_columns(
        create_docs_df(spark, edge_case_rows(3000))
    ).withColumn("n_chars", F.lit(None).cast("long"))
    result = corpus_pipeline.run_stage(spark, name, docs, tables)
    assert result.filter("start = 0" if name == "packing" else "true").count() == n_kept
    assert name == "packing" or result.dtypes == docs.dtypes
    assert corpus_pipeline.run_stage(spark, name, docs.limit(0), tables).isEmpty()
