"""CLI tests for the corpus jobs, chaining each job's output into the next."""

import pytest

from tests.llm.corpus import create_docs_df, random_text
from wagelens.llm.cli import main
from wagelens.llm.token_files import read_token_files
from wagelens.llm.tokenizer import vocabulary_file


@pytest.fixture
def run(spark):
    def run_job(*args):
        assert main(list(map(str, args))) == 0

    return run_job


def test_cleaning_jobs_can_be_chained(spark, tmp_path, run):
    # The benchmark item, key and email address are synthetic.
    item = random_text("item", 40)
    email = "jo.doe@example.com"
    (tmp_path / "key").write_text("made up")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/items"
    )
    texts = [
        *(f"{random_text(i, 60)}\nA footer." for i in range(3)),
        "Too short.",
        random_text(0, 60).upper(),
        item,
    ]
    texts.append(f"{random_text(1, 60)} Write to {email} today.")
    create_docs_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/0")
    jobs = [
        ["clean"],
        ["dedup-lines", "--min-docs", 3],
        ["dedup-near"],
        ["dedup-substrings"],
        ["decontaminate", tmp_path / "items"],
        ["replace-personal-data", tmp_path / "key"],
    ]
    for step, (job, *extra_args) in enumerate(jobs):
        run(job, f"{tmp_path}/{step}", *extra_args, f"{tmp_path}/{step + 1}")
    texts_by_id = dict(
        spark.read.parquet(f"{tmp_path}/{len(jobs)}").select("doc_id", "text").collect()
    )
    pseudonymized = texts_by_id.pop(6)
    assert texts_by_id == {i: random_text(i, 60) for i in range(3)}
    assert (
        pseudonymized.startswith("Write to ")
        and "@" in pseudonymized
        and email not in pseudonymized
    )


def test_token_counts_are_consistent_across_jobs(spark, tmp_path, run):
    docs_path = f"{tmp_path}/docs"
    vocab_path = vocabulary_file("byte_bpe_50k.json")
    create_docs_df(spark, [(i, random_text(i, 30)) for i in range(5)]).write.parquet(
        docs_path
    )
    run("count-tokens", docs_path, vocab_path, tmp_path / "counts", "--fields", "text")
    run(
        "pack",
        docs_path,
        vocab_path,
        tmp_path / "sequences",
        "--end-id",
        50256,
        "--window",
        64,
    )
    run("write-tokens", docs_path, vocab_path, tmp_path / "files", "--end-id", 50256)
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("counts", "sequences")
    ]
    output_dfs.append(read_token_files(spark, f"{tmp_path}/files"))
    n_counted, n_packed, n_written = (
        df.groupBy().sum("n_tokens").first()[0] for df in output_dfs
    )
    assert n_counted + 5 == n_packed == n_written


def test_in_domain_text_has_lower_perplexity(spark, tmp_path, run):
    create_docs_df(
        spark, [(i, random_text(i, 60, vocabulary=30)) for i in range(9)]
    ).write.parquet(f"{tmp_path}/trusted")
    create_docs_df(
        spark, [(1, random_text("new", 60, vocabulary=30)), (2, random_text("new", 60))]
    ).write.parquet(f"{tmp_path}/docs")
    run(
        "train",
        tmp_path / "trusted",
        tmp_path / "model",
        "--states",
        2,
        "--iterations",
        1,
    )
    run("score", tmp_path / "docs", tmp_path / "model", tmp_path / "scores")
    in_domain, out_of_domain = (
        spark.read.parquet(f"{tmp_path}/scores").orderBy("doc_id").collect()
    )
    assert in_domain.perplexity < out_of_domain.perplexity / 2


def test_reports_missing_input_and_existing_output(spark, tmp_path, capsys):
    assert main(["clean", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert "no documents at" in capsys.readouterr().err
    assert main(["clean", f"{tmp_path}/absent", str(tmp_path)]) == 1
    assert "exists already" in capsys.readouterr().err
