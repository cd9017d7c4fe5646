"""Tests for streaming jobs with late, duplicate and out-of-order input, and for crash recovery."""

import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tests.made_up import (
    START_TIME,
    card,
    csv_text,
    make_element,
    posting,
    make_revision,
    write_table,
)
from tests.support import assert_same_rows, create_input_df, stated, collect_tuples
from wagelens.errors import MissingInputError, UnsafeLocationError
from wagelens.model import evaluation
from wagelens.model.examples import training_rows
from wagelens.model.forest import ForestSettings
from wagelens.operators.cleaning import clean
from wagelens.plans.files.queries import load_and_clean_files
from wagelens.plans.streams import queries
from wagelens.sources.tables import read_or_empty
from wagelens.stores.archive import PostingArchive
from wagelens.stores.cleaned import CleanedTable
from wagelens.streaming import capture, postings, predictions
from wagelens.streaming.runtime import Schedule, read_input_stream


class CrashingJob:
    """Runs a streaming job and replays every micro-batch to simulate a crash just before its commit."""

    def __init__(self, spark, folder, table, start, *extra_args):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start = start
        self.extras = extra_args
        self.output = str(folder / "output")
        self.batch_no = 0

    def deliver(self, *rows, age=timedelta()):
        input_file = write_table(
            self.folder / "inbox" / f"{self.batch_no}.parquet", self.table, rows
        )
        os.utime(input_file, (time.time() - age.total_seconds(),) * 2)
        checkpoint, replay_checkpoint = (
            self.folder / f"checkpoint-{self.batch_no + offset}" for offset in (0, 1)
        )
        self._run(checkpoint)
        commit_files = [str(self.batch_no), f".{self.batch_no}.crc"]
        assert (checkpoint / "commits" / commit_files[0]).exists()
        shutil.copytree(
            checkpoint,
            replay_checkpoint,
            ignore=lambda folder, _: commit_files if folder.endswith("commits") else [],
        )
        self._run(replay_checkpoint)
        self.batch_no += 1

    def _run(self, checkpoint):
        stream_df = read_input_stream(
            self.spark, str(self.folder / "inbox"), self.table
        )
        self.start(
            stream_df, Schedule(str(checkpoint)), self.output, *self.extras
        ).awaitTermination()


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


def test_ingest_keeps_one_valid_record_per_card(spark, tables):
    ingested_rows = collect_tuples(queries.stream_ingest(spark, tables))
    valid_rows = {
        (text, element_id, *fields)
        for element_id, _, _, *fields, text in stated(tables, "cards_to_postings")[1]
    }
    assert sorted(row[0] for row in ingested_rows) == sorted(
        {row[0] for row in valid_rows}
    )
    assert set(ingested_rows) <= valid_rows


def test_streaming_file_load_matches_batch_output(spark, tables):
    streamed_df = queries.stream_clean_files(spark, tables)
    batch_df = load_and_clean_files(spark, tables)
    assert streamed_df.dtypes == batch_df.dtypes
    assert_same_rows(streamed_df, batch_df)


def test_ingest_keeps_first_valid_record(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "captured_elements", capture.start_ingest)
    job.deliver(
        make_element(5, card("北京"), "双休"), make_element(6, card("上海"), "8-9K")
    )
    job.deliver(
        make_element(1, card("上海"), "1-2K", page=2),
        make_element(2, card("北京"), "6-7K", page=2),
    )
    assert_same_rows(
        PostingArchive(spark, job.output).read().select("source_id", "salary"),
        [(2, "6-7K"), (6, "8-9K")],
    )


def test_ingest_skips_nulls_duplicates_and_batches_without_cards(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "captured_elements", capture.start_ingest)
    job.deliver(make_element(1, None), make_element(2, card(), None))
    assert not Path(job.output).exists()
    job.deliver(
        *[
            make_element(3, card(), page=2),
            make_element(4, "", page=2),
            make_element(5, None, page=2),
        ]
        * 2
    )
    job.deliver(make_element(6, "菜单", page=3, css_class=None))
    assert_same_rows(
        PostingArchive(spark, job.output).read().select("source_id", "raw_text"),
        [(3, card()), (4, "")],
    )


def test_file_with_old_mtime_is_read_exactly_once(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "raw_postings", postings.start_totals)
    job.deliver(posting(1))
    job.deliver(posting(2, "20-30K"), age=timedelta(days=60))
    job.deliver(posting(3, "5K"))
    assert collect_tuples(postings.read_totals(spark, job.output)) == [
        ("南京", 2, 3, 15000, 25000)
    ]


def test_running_stream_cleans_up_temp_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (tmp_path / "inbox").mkdir()
    initial_files = set(checkpoint_dir.rglob("*.parquet"))
    archive = PostingArchive(spark, f"{tmp_path}/archive")
    stream_df = read_input_stream(spark, f"{tmp_path}/inbox", "captured_elements")
    query = capture.start_ingest(
        stream_df, Schedule(f"{tmp_path}/progress", "100 milliseconds"), archive.path
    )
    try:
        for batch_no, city in enumerate(["北京", "上海"], start=1):
            write_table(
                tmp_path / "next.parquet",
                "captured_elements",
                [make_element(batch_no, card(city), page=batch_no)],
            )
            (tmp_path / "next.parquet").rename(tmp_path / f"inbox/{batch_no}.parquet")
            query.processAllAvailable()
            assert archive.read().count() == batch_no
    finally:
        query.stop()
    assert set(checkpoint_dir.rglob("*.parquet")) == initial_files


def test_late_elements_update_their_hourly_window_and_duplicates_count_once(
    spark, tmp_path
):
    job = CrashingJob(spark, tmp_path, "captured_elements", capture.start_health)
    job.deliver(
        make_element(1, card(), hours=0.9),
        make_element(2, "菜单", css_class=None, hours=2000),
    )
    non_card_row = (hours_after_start(2000), 1, 0, 0, None)
    assert_same_rows(
        capture.read_health(spark, job.output),
        [(hours_after_start(0), 1, 1, 0, 0.0), non_card_row],
    )
    job.deliver(make_element(1, card(), hours=0.9), make_element(3, card(), "双休"))
    assert_same_rows(
        capture.read_health(spark, job.output),
        [(hours_after_start(0), 2, 2, 1, 0.5), non_card_row],
    )


def test_late_event_merges_two_listing_sessions(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "captured_elements", capture.start_spells)
    job.deliver(
        make_element(1, "甲"),
        make_element(2, "甲", hours=168),
        make_element(3, "甲", hours=336.001),
    )
    expected = [
        ("甲", hours_after_start(0), hours_after_start(168), 2),
        ("甲", hours_after_start(336.001), hours_after_start(336.001), 1),
    ]
    assert_same_rows(capture.read_listing_sessions(spark, job.output), expected)
    job.deliver(make_element(4, "甲", hours=200), make_element(1, "甲"))
    assert collect_tuples(capture.read_listing_sessions(spark, job.output)) == [
        ("甲", hours_after_start(0), hours_after_start(336.001), 4)
    ]


def test_totals_are_updated_after_every_batch(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "raw_postings", postings.start_totals)
    job.deliver(posting(1), posting(2, "面议"))
    assert collect_tuples(postings.read_totals(spark, job.output)) == [
        ("南京", 2, 1, 15000, 15000)
    ]
    job.deliver(posting(3, "20-30K"))
    assert collect_tuples(postings.read_totals(spark, job.output)) == [
        ("南京", 2, 2, 20000, 25000)
    ]


def test_loads_each_file_once_and_lists_unreadable_files(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "posting_files", postings.start_cleaning)
    content = csv_text([posting(1)]).encode()
    job.deliver((1, "cut.csv", content[:-2]))
    job.deliver((2, "cards.csv", content), (3, "cards.csv", content))
    table = CleanedTable(spark, job.output)
    assert_same_rows(table.read().select("file_id", "record_no"), [(2, 1), (3, 1)])
    assert collect_tuples(table.unreadable_files()) == [
        (1, "cut.csv", "utf-8", "malformed")
    ]


def test_stale_revisions_do_not_restore_deleted_postings(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "posting_revisions", postings.start_revising)
    with pytest.raises(MissingInputError):
        job.deliver()
    table = CleanedTable(spark, job.output)
    table.replace(
        clean(
            create_input_df(
                spark,
                "raw_postings",
                [posting(posting_id) for posting_id in (1, 2, 3, 4)],
            )
        )
    )

    def get_revision_ids():
        return dict(
            collect_tuples(
                table.read_with_revision_ids().select("posting_id", "revision_id")
            )
        )

    job.deliver(
        make_revision(10, 1, 5, withdrawn=True),
        make_revision(11, 2, 5, "面议"),
        make_revision(12, 3, 5),
        make_revision(13, 9, 5),
    )
    assert get_revision_ids() == {3: 12, 4: None, 9: 13}
    job.deliver(
        make_revision(20, 1, 4),
        make_revision(9, 2, 5),
        make_revision(22, 3, 5),
        make_revision(23, 9, 1, withdrawn=True),
    )
    assert get_revision_ids() == {3: 22, 4: None, 9: 13}
    job.deliver(make_revision(5, 1, 6))
    assert get_revision_ids() == {1: 5, 3: 22, 4: None, 9: 13}


def test_stream_does_not_append_to_batch_table(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "posting_files", postings.start_cleaning)
    CleanedTable(spark, job.output).replace(
        clean(create_input_df(spark, "raw_postings", [posting(1)]))
    )
    with pytest.raises(UnsafeLocationError):
        job.deliver()


def test_new_checkpoint_cannot_overwrite_earlier_batches(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, "captured_elements", capture.start_spells)
    job.deliver(make_element(1, "甲"))
    with pytest.raises(UnsafeLocationError):
        capture.start_spells(
            read_input_stream(spark, f"{tmp_path}/inbox", job.table),
            Schedule(f"{tmp_path}/new"),
            job.output,
        )


def test_each_profile_is_scored_exactly_once(spark, tmp_path):
    training_df = training_rows(
        clean(
            create_input_df(
                spark, "raw_postings", [posting(posting_id) for posting_id in range(10)]
            )
        )
    )
    model, _ = evaluation.train(training_df, ForestSettings(trees=2))
    job = CrashingJob(
        spark, tmp_path, "candidate_profiles", predictions.start_predicting, model
    )
    job.deliver((1, "南京", "本科", 3.0, ["SQL"]))
    job.deliver((2, None, None, None, None))
    predictions_df = read_or_empty(spark, job.output, predictions.PREDICTION_SCHEMA)
    assert_same_rows(
        predictions_df,
        [(1, False, False, 15000, 195000), (2, True, True, 15000, 195000)],
    )
