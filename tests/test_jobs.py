"""Tests for batch job outputs, reported metrics and rerun behaviour."""

import csv
import logging
import shutil
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.made_up import (
    START_TIME,
    card,
    csv_text,
    make_element,
    posting,
    make_revision,
    write_table,
)
from tests.support import (
    FAILURE_MESSAGE,
    assert_same_rows,
    configured,
    with_injected_failure,
    create_input_df,
    physical_plan,
    shuffled_scans,
    collect_tuples,
)
from wagelens.errors import MissingColumnsError, MissingInputError, UnsafeLocationError
from wagelens.jobs import capture, cleaning, export, modelling, reports, stages
from wagelens.model.forest import ForestSettings, SalaryModel
from wagelens.operators import revisions
from wagelens.operators.capture import deduplicate_postings
from wagelens.operators.cleaning import get_cleaning_rules
from wagelens.operators.export import export_rows
from wagelens.plans.files.queries import (
    load_and_clean_files,
    read_posting_files,
    run_all_stages,
)
from wagelens.sources import versions
from wagelens.sources.csv_files import read_csv
from wagelens.stores.archive import PostingArchive
from wagelens.stores.cleaned import CleanedTable, RevisionCounts
from wagelens.stores.table import StoredTable
from wagelens.vocabulary import CleaningRules

SMALL_FOREST = ForestSettings(trees=3, max_depth=2)


def file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def store(spark, tmp_path):
    def create_cleaned_table(rows):
        table = CleanedTable(spark, str(tmp_path / "cleaned"))
        cleaning.clean_table(
            spark,
            write_table(tmp_path / "raw.parquet", "raw_postings", rows),
            table.path,
        )
        return table

    return create_cleaned_table


def test_capture_keeps_first_valid_record_per_card(spark, tmp_path):
    rows = [
        make_element(1, card(), "双休"),
        make_element(2, card(), "812K"),
        make_element(3, card(), "9-12K"),
    ]
    postings_df = capture.save_postings(
        spark,
        write_table(tmp_path / "e.parquet", "captured_elements", rows),
        f"{tmp_path}/out",
    )
    assert collect_tuples(postings_df) == [(2, "分析师", "8-12K", "南京·甲区", card())]
    assert collect_tuples(read_csv(spark, f"{tmp_path}/out")) == [
        ("分析师", "8-12K", "南京·甲区", card())
    ]


def test_capture_writes_nothing_without_valid_cards(spark, tmp_path):
    elements_path = write_table(
        tmp_path / "e.parquet", "captured_elements", [make_element(1, card(), "双休")]
    )
    capture.save_postings(spark, elements_path, f"{tmp_path}/out")
    capture.save_run_files(spark, elements_path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_run_files_are_partitioned_by_run_and_limited_to_target_count(spark, tmp_path):
    rows = [make_element(i, card(title=f"岗位{i // 2}")) for i in range(8)]
    rows += [
        make_element(20, card(title="岗位0"), run=2),
        make_element(21, card(), "双休", run=3),
    ]
    capture.save_run_files(
        spark,
        write_table(tmp_path / "e.parquet", "captured_elements", rows),
        f"{tmp_path}/runs",
        3,
    )
    titles_by_run = {
        run_dir.name: [row[0] for row in collect_tuples(read_csv(spark, str(run_dir)))]
        for run_dir in (tmp_path / "runs").glob("run_id=*")
    }
    assert titles_by_run == {
        "run_id=1": ["岗位0", "岗位1", "岗位2"],
        "run_id=2": ["岗位0"],
    }


def test_archive_merge_is_idempotent(spark, tmp_path):
    raw_path = write_table(
        tmp_path / "raw.parquet", "raw_postings", [posting(1), posting(2)]
    )
    rows = [make_element(1, card(), "5-6K"), make_element(2, card("北京"))]
    elements_path = write_table(tmp_path / "e.parquet", "captured_elements", rows)
    archive_path = tmp_path / "archive"
    assert (
        capture.merge_postings(spark, elements_path, str(archive_path), raw_path) == 1
    )
    before = file_mtimes(archive_path)
    assert (
        capture.merge_postings(spark, elements_path, str(archive_path), raw_path) == 0
    )
    assert file_mtimes(archive_path) == before
    merged_df = (
        PostingArchive(spark, str(archive_path))
        .read()
        .select("origin", "source_id", "salary")
    )
    assert_same_rows(
        merged_df,
        [("stored", 1, "10-20K"), ("stored", 2, "10-20K"), ("captured", 2, "10-20K")],
    )
    assert (
        cleaning.clean_table(spark, str(archive_path), f"{tmp_path}/cleaned").stored
        == 3
    )


def test_retrying_interrupted_merge_does_not_duplicate_uncommitted_rows(
    spark, tmp_path
):
    elements_path = write_table(
        tmp_path / "e.parquet", "captured_elements", [make_element(1, card())]
    )
    capture.merge_postings(spark, elements_path, f"{tmp_path}/finished")
    shutil.copytree(
        tmp_path / "finished",
        tmp_path / "killed",
        ignore=shutil.ignore_patterns("_versions"),
    )
    assert capture.merge_postings(spark, elements_path, f"{tmp_path}/killed") == 1
    assert PostingArchive(spark, f"{tmp_path}/killed").read().count() == 1


def test_cleaning_reports_dropped_rows_and_overwrites_table(spark, tmp_path, store):
    table = store([posting(9)])
    rows = [
        posting(1),
        posting(2),
        posting(3, "面议"),
        posting(4, "1-2K"),
        posting(5, "60-80K"),
    ]
    counts = cleaning.clean_table(
        spark, write_table(tmp_path / "new.parquet", "raw_postings", rows), table.path
    )
    assert counts == cleaning.CleaningCounts(
        loaded=5, without_pay=1, outside_band=2, stored=2
    )
    assert_same_rows(table.read().select("posting_id"), [(1,), (2,)])


def test_cleaning_validates_input_before_writing(spark, tmp_path, store):
    table = store([posting(1)])
    with pytest.raises(MissingColumnsError):
        cleaning.clean_table(
            spark, write_table(tmp_path / "other.parquet", "city_names", []), table.path
        )
    for job in (cleaning.clean_table, cleaning.clean_files):
        with pytest.raises(MissingInputError):
            job(spark, f"{tmp_path}/absent", table.path)
    assert table.read().count() == 1


def test_cleaning_reports_unreadable_files_and_loads_valid_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_bytes(
        csv_text([posting(1), posting(2, "面议")]).encode("gbk", "replace")
    )
    (tmp_path / "in/wide.csv").write_bytes(csv_text([posting(1)]).encode("utf-16"))
    table = CleanedTable(spark, f"{tmp_path}/cleaned")
    assert cleaning.clean_files(
        spark, f"{tmp_path}/in", table.path
    ) == cleaning.CleaningCounts(2, 1, 0, 1, 1)
    assert collect_tuples(table.unreadable_files().select("file_name", "status")) == [
        ("wide.csv", "undecodable")
    ]


def test_revisions_are_idempotent_and_visible_downstream(spark, tmp_path, store):
    table = store([posting(1), posting(2), posting(3), posting(4)])
    rows = [
        make_revision(1, 1, 5, "20-30K"),
        make_revision(2, 1, 1),
        make_revision(3, 2, 0, withdrawn=True),
        make_revision(4, 3, 0, "面议"),
    ]
    revisions_path = write_table(
        tmp_path / "revisions.parquet",
        "posting_revisions",
        [*rows, make_revision(5, 7, 0, "4-6K")],
    )
    assert cleaning.revise_table(spark, revisions_path, table.path) == RevisionCounts(
        written=2, removed=2
    )
    before = file_mtimes(tmp_path / "cleaned")
    assert cleaning.revise_table(spark, revisions_path, table.path) == RevisionCounts(
        written=0, removed=0
    )
    assert file_mtimes(tmp_path / "cleaned") == before
    assert_same_rows(
        table.read().select("posting_id", "avg_salary"),
        [(1, 25000.0), (4, 15000.0), (7, 5000.0)],
    )
    assert export.export_table(spark, table.path, f"{tmp_path}/export").written == 3
    assert collect_tuples(store([posting(2)]).read().select("posting_id")) == [(2,)]


def test_compacted_table_preserves_rows_and_ignores_stale_revisions(
    spark, store, monkeypatch
):
    table = store([posting(1), posting(2), posting(3)])
    table.revise(
        create_input_df(
            spark,
            "posting_revisions",
            [make_revision(1, 1, 5, "20-30K"), make_revision(2, 2, 5, withdrawn=True)],
        )
    )
    before = collect_tuples(table.records())
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patched.setattr(
            revisions, "apply_changes", lambda base, _: with_injected_failure(base)
        )
        table.compact()
    assert_same_rows(table.records(), before)
    assert [table.compact(), table.compact()] == [True, False]
    assert_same_rows(table.records(), before)
    assert "Join" not in physical_plan(table.read())
    table.revise(
        create_input_df(
            spark, "posting_revisions", [make_revision(i + 2, i, 4) for i in (1, 2, 3)]
        )
    )
    assert_same_rows(
        table.read_with_revision_ids().select("posting_id", "revision_id"),
        [(1, 1), (3, 5)],
    )


def test_reading_revised_table_shuffles_only_changes(spark, store):
    table = store([posting(i) for i in range(50)])
    for batch in range(5):
        table.revise(
            create_input_df(
                spark,
                "posting_revisions",
                [make_revision(batch, batch % 2, batch, f"{10 + batch}K")],
            )
        )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        },
    ):
        df = table.read()
        assert sorted(row.avg_salary for row in df.collect()) == [
            13_000,
            14_000,
            *[15_000] * 48,
        ]
    assert "Bucketed: true" in physical_plan(df) and not any(
        "Bucketed" in scan for scan in shuffled_scans(df)
    )


def test_archive_compacts_appends_and_is_not_shuffled_in_join(spark, tmp_path):
    def make_captured_df(*element_ids):
        elements = [
            make_element(element_id, card(title=f"岗位{element_id}"))
            for element_id in element_ids
        ]
        return deduplicate_postings(
            create_input_df(spark, "captured_elements", elements)
        )

    archive = PostingArchive(spark, str(tmp_path))
    archive.start_from(
        create_input_df(spark, "raw_postings", [posting(0, title="岗位0")])
    )
    assert [
        archive.add_unseen(make_captured_df(batch, batch + 1)) for batch in range(5)
    ] == [1] * 5
    assert archive.read().count() == 6 and len(list(tmp_path.glob("run-*"))) == 3
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        },
    ):
        new_postings_df = archive.unseen(make_captured_df(*range(7)))
        assert [row.source_id for row in new_postings_df.collect()] == [6]
    assert physical_plan(new_postings_df).count("Bucketed: true") == 3
    assert not any("text_digest" in scan for scan in shuffled_scans(new_postings_df))


def numbered_postings(spark, start, end):
    fields = [
        "'岗位' AS title",
        "'10K' AS salary",
        "'南京' AS city",
        "concat('岗位', id) AS raw_text",
    ]
    return spark.range(start, end).selectExpr("id AS element_id", *fields)


def test_archive_append_adds_no_shuffle_or_sort_after_join(
    spark, tmp_path, monkeypatch
):
    archive = PostingArchive(spark, str(tmp_path))
    plans = []
    original_save = DataFrameWriter.saveAsTable
    archive.add_unseen(numbered_postings(spark, 0, 100))

    def save_as_table_spy(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_as_table_spy)
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *_: pytest.fail("the postings were copied to scratch"),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "sortBy",
        lambda *_: pytest.fail("the writer sorts the postings again"),
    )
    assert archive.add_unseen(numbered_postings(spark, 50, 300)) == 200
    (plan,) = plans
    assert [
        plan.count(node) for node in ("Exchange", "Sort [", "SortMergeJoin", "FileScan")
    ] == [1, 1, 1, 1]


def test_each_archived_bucket_is_one_sorted_file(spark, tmp_path):
    archive = PostingArchive(spark, str(tmp_path))
    assert [
        archive.add_unseen(numbered_postings(spark, 0, end)) for end in (200, 400, 600)
    ] == [200] * 3
    digests = [
        pq.read_table(file)["text_digest"].to_pylist()
        for file in tmp_path.glob("run-*/part-*")
    ]
    assert len(digests) == 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(bucket == sorted(bucket) for bucket in digests)


def test_archive_append_without_new_postings_is_noop(spark, tmp_path):
    archive = PostingArchive(spark, f"{tmp_path}/archive")
    invalid_capture_df = deduplicate_postings(
        create_input_df(
            spark,
            "captured_elements",
            [make_element(1, None), make_element(2, card(), None)],
        )
    )
    assert archive.add_unseen(invalid_capture_df) == 0 and not any(tmp_path.iterdir())
    archive.add_unseen(numbered_postings(spark, 0, 3))
    before = set(tmp_path.rglob("*")), file_mtimes(tmp_path)
    for captured_df in (
        invalid_capture_df,
        invalid_capture_df.limit(0),
        numbered_postings(spark, 1, 3),
    ):
        assert archive.add_unseen(captured_df) == 0
    assert (set(tmp_path.rglob("*")), file_mtimes(tmp_path)) == before


def test_failed_append_preserves_archive_and_session_config(spark, tmp_path):
    archive = PostingArchive(spark, str(tmp_path))
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with configured(spark, {conf_key: "1"}):
        archive.add_unseen(numbered_postings(spark, 0, 3))
        with pytest.raises(Exception, match=FAILURE_MESSAGE):
            archive.add_unseen(with_injected_failure(numbered_postings(spark, 0, 5)))
        assert spark.conf.get(conf_key) == "1"
    assert (
        archive.read().count() == 3
        and archive.add_unseen(numbered_postings(spark, 0, 5)) == 2
    )


def test_failed_write_keeps_previous_table_and_totals_readable(spark, tmp_path, store):
    cleaned_table = store([posting(1)])
    totals_table = StoredTable(spark, f"{tmp_path}/totals", "totals")
    totals_table.replace(spark.range(1))
    for table in (cleaned_table, totals_table):
        before = collect_tuples(table.read())
        with pytest.raises(Exception, match=FAILURE_MESSAGE):
            table.replace(with_injected_failure(table.read()))
        assert collect_tuples(table.read()) == before
    with pytest.raises(UnsafeLocationError, match="cleaned table"):
        StoredTable(spark, cleaned_table.path, "totals").replace(spark.range(1))


def test_run_deletes_own_superseded_versions_and_only_lists_external_versions(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "copy"), "totals")
    StoredTable(spark, str(tmp_path / "earlier"), "totals").replace(spark.range(1))
    shutil.copytree(tmp_path / "earlier", table.path)
    (external_version,) = Path(table.path).glob("rows-*")
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert table.read().count() == 5 and len(list(Path(table.path).glob("rows-*"))) == 3
    assert [
        path
        for path in versions.Versions.at(spark, table.path).unused()
        if "rows-" in path
    ] == [str(external_version)]


def test_point_in_time_reports_reflect_revision_history(spark, tmp_path):
    raw_path = write_table(
        tmp_path / "raw.parquet",
        "raw_postings",
        [posting(1), posting(2, "面议"), posting(3, "6K")],
    )
    rows = [
        make_revision(1, 1, 2, "7K"),
        make_revision(2, 1, 2, "8K"),
        make_revision(3, 1, 4, withdrawn=True),
    ]
    rows += [make_revision(4, 2, 4, "9K")]
    revisions_path = write_table(
        tmp_path / "revisions.parquet",
        "posting_revisions",
        [*rows, *rows, make_revision(0, 1, 6, "5K")],
    )
    history_df = cleaning.store_history(
        spark, raw_path, revisions_path, f"{tmp_path}/history"
    )
    expected_versions = [(1, 1, None), (1, 2, 2), (1, 3, 0), (2, 1, 4), (3, 1, None)]
    assert_same_rows(
        history_df.select("posting_id", "version_no", "revision_id"), expected_versions
    )
    for hours, expected_kpis in {
        1.9: (2, 10_500),
        2: (2, 7000),
        4: (2, 7500),
        6: (3, 6666),
    }.items():
        as_of = (START_TIME + timedelta(hours=hours)).replace(tzinfo=timezone.utc)
        assert (
            reports.table_report(spark, f"{tmp_path}/history", "kpis", as_of).first()[
                :2
            ]
            == expected_kpis
        )


def test_cleaning_logs_spot_checks_and_export_logs_mean_salary(
    spark, tmp_path, store, caplog
):
    with caplog.at_level(logging.INFO, "wagelens"):
        table = store(
            [
                *(posting(i) for i in range(6)),
                posting(9, "8K", place="苏州", degree="大专"),
            ]
        )
        export.export_table(spark, table.path, f"{tmp_path}/export")
    assert (
        caplog.text.count("spot check") == 5
        and "spot check, 苏州 was read from" in caplog.text
    )
    assert (
        "mean pay is 14000 yuan a month; by degree: 大专 8000, 本科 15000"
        in caplog.text
    )


def test_downstream_jobs_use_stored_cleaning_rules(spark, tmp_path):
    rules = CleaningRules(cities=["甲区"], skills=["分析"], pay_ceiling=90000)
    table = CleanedTable(spark, f"{tmp_path}/cleaned")
    raw_path = write_table(
        tmp_path / "raw.parquet", "raw_postings", [posting(1, "60-80K")]
    )
    cleaning.clean_table(spark, raw_path, table.path, rules)
    table.revise(
        create_input_df(spark, "posting_revisions", [make_revision(1, 2, 0, "70-90K")])
    )
    assert get_cleaning_rules(table.read()) == rules
    table.compact()
    assert get_cleaning_rules(table.read()) == rules
    exported_df = export_rows(table.read()).select(
        "city_clean", "avg_salary", "skill_tags"
    )
    assert_same_rows(
        exported_df, [("甲区", 70000.0, "分析"), ("甲区", 80000.0, "分析")]
    )


def test_no_job_overwrites_its_own_input(spark, tmp_path):
    table = CleanedTable(spark, f"{tmp_path}/岗位 100%")
    cleaning.clean_table(
        spark,
        write_table(tmp_path / "raw.parquet", "raw_postings", [posting(1)]),
        table.path,
    )
    for job in (cleaning.clean_table, cleaning.clean_files, export.export_table):
        with pytest.raises(UnsafeLocationError, match="own input"):
            job(spark, table.path, table.path + "/")
    assert table.read().count() == 1


def test_export_writes_chinese_headers_and_reapplies_salary_range_filter(
    spark, tmp_path, store
):
    table = store([posting(1, title=" SQL,Python "), posting(2, "30-40K")])
    counts = export.export_table(
        spark, table.path, f"{tmp_path}/export", band=(2000, 30000)
    )
    assert counts == export.ExportCounts(stored=2, written=1)
    (part,) = (tmp_path / "export").glob("*.csv")
    text = card(title=" SQL,Python ")
    with part.open(encoding="utf-8-sig", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            [
                "职位名称",
                "城市",
                "学历标签",
                "经验要求(年)",
                "薪资下限",
                "薪资上限",
                "平均月薪",
                "技能标签",
                "原始描述",
            ],
            [
                " SQL,Python ",
                "南京",
                "本科",
                "4.0",
                "10000.0",
                "20000.0",
                "15000.0",
                "Python,SQL",
                text,
            ],
        ]


def test_failed_order_check_only_logs_warning(spark, store, caplog):
    table = store(
        [
            posting(1, degree="大专"),
            posting(2, degree="本科"),
            posting(3, degree="博士"),
        ]
    )
    with caplog.at_level(logging.WARNING):
        metrics_df = reports.audit_table(spark, table.path)
    assert collect_tuples(metrics_df.filter("measure = 'order_ok'")) == [
        ("order_ok", "2>1", 0.0)
    ]
    assert "2>1 failed" in caplog.text


def test_empty_table_logs_warning(spark, store, caplog):
    with caplog.at_level(logging.WARNING):
        assert (
            reports.market_overview(spark, store([posting(1, "面议")]).path).count()
            == 5
        )
    assert "is empty" in caplog.text


def test_jobs_reject_missing_or_partially_written_table(spark, tmp_path):
    (tmp_path / "half/_temporary").mkdir(parents=True)
    jobs = [
        (reports.market_overview,),
        (reports.audit_table,),
        (export.export_table, "out"),
        (modelling.train_model, "out"),
    ]
    for table in ("absent", "half"):
        for job, *outputs in jobs:
            with pytest.raises(MissingInputError):
                job(
                    spark,
                    f"{tmp_path}/{table}",
                    *(f"{tmp_path}/{output}" for output in outputs),
                )


def test_stage_row_counts_match_individual_jobs(spark, odd_tables):
    cleaned_df = load_and_clean_files(spark, odd_tables)
    n_read, n_stored, n_eligible = (
        df.count()
        for df in (
            read_posting_files(spark, odd_tables),
            cleaned_df,
            cleaned_df.filter("degree_value > 0"),
        )
    )
    expected = [
        (1, "clean", "done", n_read, n_stored),
        (2, "train", "done", n_stored, n_eligible),
        (3, "export", "done", n_stored, n_stored),
    ]
    assert_same_rows(run_all_stages(spark, odd_tables), expected)


def test_stages_handle_empty_input_without_raising(spark, empty_tables):
    expected = [
        (1, "clean", "done", 0, 0),
        (2, "train", "refused", 0, 0),
        (3, "export", "empty", 0, 0),
    ]
    assert_same_rows(run_all_stages(spark, empty_tables), expected)


def stage_statuses(results_df):
    return [status for _, _, status, _, _ in sorted(collect_tuples(results_df))]


def write_posting_files(tmp_path, n_eligible):
    content = csv_text(
        [posting(i) for i in range(n_eligible)] + [posting(0, degree="学历不限")]
    ).encode()
    return write_table(
        tmp_path / "files.parquet", "posting_files", [(1, "cards.csv", content)]
    )


def test_downstream_stages_run_separately_using_stored_table(spark, tmp_path):
    output = f"{tmp_path}/new/folder"
    first_run_df = stages.run_stages(
        spark, output, write_posting_files(tmp_path, 10), train=False, export=False
    )
    assert stage_statuses(first_run_df) == ["done", "skipped", "skipped"]
    assert stage_statuses(
        stages.run_stages(spark, output, clean=False, settings=SMALL_FOREST)
    ) == ["skipped", "done", "done"]
    assert SalaryModel.load(spark, f"{output}/model").catalog.n_features == 12


def test_export_runs_when_training_is_refused_or_fails(spark, tmp_path):
    assert stage_statuses(
        stages.run_stages(spark, str(tmp_path), write_posting_files(tmp_path, 9))
    ) == ["done", "refused", "done"]
    (tmp_path / "model").mkdir()
    (tmp_path / "model/features").write_text("in the way")
    results_df = stages.run_stages(
        spark, str(tmp_path), write_posting_files(tmp_path, 10), settings=SMALL_FOREST
    )
    assert stage_statuses(results_df) == ["done", "failed", "done"]
