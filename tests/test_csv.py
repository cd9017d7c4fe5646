"""Tests for CSV ingestion and writing. Malformed files and special characters are synthetic test data."""

import codecs
import csv
import random
from pathlib import Path

import pytest

from tests import brute_force
from tests.made_up import CSV_HEADER, csv_text, posting
from tests.support import (
    assert_same_rows,
    configured,
    create_input_df,
    physical_plan,
    collect_tuples,
)
from wagelens.errors import MissingInputError, UnsafeLocationError
from wagelens.operators import deliveries
from wagelens.operators.cleaning import clean
from wagelens.plans.files import queries
from wagelens.sources import csv_files, folders, schemas
from wagelens.sources.versions import Versions

SPECIAL_CHARS = ['"', '""', ",", "\n", "\r", "\r\n", "\\", '\\"', " ", "\t", "#", "\0"]
SPECIAL_CHARS += ["NA", "null", "南", "😀", csv_files.BYTE_ORDER_MARK]


def expected_report(files):
    results = [brute_force.parse_csv_file(content) for _, _, content in files]
    return [
        (*file[:2], encoding, status, len(records))
        for file, (encoding, status, records) in zip(files, results)
    ]


def expected_postings(files):
    return [
        (file_id, record_no, *record)
        for file_id, _, content in files
        for record_no, record in enumerate(
            brute_force.parse_csv_file(content)[2], start=1
        )
    ]


def read_csv_records(path):
    assert path.read_bytes().startswith(codecs.BOM_UTF8)
    with path.open(encoding="utf-8-sig", newline="") as csv_file:
        return list(csv.reader(csv_file))


@pytest.mark.parametrize("folder", ["sample_tables", "odd_tables", "empty_tables"])
def test_file_ingestion_matches_reference_parser(spark, request, folder):
    tables = request.getfixturevalue(folder)
    files = brute_force.input_rows(tables, "posting_files")
    postings = expected_postings(files)
    assert_same_rows(queries.posting_file_check(spark, tables), expected_report(files))
    assert_same_rows(queries.read_posting_files(spark, tables), postings)
    cleaned_df = clean(spark.createDataFrame(postings, schemas.FILE_POSTINGS))
    assert_same_rows(queries.load_and_clean_files(spark, tables), cleaned_df)


def test_parsing_fuzzed_input_matches_reference_parser(spark):
    rng = random.Random(1)
    prefixes = [CSV_HEADER + "\n"] * 6 + [
        "",
        "\r\n\n" + CSV_HEADER + "\r\n",
        CSV_HEADER,
        '"title",salary,city,"raw_text"\n',
        '"ti"tle' + CSV_HEADER[5:],
    ]
    fuzzed_texts = [
        rng.choice(prefixes)
        + "".join(rng.choices([*SPECIAL_CHARS, "a", ",", "\n"], k=rng.randint(0, 12)))
        for _ in range(4000)
    ]
    encodings = ["utf-8", "utf-8", "utf-8-sig", "gbk", "utf-16"]
    files = [
        (file_id, "f.csv", text.encode(rng.choice(encodings), "replace"))
        for file_id, text in enumerate(fuzzed_texts)
    ]
    files_df = create_input_df(spark, "posting_files", files)
    report = expected_report(files)
    assert {row[3] for row in report} == {
        "ok",
        "empty",
        "malformed",
        "bad_header",
        "undecodable",
    }
    assert_same_rows(deliveries.file_report(files_df), report)
    assert_same_rows(deliveries.parse_posting_files(files_df), expected_postings(files))


def test_parses_large_file_fully_and_reads_each_file_once(spark):
    rows = [posting(i, title=str(i)) for i in range(20_000)] + [
        (0, "t", "s", "c", '"引",\r\n' * 10**5)
    ]
    files = [
        (1, "large.csv", csv_text(rows).encode()),
        (2, "small.csv", csv_text(rows[:3]).encode()),
        (3, "x", b""),
    ]
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(batch.num_rows)
            yield batch

    files_df = create_input_df(spark, "posting_files", files).mapInArrow(
        count_reads, schemas.POSTING_FILES
    )
    assert_same_rows(deliveries.parse_posting_files(files_df), expected_postings(files))
    assert read_count.value == len(files)
    delivery = deliveries.Delivery.of(files_df)
    assert_same_rows(delivery.postings, expected_postings(files))
    assert collect_tuples(delivery.unreadable) == [(3, "x", "utf-8", "empty")]
    assert read_count.value == 2 * len(files) and "file_bytes" not in physical_plan(
        delivery.postings
    )


def test_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        tuple(
            "".join(rng.choices(SPECIAL_CHARS, k=rng.randint(0, 4))) for _ in range(4)
        )
        for _ in range(3000)
    ]
    rows += [
        (None,) * 4,
        (None,) * 4,
        tuple(CSV_HEADER.split(",")),
        ("t", "s", "c", "长" * 100_000),
    ]
    expected = [tuple(value or None for value in row) for row in rows]
    output = tmp_path / "csv"
    assert csv_files.write_csv(
        spark.createDataFrame(rows, schemas.POSTING_CSV).repartition(5), str(output)
    ) == len(rows)
    assert_same_rows(csv_files.read_csv(spark, str(output)), expected)
    parts = [part.read_bytes() for part in output.glob("*.csv")]
    assert len(parts) == 5 and all(
        part.startswith(codecs.BOM_UTF8 + CSV_HEADER.encode() + b"\n") for part in parts
    )
    assert_same_rows(
        [record for part in parts for record in brute_force.parse_csv_file(part)[2]],
        expected,
    )


def test_write_overwrites_output_unless_input_is_empty(spark, tmp_path):
    output = str(tmp_path / "csv")
    assert (
        csv_files.write_csv(spark.range(0), output) == 0
        and not (tmp_path / "csv").exists()
    )
    for df in (spark.range(5), spark.range(7, 9), spark.range(0)):
        csv_files.write_csv(df, output)
    assert_same_rows(csv_files.read_csv(spark, output, "id bigint"), [(7,), (8,)])


def test_write_preserves_output_on_failure_and_retains_previous_version_on_success(
    spark, tmp_path
):
    output = str(tmp_path)
    csv_files.write_csv(spark.range(2, numPartitions=1), output)
    (tmp_path / "notes.txt").write_text("keep me")
    before = set(tmp_path.iterdir())
    failing_df = spark.range(5, numPartitions=1).selectExpr(
        "if(id < 4, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        csv_files.write_csv(failing_df, output)
    assert (
        set(tmp_path.iterdir()) == before and Versions.at(spark, output).unused() == []
    )

    csv_files.write_csv(spark.range(7, 8, numPartitions=1), output)
    (previous_version,) = Versions.at(spark, output).unused()
    assert [
        read_csv_records(part) for part in Path(previous_version).glob("*.csv")
    ] == [[["id"], ["0"], ["1"]]]
    assert collect_tuples(csv_files.read_csv(spark, output, "id bigint")) == [(7,)]
    assert (
        csv_files.read_delivered_folder(spark, output).count() == 1
        and (tmp_path / "notes.txt").exists()
    )


def test_rejects_directory_with_write_in_progress(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(UnsafeLocationError):
        csv_files.write_csv(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnsafeLocationError):
        csv_files.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("records_per_task", [1000, 20])
def test_partitioned_write_sorts_rows_and_overwrites_matching_partitions(
    spark, tmp_path, monkeypatch, records_per_task
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_TASK", records_per_task)

    def write_partitions(groups, size):
        rows = [
            (group, row_no, f"{group}:{row_no}")
            for group in groups
            for row_no in range(1, size + 1)
        ]
        unsorted_df = spark.createDataFrame(
            random.Random(3).sample(rows, len(rows)), "run int, no int, text string"
        )
        csv_files.write_csv_per_group(unsorted_df, str(tmp_path), "run", "no")

    write_partitions([1, 2], 150)
    write_partitions([2, 3], 90)
    for group, size in {1: 150, 2: 90, 3: 90}.items():
        parts = [
            read_csv_records(part)
            for part in sorted((tmp_path / f"run={group}").glob("*.csv"))
        ]
        assert all(part[0] == ["text"] for part in parts)
        assert [record for part in parts for record in part[1:]] == [
            [f"{group}:{n}"] for n in range(1, size + 1)
        ]


def test_partitioned_output_is_identical_for_local_and_remote_storage(
    spark, tmp_path, monkeypatch
):
    values = [
        None,
        "",
        *SPECIAL_CHARS,
        *(first + second for first in SPECIAL_CHARS for second in SPECIAL_CHARS),
    ]
    groups = ["1", "a b", "../x=%:#", None]
    records = [
        (group, n, value, values[-n])
        for group in groups
        for n, value in enumerate(values, start=1)
    ]
    df = spark.createDataFrame(records, "run string, no int, title string, text string")

    def write_and_read_back(folder):
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
            csv_files.write_csv_per_group(df, str(folder), "run", "no")
        assert folders.has_success_marker(spark, str(folder))
        return sorted(
            (file.parent.name, file.read_bytes()) for file in folder.glob("*/*.csv")
        )

    local_output = write_and_read_back(tmp_path / "disk")
    monkeypatch.setattr(folders, "on_disk", lambda spark, path: None)
    assert local_output == write_and_read_back(tmp_path / "store") and len(
        local_output
    ) == len(groups)


def test_partition_overwrite_avoids_per_partition_jvm_calls(
    spark, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    def write_partitions(text):
        df = spark.range(2000).selectExpr("id AS run", "1 AS no", f"'{text}' AS text")
        csv_files.write_csv_per_group(df, str(tmp_path), "run", "no")

    write_partitions("old")
    monkeypatch.setattr(client, "send_command", send_command_spy)
    write_partitions("new")
    assert 0 < sum(calls) < 2000
    assert [read_csv_records(file) for file in tmp_path.glob("run=*/*")] == [
        [["text"], ["new"]]
    ] * 2000
    assert len(list(tmp_path.glob("_replaced-*/run=*/*.csv"))) == 2000


def test_files_with_different_encodings_parse_to_same_rows(spark, tmp_path):
    rows = [(0, '分析师,"甲"', "10-20K", None, "第一行\r\n南京·甲区")]
    encoding_by_file = {
        "a.csv": "utf-8",
        "b/岗位 副本.CSV": "utf-8-sig",
        "b/c=1/d.csv": "gbk",
    }
    for name, encoding in encoding_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / name).write_bytes(csv_text(rows).encode(encoding))
    (tmp_path / "notes.txt").write_text("not a delivery")
    files_df = csv_files.read_delivered_folder(spark, str(tmp_path))
    assert {name for _, name, _ in collect_tuples(files_df)} == set(encoding_by_file)
    assert [
        row[2:] for row in collect_tuples(deliveries.parse_posting_files(files_df))
    ] == [rows[0][1:]] * 3
    assert collect_tuples(
        csv_files.read_delivered_folder(spark, str(tmp_path / "a.csv")).select(
            "file_name"
        )
    ) == [("a.csv",)]


def test_reports_empty_and_oversized_files_without_failing_ingestion(spark, tmp_path):
    folder = tmp_path / "交付 100%"
    folder.mkdir()
    for name, content in {
        "good.csv": csv_text([posting(1)]),
        "空 %20.csv": "",
        "huge.csv": "x" * 5000,
    }.items():
        (folder / name).write_bytes(content.encode())
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        report_df = deliveries.file_report(
            csv_files.read_delivered_folder(spark, str(folder))
        )
        expected = [
            ("good.csv", "ok", 1),
            ("空 %20.csv", "empty", 0),
            ("huge.csv", "too_large", 0),
        ]
        assert_same_rows(report_df.select("file_name", "status", "n_records"), expected)


def test_missing_input_path_raises(spark, tmp_path):
    for reader in (csv_files.read_csv, csv_files.read_delivered_folder):
        with pytest.raises(MissingInputError):
            reader(spark, str(tmp_path / "absent"))
