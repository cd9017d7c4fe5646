"""Tests that force large-input code paths on small datasets and check the physical plans required at scale."""

import random
import re
from itertools import accumulate, groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.made_up import card, make_element, posting
from tests.support import (
    assert_same_rows,
    configured,
    create_input_df,
    physical_plan,
    stated,
    collect_tuples,
)
from wagelens.errors import UnsafeLocationError
from wagelens.operators import capture_reports, dictionaries, lookup, ordering
from wagelens.operators.cleaning import clean
from wagelens.operators.matching import match_top_postings
from wagelens.operators.tasks import (
    repartition_by_salted_text,
    repartition_by_row_count,
)
from wagelens.plans import inputs
from wagelens.plans.catalog import named_queries
from wagelens.sources import scratch
from wagelens.vocabulary import CleaningRules

QUERIES = named_queries()
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by preventing broadcast joins, dictionary inlining and partition coalescing."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(dictionaries, "INLINE_ENTRIES", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.optimizer.windowGroupLimitThreshold": "5",
    }
    with configured(spark, settings):
        yield


def largest_partition_fraction(df):
    materialized_df = scratch.materialize(df.withColumn("task", F.spark_partition_id()))
    partition_sizes = [
        n for _, n in collect_tuples(materialized_df.groupBy("task").count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "select_cards",
        "capture_run_files",
        "capture_page_progress",
        "salary_reading_consensus",
        "wide_city_ranking",
        "district_salary_ranking",
        "top_employers_by_city",
        "dictionary_skill_premium",
        "skill_bundles",
        "profile_market_benchmark",
        "profile_best_postings",
        "encode_features",
        "align_profiles",
        "merge_new_postings",
        "upsert_cleaned_postings",
        "posting_history",
    ],
)
def test_large_input_paths_match_reference_sql(spark, odd_tables, as_if_large, name):
    assert_same_rows(QUERIES[name](spark, odd_tables), stated(odd_tables, name)[1])


@pytest.mark.parametrize(
    "name", ["stream_ingest", "predict_salaries", "discover_skill_terms"]
)
def test_large_input_paths_match_small_input_paths(spark, sample_tables, request, name):
    expected = collect_tuples(QUERIES[name](spark, sample_tables))
    request.getfixturevalue("as_if_large")
    assert_same_rows(QUERIES[name](spark, sample_tables), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 20, F.col("id") % 50)
    )
    lookup_df = spark.range(60).select(
        (F.col("id") % 30).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        lookup.LookupTable.of(lookup_df, ["key"]).join(skewed_df, ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(4000).toDF("key")
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_fraction(
            lookup.LookupTable.of(lookup_df, ["key"]).join(skewed_df, ["id"])
        )
        < 0.2
    )


def test_running_totals_split_skewed_group_across_partitions(spark, as_if_large):
    skewed_df = (
        spark.range(3000)
        .select(F.greatest(F.col("id") % 10, F.lit(7)).alias("group"), "id")
        .repartition(5)
    )
    totals_df = ordering.with_running_totals(
        skewed_df, {"total": F.col("id")}, [F.desc("id")], ["group"]
    )
    expected = []
    for group, group_rows in groupby(
        sorted(collect_tuples(skewed_df), reverse=True), key=lambda row: row[0]
    ):
        ids = [row_id for _, row_id in group_rows]
        expected += [
            (group, row_id, total) for row_id, total in zip(ids, accumulate(ids))
        ]
    assert_same_rows(totals_df, expected)
    assert largest_partition_fraction(totals_df) < 0.5


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        ordering.top_n_per_group(
            spark.range(9000).withColumn("group", F.col("id") % 3),
            300,
            ["id"],
            ["group"],
        )
    )
    assert "300, Partial" in plan.partition("Exchange")[2]


def test_cleaning_uses_single_codegen_stage_without_reparsing(spark, odd_tables):
    plan = physical_plan(inputs.cleaned(spark, odd_tables))
    plan_nodes = [
        line
        for line in plan.splitlines()
        if line.strip() and "FileScan" not in line and "+- " in line
    ]
    assert all("*(1)" in node for node in plan_nodes)
    assert not any("regexp" in node for node in plan_nodes if "Filter" in node)


def test_skill_premium_uses_single_scan_with_column_pruning(spark, odd_tables):
    plan = physical_plan(QUERIES["skill_premium"](spark, odd_tables))
    assert (
        plan.count("FileScan") == 1
        and "ReadSchema: struct<title:string,salary:string,raw_text:string>" in plan
    )


def test_page_progress_reuses_card_digest_exchange(spark, odd_tables, monkeypatch):
    plans = []

    def capture_plan(counts_df, *args):
        counts_df.collect()
        plans.append(physical_plan(counts_df))
        return ordering.with_running_totals(counts_df, *args)

    monkeypatch.setattr(capture_reports, "with_running_totals", capture_plan)
    QUERIES["capture_page_progress"](spark, odd_tables)
    assert any(
        "ReusedExchange" in node and "digest" in node for node in plans[0].splitlines()
    )


def test_consensus_shuffles_cards_with_one_distinct_reading_once(spark, capsys):
    rows = [make_element(i, card(title=f"岗位{i // 2}")) for i in range(200)]
    rows += [make_element(200, card(title="岗位0"), "8-9K")]
    consensus_df = capture_reports.reading_consensus(
        create_input_df(spark, "captured_elements", rows)
    )
    assert consensus_df.collect() == [
        (card(title="岗位0"), 3, 2, "10-20K", "10-20K", 2)
    ]
    consensus_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", capsys.readouterr().out
    )
    assert sorted(map(int, shuffle_row_counts)) == [1, 2, 201]


@pytest.mark.parametrize(
    "task_size", ["64m", "8k", "500b"], ids=["no card spread", "one", "all"]
)
def test_consensus_handles_edge_cases_with_and_without_salting(spark, task_size):
    readings_by_text = {
        "置顶": [
            (element_id, "5K" if element_id == 100 else "6K")
            for element_id in range(100, 130)
        ]
        * 2,
        "tie": [
            (3, "9K"),
            (4, "7K"),
            (4, "7K"),
            (5, "7K"),
            (6, "9K"),
            (1, "8K"),
            (0, None),
        ],
        "agreed": [(7, "812K"), (8, "8-12K"), (9, "双休")],
        "one id": [(7, "5K"), (7, "6K"), (2, "6K")],
        "no id": [(None, "5K"), (None, "5K"), (10, "5K"), (11, "6K")],
        "": [(12, "5K"), (13, "6K")],
        None: [(14, "5K"), (15, "6K")],
    }
    rows = [
        make_element(element_id, text, salary)
        for text, readings in readings_by_text.items()
        for element_id, salary in readings
    ]
    expected = [
        ("置顶", 30, 2, "5K", "6K", 29),
        ("tie", 5, 3, "8K", "9K", 2),
        ("one id", 3, 2, "6K", "6K", 2),
        ("no id", 3, 2, "5K", "5K", 2),
        ("", 2, 2, "5K", "5K", 1),
    ]
    with configured(spark, {PARTITION_SIZE_CONF: task_size}):
        assert_same_rows(
            capture_reports.reading_consensus(
                create_input_df(spark, "captured_elements", rows)
            ),
            expected,
        )


@pytest.mark.parametrize(
    "rows", [[], [make_element(1, None)]], ids=["no rows", "no text"]
)
def test_consensus_is_empty_without_cards(spark, rows):
    assert (
        collect_tuples(
            capture_reports.reading_consensus(
                create_input_df(spark, "captured_elements", rows)
            )
        )
        == []
    )


def test_frequent_text_is_salted_and_partition_count_scales_with_input_size(spark):
    def make_repartitioned_df(n):
        df = spark.range(n).withColumn(
            "text", F.expr("md5(string(if(id % 2 = 0, 0, id)))")
        )
        return repartition_by_salted_text(df, "text", "id", sized_by=df)

    n_rows = 1000 * max(spark.sparkContext.defaultParallelism, 10)
    with configured(spark, {PARTITION_SIZE_CONF: "96000b"}):
        small_df = make_repartitioned_df(n_rows)
        large_df = make_repartitioned_df(2 * n_rows)
    assert large_df.rdd.getNumPartitions() == 2 * small_df.rdd.getNumPartitions()
    assert (
        small_df.filter(F.col("salt").isNull()).count() == n_rows / 2
        and largest_partition_fraction(small_df) < 0.2
    )


@pytest.mark.parametrize("n_rows, n_tasks", [(3000, 200), (8000, 200), (40_000, 1000)])
def test_text_repartition_exceeds_200_partitions_only_when_they_are_full(
    spark, n_rows, n_tasks
):
    df = spark.range(n_rows).withColumn("text", F.expr("md5(string(id))"))
    with configured(spark, {PARTITION_SIZE_CONF: "960b"}):
        assert f", {n_tasks}), REPARTITION" in physical_plan(
            repartition_by_salted_text(df, "text", "id", sized_by=df)
        )


def test_review_sample_parses_cards_once(spark, odd_tables):
    assert "regexp" not in physical_plan(QUERIES["review_sample"](spark, odd_tables))


def test_partition_count_scales_with_row_count(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = [
        repartition_by_row_count(spark.range(n), 10).rdd.getNumPartitions()
        for n in (0, 30 * parallelism + 1)
    ]
    assert partition_counts == [parallelism, 3 * parallelism + 1]


def test_matching_supports_70_skill_flags_and_30_profile_skills(spark):
    skills = [f"tool{i:02d}" for i in range(70)]
    rng = random.Random(7)
    profile_skills = skills[40:]
    skills_by_posting = [
        rng.sample(rng.choice([skills, profile_skills]), rng.randrange(7))
        for _ in range(40)
    ]
    skills_by_posting += [[*profile_skills, skills[0]]]
    rows = [
        posting(i, f"{i + 3}K", title=" ".join(required))
        for i, required in enumerate(skills_by_posting)
    ]
    cleaned_df = clean(
        create_input_df(spark, "raw_postings", rows), CleaningRules(skills=skills)
    )
    profiles_df = create_input_df(
        spark, "candidate_profiles", [(1, "南京", "本科", 4.0, profile_skills)]
    )
    matching_ids = [
        i
        for i, required in enumerate(skills_by_posting)
        if set(required) <= set(profile_skills)
    ]
    top_matches_df = match_top_postings(cleaned_df, profiles_df, n=8).select(
        "rank_no", "posting_id"
    )
    assert_same_rows(top_matches_df, list(enumerate(matching_ids[::-1][:8], start=1)))


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="app", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(UnsafeLocationError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_cluster_accepts_mount_only_if_shared_by_all_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_runs_in_one_process", lambda _: False)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    original_children = scratch.folders.children
    with monkeypatch.context() as local_disk_patch:
        local_disk_patch.setattr(
            scratch.folders, "children", lambda *args: original_children(*args)[:-1]
        )
        with pytest.raises(UnsafeLocationError, match="do not share"):
            scratch.new_scratch_path(spark, "step")
    assert scratch.new_scratch_path(spark, "step").startswith(str(tmp_path))
