"""Tests for word segmentation and term discovery, using synthetic postings with known salary effects."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.made_up import posting, write_tables
from tests.support import collect_tuples
from wagelens.operators import discovery, segmentation
from wagelens.plans import inputs
from wagelens.plans.skills.queries import discover_skill_terms
from wagelens.sources.tables import read_table

INDUSTRIES = ["港口", "门店", "票务", "光伏", "冷链", "养老"]
ROLES = ["分析师", "专员", "顾问", "研究岗"]
# Additive effect of each term on salary, in thousands.
SALARY_EFFECTS = {
    "知识图谱": 8,
    "异构联邦隐私求交协议": 6,
    "手工录入": -6,
    "dbt": 7,
    "机器学习": 9,
    "pyspark": 9,
    "周末双休": 0,
}


@pytest.fixture(scope="module")
def market():
    rng, rows = random.Random(5), []
    for posting_id in range(900):
        terms = [
            term
            for term in rng.sample(list(SALARY_EFFECTS), len(SALARY_EFFECTS))
            if rng.random() < 0.15
        ]
        title = (
            rng.choice(INDUSTRIES)
            + "".join(term if term > "z" else f" {term} " for term in terms)
            + rng.choice(ROLES)
        )
        employer = rng.choice(["金山寨", "青木堂", "白水楼"])
        salary_k = (
            15
            + rng.randint(-2, 2)
            + sum(map(SALARY_EFFECTS.get, terms))
            + (6 if employer == "金山寨" else 0)
        )
        rows.append(
            posting(
                posting_id,
                f"{min(salary_k, 49)}K",
                title=f"{title} {posting_id}",
                employer=employer,
            )
        )
    return rows


@pytest.fixture(scope="module")
def proposals(spark, market, tmp_path_factory):
    duplicates = [(10_000 + i, *market[0][1:]) for i in range(450)]
    invalid_rows = [(-1, None, "面议", None, None), (-2, "", None, "", "")]
    terms = [
        ("Machine Learning", " 机器学习 "),
        ("Spark", "Spark"),
        (None, "dbt"),
        ("Blank", ""),
    ]
    tables = write_tables(
        tmp_path_factory.mktemp("market"),
        raw_postings=market + duplicates + invalid_rows,
        skill_terms=terms,
    )
    return {row.term: row for row in discover_skill_terms(spark, tables).collect()}


def test_proposes_only_new_terms_with_salary_effect(proposals):
    assert set(proposals) == {"知识图谱", "异构联邦隐私求交协议", "dbt", "手工录入"}
    assert proposals["手工录入"].rank_no == 4 and proposals["手工录入"].z_score < -3


def test_term_metrics_match_direct_calculation_on_distinct_cards(proposals, market):
    for term, row in proposals.items():
        salaries = {True: [], False: []}
        for _, title, salary, _, _ in market:
            salaries[term in title].append(1000 * int(salary[:-1]))
        assert (row.n_cards, row.card_share) == (
            len(salaries[True]),
            len(salaries[True]) / len(market),
        )
        assert row.mean_pay == pytest.approx(mean(salaries[True]))
        assert row.premium == pytest.approx(
            mean(salaries[True]) - mean(salaries[False]), abs=1
        )


def test_rediscovers_held_out_dictionary_terms(spark, sample_tables):
    held_out = [
        "机器学习",
        "神经网络",
        "运筹优化",
        "实时计算",
        "电子表格",
        "kafka",
        "vba",
    ]
    dictionary_df = read_table(spark, sample_tables, "skill_terms").filter(
        ~F.lower("term").isin(held_out)
    )
    proposals_df = discovery.propose_terms(
        inputs.cleaned(spark, sample_tables), dictionary_df
    )
    terms = {term for (term,) in collect_tuples(proposals_df.select("term"))}
    assert {*held_out, "排序模型", "链路运维"} <= terms
    assert not terms & {"高阶门店数", "门店数", "中专", "中技"} and not any(
        term.endswith(("师", "员")) for term in terms
    )


@pytest.mark.parametrize("folder", ["odd_tables", "empty_tables"])
def test_proposes_no_terms_without_significant_effect(spark, request, folder):
    assert discover_skill_terms(spark, request.getfixturevalue(folder)).collect() == []


def test_segmentation_uses_longest_match(spark):
    runs_df = spark.createDataFrame(
        [("某数据治理和数据分析",), ("分析" * 5000,), ("无",)], "run string"
    )
    words_df = spark.createDataFrame(
        [("数据",), ("数据治理",), ("理和",), ("分析",)], "word string"
    )
    segmented_df = segmentation.segment(
        runs_df.withColumns({"run_id": F.length("run"), "weight": F.lit(1)}), words_df
    )
    assert dict(collect_tuples(segmented_df)) == {
        10: ["数据治理", "数据", "分析"],
        10_000: ["分析"] * 5000,
    }
