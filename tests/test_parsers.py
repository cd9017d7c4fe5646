"""Table-driven tests for the parsing rules. All cards and malformed salaries are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.made_up import card, posting
from tests.support import create_input_df, collect_tuples
from wagelens.errors import MissingColumnsError
from wagelens.functions.cards import card_employer, card_title
from wagelens.functions.location import city_hint
from wagelens.functions.requirements import degree_code, degree_label
from wagelens.functions.skills import get_skill_columns, skill_tags
from wagelens.operators import parsing
from wagelens.operators.cleaning import clean
from wagelens.vocabulary import CleaningRules

REPAIR_CASES = {
    "15-20K": "15-20K",
    "15 - 25k·13薪": "15-25K",
    "2040K": "20-40K",
    "２０４０k": "２０-４０K",
    "812K": "8-12K",
    "0812K": "08-12K",
    "00812K": None,
    "120K": "1-20K",
    "105K": "1-05K",
    "100K": "100K",
    "200K": "200K",
    "30K·13薪": "30K13薪",
    "15K-25K": "15K-25K",
    "1.5-2K": "5-2K",
    "4020K": None,
    "9" * 400 + "K": None,
    "15-25": None,
    "双休": None,
    "": None,
    None: None,
}

PAY_RANGE_CASES = {
    "15-20K": (15000, 20000),
    "11-18K15新": (11000, 18000),
    "25 - 15k": (15000, 25000),
    "13薪 ８-１４K": (8000, 14000),
    "8500-12001": (8500, 12001),
    "1000-2000": None,
    "300-500元/天": None,
    "150-200元/天": (150000, 200000),
    "1.5-2K": (2000, 5000),
    "15K-25K": (15000, 15000),
    "2140K14新": (21000, 40000),
    "812K": (8000, 12000),
    "4020K": (20000, 40000),
    "46K": (46000, 46000),
    "120K": (120000, 120000),
    "201K": (1000, 2000),
    "8000": (0, 80000),
    "0" * 400 + "15K": (15000, 15000),
    "5-" + "9" * 400: None,
    "15000": None,
    "面议": None,
    None: None,
}

CITY_CASES = {
    "上海某某科技\n南京·玄武区·某软件园": ("上海某某科技", "南京"),
    "北京\n上海某某科技": ("北京", "北京"),
    "北京\n上海某某": ("北京", "上海"),
    "上海或北京": ("上海或北京", "北京"),
    "南京市·江宁区": ("南京市·江宁区", "南京市"),
    "\t南京 ·江宁区\r\n\n": ("\t南京 ·江宁区\r", "南京 "),
    "江苏·南京": ("江苏·南京", "南京"),
    "南京·雨花台区·铁心桥": ("未知", "南京"),
    "😀😀😀😀😀😀😀南京": ("😀😀😀😀😀😀😀南京", "南京"),
    "南京\r某某科技": ("南京\r某某科技", "未知"),
    "合肥": ("未知", "合肥"),
    "天津·南开区": ("未知", "未知"),
    None: ("未知", "未知"),
}

REQUIREMENT_CASES = {
    "3-5年\n本科": (4, 2),
    "应届\n5-10年\n博士": (7.5, 4),
    "在校/应届\n大专": (0.5, 1),
    "1年以内\n硕士": (1, 3),
    "应届生\n1年以内\n硕士": (0.5, 3),
    "1.5年": (5, 0),
    "1-2-４年": (3, 0),
    "2025年招聘": (2025, 0),
    "经验不限\n本科": (0, 2),
    "学历要求本科\n经验不限": (0, 0),
    "学历不限，博士优先": (0, 0),
    "本科，硕士优先": (0, 3),
    None: (0, 0),
}


def create_text_df(spark, column, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{column} string")


def collect_by_text(df):
    return {text: tuple(values) for text, *values in collect_tuples(df)}


def test_repairs_ocr_salary_text(spark):
    assert (
        dict(
            collect_tuples(
                parsing.with_repaired_salary(
                    create_text_df(spark, "ocr_salary", REPAIR_CASES)
                )
            )
        )
        == REPAIR_CASES
    )


def test_parses_salary_range(spark):
    parsed_df = parsing.with_pay(
        create_text_df(spark, "salary", PAY_RANGE_CASES)
    ).select("salary", *parsing.PAY_COLUMNS)
    assert collect_by_text(parsed_df) == {
        text: (*bounds, sum(bounds) / 2) if bounds else (None,) * 3
        for text, bounds in PAY_RANGE_CASES.items()
    }


def test_city_hint_uses_first_matching_line_and_resolved_city_uses_last(spark):
    parsed_df = parsing.with_city(create_text_df(spark, "raw_text", CITY_CASES))
    assert (
        collect_by_text(
            parsed_df.select("raw_text", city_hint(F.col("raw_text")), "city_clean")
        )
        == CITY_CASES
    )


def test_parses_experience_and_degree_from_full_card_text(spark):
    parsed_df = parsing.with_degree(
        parsing.with_experience(create_text_df(spark, "raw_text", REQUIREMENT_CASES))
    )
    assert collect_by_text(parsed_df) == REQUIREMENT_CASES


def test_skills_match_as_case_insensitive_substrings(spark):
    cases = [
        ("JavaScript", "MySQL, PYTHON", "Python,SQL,Java"),
        ("Machine", "learning", "Machine Learning"),
        ("分析师", "excellent PySpark", "Excel,Spark"),
        ("Power BI", "机器学习 Ｐｙｔｈｏｎ", "无"),
        ("", "Python", "Python"),
        (None, "Python", "无"),
    ]
    flagged_df = parsing.with_skill_flags(
        spark.createDataFrame(
            [case[:2] for case in cases], "title string, raw_text string"
        )
    )
    assert (
        collect_tuples(
            flagged_df.select(
                "title", "raw_text", skill_tags(get_skill_columns(flagged_df.schema))
            )
        )
        == cases
    )


def test_converts_between_degree_codes_and_labels(spark):
    codes_df = spark.createDataFrame([(0,), (2,), (4,), (7,), (None,)], "code int")
    label = degree_label(F.col("code"))
    expected = [("学历不限", 0), ("本科", 2), ("博士", 4), ("其他", 0), ("其他", 0)]
    assert collect_tuples(codes_df.select(label, degree_code(label))) == expected


def test_extracts_title_and_employer_from_card_lines(spark):
    cases = {
        card(title=" 分析师 ", employer="\t甲 ") + "\n\n": (" 分析师 ", "甲"),
        "\n1\n2\n3\n4\n5": ("", None),
    }
    text = F.col("raw_text")
    assert (
        collect_by_text(
            create_text_df(spark, "raw_text", cases).select(
                text, card_title(text), card_employer(text)
            )
        )
        == cases
    )


def test_pay_band_bounds_are_exclusive(spark):
    salaries = ["1-3K", "2000-2001", "49999-50000", "40-60K", "面议"]
    cleaned_df = clean(
        create_input_df(
            spark,
            "raw_postings",
            [posting(i, salary) for i, salary in enumerate(salaries)],
        )
    )
    assert collect_tuples(cleaned_df.select("avg_salary")) == [(2000.5,), (49999.5,)]


def test_parses_long_cards_without_truncation(spark):
    text = (
        "深圳·甲区\n"
        + "7" * 200_000
        + "\n"
        + "某某科技 北京 " * 30_000
        + "\n" * 50_000
        + "hadoop 6-8年 硕士"
    )
    cleaned_df = clean(
        create_input_df(
            spark, "raw_postings", [(1, "分析师", " " * 100_000 + "10-20K", None, text)]
        )
    )
    assert collect_tuples(
        cleaned_df.select("city_clean", "exp_years", "degree_value", "has_hadoop")
    ) == [("深圳", 7, 3, 1)]


def test_applies_custom_cleaning_rules(spark):
    rules = CleaningRules(
        cities=("天津",),
        company_words=("店",),
        skills=("Node.js", "C++"),
        pay_ceiling=90000,
    )
    rows = [posting(1, "60-80K", place="天津店", employer="天津某某科技", title="c++")]
    cleaned_df = clean(create_input_df(spark, "raw_postings", rows), rules)
    assert get_skill_columns(cleaned_df.schema) == {
        "has_node_js": "Node.js",
        "has_c++": "C++",
    }
    assert collect_tuples(
        cleaned_df.select("city_clean", "avg_salary", "has_node_js", "has_c++")
    ) == [("天津", 70000, 0, 1)]


def test_rejects_skills_with_colliding_column_names(spark):
    with pytest.raises(ValueError, match="share a flag column"):
        clean(
            create_input_df(spark, "raw_postings", []),
            CleaningRules(skills=("SQL", "sql")),
        )


def test_error_message_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="salary, raw_text"):
        clean(create_input_df(spark, "raw_postings", []).drop("salary", "raw_text"))
