"""Tests for reports on a small synthetic dataset, with expected results computed by hand rather than with SQL."""

from datetime import date

import pytest

from tests.made_up import card, make_element, posting, write_tables
from tests.support import assert_same_rows
from wagelens.plans.catalog import named_queries

POSTINGS = [
    posting(1, "10K", title="Python", employer="乙"),
    posting(2, "12K", title="SQL Python", employer="甲"),
    posting(3, "12K", employer="甲"),
    posting(4, "14K", experience="5-10年", employer="乙"),
    posting(5, "40K", title="Spark Java", employer="丙"),
    posting(6, "8K", place="北京", degree="大专"),
    posting(7, "9K", place="北京", degree="硕士"),
    posting(8, "9K", place="上海", degree="大专"),
    posting(9, "8K", place="上海", degree="硕士"),
    posting(10, "3001-4000", place="远程", degree="学历不限"),
    posting(11, "面议"),
    posting(12, "50K"),
    posting(13, "51K"),
    posting(14, "2K"),
]
A, B, C, D = (card(title=title) for title in "甲乙丙丁")
ELEMENTS = [
    make_element(1, A, "双休"),
    *[make_element(2, A, "10K", hours=167.9)] * 2,
    make_element(3, "菜单", css_class=None),
    make_element(4, A, "12K", page=2),
    make_element(5, B, "20K", page=2),
    make_element(6, B, "20K", run=2, page=3, hours=168),
    make_element(7, C, "30K", run=2, page=3, hours=168),
    make_element(8, D, "8K", run=2, page=4, hours=504, css_class=None),
    make_element(9, "菜单", run=3, page=5, css_class=None),
]
PROFILES = [
    (1, "南京", "本科", 4.0, ["Python", "SQL", "Spark"]),
    (2, "南京", "博士", 7.5, ["Java", "Spark", "python"]),
    (3, "北京", "本科", 4.0, None),
    (4, "南京", "本科", 3.9, []),
]

EXPECTED = {
    "market_kpis": [(10, 12550, 9500, 56, 4)],
    "city_salary_ranking": [
        ("上海", 2, 8500.0, 1),
        ("北京", 2, 8500.0, 2),
        ("南京", 5, 17600.0, 3),
    ],
    "degree_share": [
        ("本科", 5, 0.5, 1),
        ("大专", 2, 0.2, 2),
        ("硕士", 2, 0.2, 3),
        ("学历不限", 1, 0.1, 4),
    ],
    "degree_salary_box": [
        (1, "大专", 2, 8250.0, 8500.0, 8750.0, 8000.0, 9000.0, 0, 0),
        (2, "本科", 5, 12000.0, 12000.0, 14000.0, 10000.0, 14000.0, 0, 1),
        (3, "硕士", 2, 8250.0, 8500.0, 8750.0, 8000.0, 9000.0, 0, 0),
    ],
    "skill_premium": [
        ("Java", 1, 9, 40000 - 85500.5 / 9, 1),
        ("Spark", 1, 9, 40000 - 85500.5 / 9, 2),
        ("SQL", 1, 9, 12000 - 113500.5 / 9, 3),
        ("Python", 2, 8, 11000 - 103500.5 / 8, 4),
    ],
    "export_summary": [
        ("学历不限", 3500.5, 1, 10, 12550),
        ("大专", 8500.0, 2, 10, 12550),
        ("硕士", 8500.0, 3, 10, 12550),
        ("本科", 17600.0, 4, 10, 12550),
    ],
    "top_employers_by_city": [
        ("南京", "乙", 2, 0.4, 12000.0, 1),
        ("南京", "甲", 2, 0.4, 12000.0, 2),
        ("南京", "丙", 1, 0.2, 40000.0, 3),
        ("北京", "某某科技", 2, 1.0, 8500.0, 1),
        ("上海", "某某科技", 2, 1.0, 8500.0, 1),
        ("未知", "某某科技", 1, 1.0, 3500.5, 1),
    ],
    "filter_funnel": [
        (1, "salary_parsed", 14, 13, 1, True),
        (2, "salary_band", 13, 10, 3, True),
        (3, "degree_stated", 10, 9, 1, False),
    ],
    "salary_outlier_counts": [(1, 0)],
    "profile_best_postings": [
        *[(1, 1, 2, 12000.0), (1, 2, 3, 12000.0), (1, 3, 1, 10000.0)],
        *[(2, 1, 5, 40000.0), (2, 2, 4, 14000.0), (2, 3, 3, 12000.0)],
        (3, 1, 6, 8000.0),
    ],
    "capture_run_yield": [
        (1, 2, 5, 4, 1, 2, 1, 2),
        (2, 2, 3, 3, 0, 3, 0, 2),
        (3, 1, 1, 0, 0, 0, 0, 0),
    ],
    "capture_page_progress": [
        *[(1, 1, 1, 2, 1, 1), (1, 2, 2, 2, 1, 2)],
        *[(2, 3, 1, 2, 2, 2), (2, 4, 2, 1, 1, 3)],
        (3, 5, 1, 0, 0, 0),
    ],
    "salary_reading_consensus": [(A, 2, 2, "10K", "10K", 1)],
    "weekly_salary_trend": [
        ("南京", date(2025, 3, 3), 2, 15000.0, None),
        ("南京", date(2025, 3, 10), 1, 30000.0, 15000.0),
        ("南京", date(2025, 3, 24), 1, 8000.0, None),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rows_by_table = {
        "raw_postings": POSTINGS,
        "captured_elements": ELEMENTS,
        "candidate_profiles": PROFILES,
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), **rows_by_table)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tables, name):
    assert_same_rows(named_queries()[name](spark, tables), EXPECTED[name])
