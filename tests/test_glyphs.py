"""Tests for decoding font-obfuscated salaries. The font mapping and OCR errors are synthetic test data."""

import random

from tests.made_up import write_tables
from tests.support import assert_same_rows, create_input_df, stated, collect_tuples
from wagelens.operators import glyphs
from wagelens.plans.quality.queries import salary_glyph_corrections

GLYPHS = [chr(code) for code in range(0xE031, 0xE03B)]
SALARIES = [f"{low}-{low + 9}K" for low in range(4, 40)]


def make_glyph_posting(posting_id, ocr_salary, displayed_salary, font_seed=0):
    glyph_map = str.maketrans(
        "0123456789", "".join(random.Random(font_seed).sample(GLYPHS, 10))
    )
    return (
        posting_id,
        "分析师",
        ocr_salary,
        None,
        f"分析师\n{displayed_salary.translate(glyph_map)}\n南京",
    )


def test_restores_misread_and_missing_salaries_exactly(spark, tmp_path):
    rows = [
        make_glyph_posting(i, salary, salary) for i, salary in enumerate(SALARIES * 2)
    ]
    rows += [
        make_glyph_posting(101, "46K", "4-6K"),
        make_glyph_posting(102, "12-13K", "12-18K·13薪"),
        make_glyph_posting(103, None, "9000-12000元/月"),
        make_glyph_posting(104, "6-80K", "60-80K"),
        make_glyph_posting(105, "1218K", "12-18K"),
        make_glyph_posting(106, "双休", "70-90K"),
        make_glyph_posting(107, "10-20K", "面议"),
        (108, None, None, None, None),
    ]
    assert_same_rows(
        salary_glyph_corrections(spark, write_tables(tmp_path, raw_postings=rows)),
        [
            (101, "46K", 46000.0, "4-6K", 5000.0, "corrected"),
            (102, "12-13K", 12500.0, "12-18K·13薪", 15000.0, "corrected"),
            (103, None, None, "9000-12000元/月", 10500.0, "recovered"),
            (104, "6-80K", 43000.0, "60-80K", 70000.0, "refuted"),
        ],
    )


def test_inconsistent_glyph_mapping_yields_no_corrections(spark, empty_tables):
    rows = [
        make_glyph_posting(i, salary, salary, i)
        for i, salary in enumerate(SALARIES * 3)
    ]
    assert glyphs.salary_corrections(
        create_input_df(spark, "raw_postings", rows)
    ).isEmpty()
    assert salary_glyph_corrections(spark, empty_tables).isEmpty()


def test_corrections_cover_detected_glyph_mismatches(spark, sample_tables):
    corrected_ids = {
        row[0] for row in collect_tuples(salary_glyph_corrections(spark, sample_tables))
    }
    mismatched_ids = {
        row[0] for row in stated(sample_tables, "salary_glyph_mismatch")[1]
    }
    assert len(mismatched_ids & corrected_ids) >= 0.95 * len(mismatched_ids) > 0
