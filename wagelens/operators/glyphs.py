"""Validate and correct salaries using a card's salary line, whose digits are obfuscated as private-use glyphs.

OCR reads that line from a screenshot and sometimes fails or misreads it. The line's digit counts alone reveal some
errors. Since OCR is mostly correct, a majority vote across all postings gives the glyph-to-digit mapping, which is
then used to decode the line directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.cards import GLYPH_PATTERN, displayed_range, displayed_salary
from wagelens.operators.cleaning import in_pay_band
from wagelens.operators.parsing import with_computed, with_pay
from wagelens.sources.schemas import get_posting_key
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules


def shape_mismatches(cleaned: DataFrame) -> DataFrame:
    """Return postings whose parsed pay contradicts the displayed digit counts, such as 46K for a single-digit range."""
    low, high = displayed_range(F.col("raw_text"))
    digit_counts = with_computed(
        cleaned, low_digits=F.length(low), high_digits=F.length(high)
    )
    mismatches = digit_counts.filter(
        (F.col("low_digits") > 0)
        & ~_matches_digit_counts(F.col("low_digits"), F.col("high_digits"))
    )
    return mismatches.select(
        *get_posting_key(cleaned),
        "salary",
        "min_salary",
        "max_salary",
        "low_digits",
        "high_digits",
    )


def infer_glyph_digits(postings: DataFrame) -> DataFrame:
    """Return the most frequent OCR digit for each of the ten glyphs, with that digit's share of the readings."""
    low, high = displayed_range(F.col("raw_text"))
    readings = postings.groupBy(low.alias("low"), high.alias("high"), "salary").agg(
        F.count("*").alias("weight")
    )
    glyphs = F.concat("low", "high")
    ocr_digits = F.concat(
        _format_thousands("min_salary"), _format_thousands("max_salary")
    )
    votes = (
        with_pay(readings)
        .filter(_matches_digit_counts(F.length("low"), F.length("high")))
        .select(
            "weight",
            F.inline(F.arrays_zip(F.split(glyphs, ""), F.split(ocr_digits, ""))).alias(
                "glyph", "digit"
            ),
        )
        .groupBy("glyph", "digit")
        .agg(F.sum("weight").alias("votes"))
    )
    return votes.groupBy("glyph").agg(
        F.min_by("digit", F.struct(-F.col("votes"), "digit"))
        .cast("int")
        .alias("digit"),
        F.sum("votes").alias("n_readings"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )


def salary_corrections(
    postings: DataFrame,
    min_agreement: float = 0.8,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """The postings for which the decoded salary line would change the cleaned table.

    ``outcome`` is ``recovered`` if cleaning drops the posting but need not, ``corrected`` if it keeps it with
    the wrong pay, and ``refuted`` if it keeps it but should not. A line is decoded only if the vote on each of
    its glyphs reached ``min_agreement``, so a font that changes between pages yields no corrections.
    """
    trusted_mappings = (
        infer_glyph_digits(postings)
        .filter(F.col("agreement") >= min_agreement)
        .collect()
    )
    glyphs = "".join(row.glyph for row in trusted_mappings)
    digits = "".join(str(row.digit) for row in trusted_mappings)
    salary_line = displayed_salary(F.col("raw_text"))
    was_kept = F.col("was_kept")
    is_kept = in_pay_band(rules)
    ocr_parsed = with_pay(postings).withColumns(
        {"recognised_pay": F.col("avg_salary"), "was_kept": is_kept}
    )
    translated = with_computed(
        ocr_parsed,
        shown=salary_line,
        decoded_salary=F.translate(salary_line, glyphs, digits),
    )
    is_fully_decoded = F.col("shown").rlike(GLYPH_PATTERN) & ~F.col(
        "decoded_salary"
    ).rlike(GLYPH_PATTERN)
    decoded = with_pay(translated.filter(is_fully_decoded), "decoded_salary")
    outcome = (
        F.when(was_kept & is_kept, "corrected")
        .when(is_kept, "recovered")
        .when(was_kept, "refuted")
    )
    return decoded.filter(
        outcome.isNotNull() & ~F.col("avg_salary").eqNullSafe(F.col("recognised_pay"))
    ).select(
        *get_posting_key(postings),
        "salary",
        "recognised_pay",
        "decoded_salary",
        F.col("avg_salary").alias("decoded_pay"),
        outcome.alias("outcome"),
    )


def _format_thousands(pay_col: str) -> Column:
    return F.floor(F.col(pay_col) / 1000).cast("string")


def _matches_digit_counts(low_digits: Column, high_digits: Column) -> Column:
    """Return whether the parsed pay is a range whose bounds, in thousands, have the given digit counts."""
    return (
        (F.col("min_salary") != F.col("max_salary"))
        & (F.length(_format_thousands("min_salary")) == low_digits)
        & (F.length(_format_thousands("max_salary")) == high_digits)
    )
