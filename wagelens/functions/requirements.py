"""Parse experience and degree values from job cards and candidate profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import NUMBER_PATTERN, contains_any, to_number
from wagelens.vocabulary import (
    ANY_DEGREE,
    DEGREE_LABELS,
    GRADUATE_KEYWORDS,
    OTHER_DEGREE,
    STATED_DEGREES,
)

# Experience bands for the salary benchmark, mapped to their exclusive upper bounds in years.
EXPERIENCE_BANDS = {"0-1": 1, "1-3": 3, "3-5": 5, "5-10": 10}
TOP_EXPERIENCE_BAND = "10+"


def experience_range(card_text: Column) -> Column:
    """Extract the required years of experience as a string such as ``3-5`` or ``2``.

    A range anywhere on the card takes precedence, then a graduate keyword (treated as ``0-1``), then a single
    number. Numbers are not validated, so calendar years also match.
    """
    return F.coalesce(
        F.regexp_substr(card_text, F.lit(f"{NUMBER_PATTERN}-{NUMBER_PATTERN}(?=年)")),
        F.when(contains_any(card_text, GRADUATE_KEYWORDS), "0-1"),
        F.regexp_substr(card_text, F.lit(f"{NUMBER_PATTERN}(?=年)")),
        F.lit("0"),
    )


def range_midpoint(range_text: Column) -> Column:
    """Return the midpoint of an ``experience_range``, which is always a multiple of half a year."""
    start, end = (
        to_number(F.substring_index(range_text, "-", side)) for side in (1, -1)
    )
    return F.coalesce(start / 2 + end / 2, F.lit(0.0))


def experience_band(years: Column) -> Column:
    """Bucket years of experience into a band. Lower bounds are inclusive."""
    bands = (
        F.when(years < upper_bound, band)
        for band, upper_bound in EXPERIENCE_BANDS.items()
    )
    return F.coalesce(*bands, F.lit(TOP_EXPERIENCE_BAND))


def sanitize_years(years: Column) -> Column:
    """Replace null, NaN and infinite years of experience with 0."""
    return F.when(F.abs(years) < math.inf, years).otherwise(0.0)


def required_degree(card_text: Column) -> Column:
    """Return the code of the highest degree on the card, or 0 if it lists none or accepts any degree."""
    accepts_any_degree = card_text.contains(DEGREE_LABELS[ANY_DEGREE]) | (
        card_text.contains("学历要求") & card_text.contains("不限")
    )
    degree_matches = (
        F.when(card_text.contains(DEGREE_LABELS[code]), code)
        for code in reversed(STATED_DEGREES)
    )
    return F.coalesce(
        F.when(accepts_any_degree, ANY_DEGREE), *degree_matches, F.lit(ANY_DEGREE)
    )


def degree_label(code: Column) -> Column:
    """Map a degree code to its label, using a placeholder for unknown or null codes."""
    labels = (
        F.when(code == known_code, label) for known_code, label in DEGREE_LABELS.items()
    )
    return F.coalesce(*labels, F.lit(OTHER_DEGREE))


def degree_code(label: Column) -> Column:
    """Map a candidate's degree label to its code, or 0 if it does not exactly match one of the four degrees."""
    codes = (F.when(label == DEGREE_LABELS[code], code) for code in STATED_DEGREES)
    return F.coalesce(*codes, F.lit(ANY_DEGREE))
