"""Identify job cards among page elements and extract their fixed-position fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import alternation_pattern, stripped_lines
from wagelens.vocabulary import CARD_CLASS

# Title, salary, experience, degree, employer and location.
FULL_CARD_LINES = 6

# Listings render each salary digit as one of these Unicode private-use characters.
GLYPH_PATTERN = "[\ue031-\ue03a]"


def has_card_class(css_class: Column) -> Column:
    """Return whether the CSS class list contains the card class as a whole token. Never returns null."""
    return F.coalesce(
        css_class.rlike(rf"(?<!\S){alternation_pattern([CARD_CLASS])}(?!\S)"),
        F.lit(False),
    )


def looks_like_card(tag: Column, text: Column) -> Column:
    """Return whether an element is a list item with a card's salary (K) and experience (years) markers."""
    return (tag == "li") & text.contains("K") & text.contains("年")


def card_title(card_text: Column) -> Column:
    """Return the card's first line, untrimmed."""
    return F.substring_index(card_text, "\n", 1)


def card_employer(card_text: Column) -> Column:
    """Return the card's second-to-last non-blank line, or null if the card is truncated."""
    lines = F.array_remove(stripped_lines(card_text), "")
    return F.get(F.slice(lines, -FULL_CARD_LINES, FULL_CARD_LINES), FULL_CARD_LINES - 2)


def displayed_salary(card_text: Column) -> Column:
    """Return the card's second line, which contains the glyph-encoded salary."""
    return F.regexp_extract(card_text, r"\A[^\n]*+\n([^\n]*+)", 1)


def displayed_range(card_text: Column) -> tuple[Column, Column]:
    """Extract both glyph-encoded bounds if the second line starts with a range in thousands, else empty strings."""
    pattern = rf"\A[^\n]*+\n({GLYPH_PATTERN}++)-({GLYPH_PATTERN}++)K"
    return F.regexp_extract(card_text, pattern, 1), F.regexp_extract(
        card_text, pattern, 2
    )
