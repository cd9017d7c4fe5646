"""Extract the job location from cards whose title or employer may mention other cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import (
    WHITE_SPACE,
    alternation_pattern,
    strip,
    stripped_lines,
)
from wagelens.vocabulary import HINT_CITIES, UNKNOWN_CITY

# Separates city, district and area in a location line.
MIDDLE_DOT = "·"
# Maximum length of a line that the capture stage treats as a place name.
MAX_HINT_LENGTH = 9


def city_hint(card_text: Column) -> Column:
    """Return the first short line that contains a city. This capture-stage heuristic can match an employer name."""
    pattern = (
        rf"(?md)^(?=.{{0,{MAX_HINT_LENGTH}}}+$).*?{alternation_pattern(HINT_CITIES)}.*"
    )
    return F.coalesce(F.regexp_substr(card_text, F.lit(pattern)), F.lit(UNKNOWN_CITY))


def location_line(
    card_text: Column, cities: Sequence[str], company_keywords: Sequence[str]
) -> Column:
    """Return the card's last location line without leading whitespace, or an empty string if there is none.

    A location line has a city before its first middle dot, or a city and no company keyword. The regex
    consumes the whole card and backtracks through line starts, so it usually checks only one line.
    """
    cities = [city for city in cities if "\n" not in city]
    if any(word != word.strip(WHITE_SPACE) for word in (*cities, *company_keywords)):
        card_text = F.array_join(stripped_lines(card_text), "\n")
    prefix_char = f"[^\n{MIDDLE_DOT}]"
    dotted_pattern = f"(?={prefix_char}*+{MIDDLE_DOT})(?={prefix_char}*?{alternation_pattern(city for city in cities if MIDDLE_DOT not in city)})"
    plain_pattern = f"(?=.*?{alternation_pattern(cities)})(?!.*?{alternation_pattern(company_keywords)})"
    indent_pattern = r"[\p{IsWhite_Space}&&[^\n]]*+"
    return F.regexp_extract(
        card_text,
        rf"(?md)\A(?s:.*)^{indent_pattern}(?:{dotted_pattern}|{plain_pattern})(.*)",
        1,
    )


def dot_prefix(line: Column) -> Column:
    """Return the text before the line's first middle dot, or null if it has none."""
    return F.when(line.contains(MIDDLE_DOT), F.substring_index(line, MIDDLE_DOT, 1))


def prefix_city(line: Column, cities: Sequence[str]) -> Column:
    """Return the full text before the first middle dot if it contains a city, else null. 南京市 stays distinct from 南京."""
    prefix = dot_prefix(line)
    return F.when(prefix.rlike(alternation_pattern(cities)), prefix)


def line_city(line: Column, cities: Sequence[str]) -> Column:
    """Extract the city from a location line's prefix, falling back to the first matching entry in ``cities``."""
    city_matches = (F.when(line.contains(city), city) for city in cities)
    return F.coalesce(prefix_city(line, cities), *city_matches, F.lit(UNKNOWN_CITY))


def line_district(line: Column, cities: Sequence[str]) -> Column:
    """Extract the district from a ``city·district·area`` line. Return null for other formats or an empty district."""
    district = F.when(
        prefix_city(line, cities).isNotNull(),
        strip(F.split_part(line, F.lit(MIDDLE_DOT), F.lit(2))),
    )
    return F.nullif(district, F.lit(""))
