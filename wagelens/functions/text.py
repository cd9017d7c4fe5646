"""Unicode-aware text helpers shared by the card parsers."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

SPACES_PATTERN = r"\p{IsWhite_Space}*+"
DIGIT_PATTERN = "[0-9０-９]"
# Matches a full digit sequence. It never starts mid-sequence or backtracks, so searches run in linear time.
NUMBER_PATTERN = f"{DIGIT_PATTERN}(?<!{DIGIT_PATTERN}{DIGIT_PATTERN}){DIGIT_PATTERN}*+"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def stripped_lines(text: Column) -> Column:
    """Split the text on line feeds and trim each line."""
    return F.transform(F.split(text, "\n"), strip)


def to_number(digits: Column) -> Column:
    """Parse ASCII or full-width digits as a double to avoid integer overflow. Return null for an empty string."""
    return F.translate(
        F.nullif(digits, F.lit("")), "０１２３４５６７８９", "0123456789"
    ).cast("double")


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Return whether the text contains at least one of the words."""
    return reduce(operator.or_, (text.contains(word) for word in words), F.lit(False))


def alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words literally, or never matches if ``words`` is empty."""
    alternatives = "|".join(map(re.escape, words))
    return f"(?:{alternatives})" if alternatives else "(?!)"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text, used as a compact key to avoid shuffling or storing full card text."""
    return F.unhex(F.sha2(text, 256))


def substrings(text: Column, lengths: Iterable[int]) -> Column:
    """Return all character n-grams of the given lengths, including overlapping ones."""
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in lengths
    ]
    return F.concat(F.array().cast("array<string>"), *ngrams)
