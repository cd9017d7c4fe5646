"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much text.

All logic uses built-in row-level expressions, so the operator needs no shuffle or Python UDF, and takes
``O(n log n)`` time for a text of ``n`` words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import documents
from wagelens.llm.documents import let

# Lowercase phrases from legal notices, consent banners and common page elements.
BOILERPLATE = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "版权所有",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "click here",
    "skip to content",
    "subscribe to our newsletter",
    "add to cart",
)

_MENU_SEPARATORS = ("|", "•", "·", "›", "→", " > ", " / ")
_NOISY_PUNCTUATION = r"[#*$%&<>!?=~^_{}\\]"
_SENTENCE_END = r"[.!?…؟।][\"'”’»)\]]*+(?:\s|$)|[。！？]"
_SYMBOLS = r"[#*$%&|<>]"

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "lost_share",
    "kept",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # A line with three or more delimited items is a menu if their average length is at most this.
    menu_item_chars: int = 30
    # A line up to this length is boilerplate if it contains one of the phrases. Longer lines are treated as prose.
    boilerplate_chars: int = 160
    boilerplate: tuple[str, ...] = BOILERPLATE
    # A line fails on punctuation if it has no sentence end, or if three or more noisy marks exceed this fraction of it.
    max_loud_share: float = 0.15
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return every row with failing lines removed from ``text``, plus quality metrics and a ``kept`` flag.

    The metrics describe the input text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words inside windows that
    occur more than once). ``base_failed`` flags a text that is too short or too repetitive. Any other text is kept
    unless ``lost_share``, the fraction of its characters in removed lines, is too high. Blank lines are never removed.

    A null text stays null and, like an empty one, has all-zero metrics and is not kept. Texts are never truncated.
    Rows are evaluated independently, so null ids and duplicate rows need no special handling. Empty input returns
    empty output. Other columns pass through unless their name collides with a result column.
    """
    text = documents.text_or_empty()
    # Use a generator so that predicate pushdown does not duplicate these expressions in later filters.
    with_metrics = documents.standardize_columns(docs).select(
        "*", F.inline(F.array(_compute_text_metrics(text, rules)))
    )
    evaluated = with_metrics.select(
        "*", F.inline(F.array(_apply_line_rules(text, rules)))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    results = {
        "text": F.when(F.col("text").isNotNull(), F.col("cleaned")),
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
    }
    return documents.restore_columns(
        evaluated.withColumns(results), docs, RESULT_COLUMNS
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``navigation``, ``boilerplate`` and ``punctuation`` that a line fails, or null."""
    length = F.length(line)
    # Plain string checks short-circuit the much slower regexes for most lines.
    has_sentence_end = line.endswith(".") | line.rlike(_SENTENCE_END)
    is_menu = reduce(or_, map(line.contains, _MENU_SEPARATORS)) & let(
        F.regexp_count(line, F.lit("|".join(map(re.escape, _MENU_SEPARATORS)))).cast(
            "long"
        )
        + 1,
        lambda n_items: (n_items >= 3) & (length <= rules.menu_item_chars * n_items),
    )
    phrases = "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
    is_noisy = let(
        _count_chars(line, _NOISY_PUNCTUATION),
        lambda n_marks: (n_marks >= 3) & (n_marks > rules.max_loud_share * length),
    )
    return (
        F.when(~line.rlike(documents.WORD_PATTERN), F.lit(None))
        .when(is_menu, "navigation")
        .when(
            (length <= rules.boilerplate_chars) & line.rlike(f"(?iu){phrases}"),
            "boilerplate",
        )
        .when(~has_sentence_end | is_noisy, "punctuation")
    )


def _apply_line_rules(text: Column, rules: QualityRules) -> Column:
    def summarize_lines(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return (
                F.size(F.filter(lines, lambda line: line.rule == rule))
                .cast("long")
                .alias(f"n_{rule}_lines")
            )

        n_removed_chars = F.length(
            F.array_join(F.filter(lines, lambda line: line.rule.isNotNull()).text, "")
        )
        return F.struct(
            F.array_join(
                F.filter(lines, lambda line: line.rule.isNull()).text, "\n"
            ).alias("cleaned"),
            *map(count_failures, ("navigation", "boilerplate", "punctuation")),
            (
                n_removed_chars
                / F.greatest(F.length(text) - F.size(lines) + 1, F.lit(1))
            ).alias("lost_share"),
        )

    def evaluate_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("rule")
        )

    return let(F.transform(F.split(text, "\n"), evaluate_line), summarize_lines)


def _compute_text_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(documents.WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_chars(text, _SYMBOLS),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(documents.words(text), build_metrics)


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words in repeated windows. A hash check rules out most texts; the rest sort and compare windows."""
    n_windows = F.size(words) - window_size + 1
    starts = F.sequence(F.lit(1), n_windows)

    def get_window(start: Column) -> Column:
        return F.array_join(F.slice(words, start, window_size), " ")

    def find_repeated_starts(windows: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(windows, i - 1).window) | (
                entry.window == F.get(windows, i + 1).window
            )

        return F.sort_array(F.filter(windows, has_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(window_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        starts,
        lambda start: F.struct(get_window(start).alias("window"), start.alias("start")),
    )
    return (
        F.when(n_windows < 2, 0)
        .when(
            F.size(F.array_distinct(_window_hashes(words, window_size)))
            == F.size(words),
            0,
        )
        .otherwise(
            let(let(F.sort_array(windows), find_repeated_starts), count_covered_words)
        )
    )


def _window_hashes(words: Column, window_size: int) -> Column:
    """Hash the window starting at each word by repeatedly combining the hashes of two shorter windows."""

    def combine_hashes(shift: int, prev_hashes: Column) -> Column:
        return F.zip_with(
            prev_hashes,
            F.slice(prev_hashes, shift + 1, F.size(prev_hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes, covered = words, 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = let(hashes, partial(combine_hashes, step))
        covered = covered + step
    return hashes


def _count_chars(text: Column, char_class: str) -> Column:
    """Count the characters that match a regex character class, which must be ASCII-only."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, char_class, ""))
