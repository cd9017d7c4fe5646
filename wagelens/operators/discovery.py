"""Propose skill dictionary entries: frequent terms associated with higher or lower pay."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens import vocabulary
from wagelens.functions.text import (
    contains_any,
    alternation_pattern,
    strip,
    text_digest,
)
from wagelens.operators import segmentation
from wagelens.operators.dictionaries import find_terms, normalise_terms
from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import with_rank
from wagelens.sources.scratch import materialize

# A run of Chinese characters, or a Latin word such as node.js or c++.
_TEXT_RUN_PATTERN = r"\p{IsHan}++|[a-z][a-z0-9]*+(?:\.[a-z0-9]++)*+[+#]*+"

# Seniority and role keywords, plus the title suffixes for "-ist" and "clerk". 会员 ("member") is not a role.
_TITLE_STOPWORD_PATTERN = rf"{alternation_pattern(vocabulary.SENIORITY_KEYWORDS + vocabulary.ROLE_KEYWORDS)}|(?:师|(?<!会)员)(?!\p{{IsHan}})"
_NON_SKILL_TERMS = (
    *vocabulary.CITIES,
    *vocabulary.COMPANY_KEYWORDS,
    *vocabulary.DEGREE_LABELS.values(),
    *vocabulary.SCHOOL_LEVELS,
    *vocabulary.GRADUATE_KEYWORDS,
)

_SEGMENT_COLUMNS = ["city_clean", "degree_value", "exp_years"]


def propose_terms(
    cleaned: DataFrame,
    skill_terms: DataFrame,
    min_share: float = 0.001,
    min_cards: int = 5,
    min_score: float = 3.0,
) -> DataFrame:
    """Return frequent terms that are missing from the dictionary and have a statistically significant pay premium.

    ``premium`` compares cards with and without the term after subtracting the mean pay for their city, degree and
    experience, so a term does not score just for being common in senior roles. ``z_score`` is the premium divided by
    its standard error, and its absolute value must reach ``min_score``; ``rank_no`` orders by descending z-score.
    Duplicate cards are not independent samples and count once. Terms found mostly in a card's last two lines are
    employers and locations, and are excluded, as are school levels and the seniority and role words in job titles.
    """
    cards, market_stats = _deduplicate_cards(cleaned)
    n_total = market_stats["n_cards"]
    min_count = max(min_cards, math.ceil(min_share * market_stats["n_cards"]))
    n_with_term = F.col("n_cards")
    term_stats = materialize(
        _extract_card_terms(cards, n_total, min_count)
        .groupBy("term")
        .agg(
            F.count("*").alias("n_cards"),
            F.count_if("in_footer").alias("n_footers"),
            F.avg("pay").alias("mean_pay"),
            F.sum("excess").alias("excess"),
        )
        .filter(
            (n_with_term >= min_count)
            & (n_with_term < n_total)
            & (2 * F.col("n_footers") < n_with_term)
        )
    )
    # Pay residuals sum to zero, so the total for cards without a term is the negative of that for cards with it.
    inverse_count_sum = 1 / n_with_term + 1 / (n_total - n_with_term)
    premium = F.col("excess") * inverse_count_sum
    scored = _exclude_known_terms(term_stats, skill_terms).select(
        "term",
        n_with_term,
        (n_with_term / n_total).alias("card_share"),
        "mean_pay",
        premium.alias("premium"),
        F.try_divide(
            premium, F.sqrt(inverse_count_sum) * (market_stats["spread"] or 0.0)
        ).alias("z_score"),
    )
    return with_rank(
        scored.filter(F.abs("z_score") >= min_score), [F.desc("z_score"), "term"]
    )


def _extract_text_runs(text: Column) -> Column:
    without_stopwords = F.regexp_replace(F.lower(text), _TITLE_STOPWORD_PATTERN, " ")
    return F.array_distinct(
        F.regexp_extract_all(without_stopwords, F.lit(_TEXT_RUN_PATTERN), 0)
    )


def _deduplicate_cards(cleaned: DataFrame) -> tuple[DataFrame, dict]:
    """Return distinct cards with their text runs, ``pay`` and ``excess`` over the segment mean, plus overall stats."""
    text = F.col("text")
    footer = F.substring_index(strip(text), "\n", -2)
    cards = materialize(
        cleaned.groupBy(
            *_SEGMENT_COLUMNS, F.concat_ws("\n", "title", "raw_text").alias("text")
        )
        .agg(F.avg("avg_salary").alias("pay"))
        .withColumns(
            {
                "card_id": text_digest(text),
                "stretches": _extract_text_runs(text),
                "footer": _extract_text_runs(footer),
            }
        )
        .drop("text")
    )
    segment_means = LookupTable.of(
        cards.groupBy(*_SEGMENT_COLUMNS).agg(F.avg("pay").alias("usual_pay")),
        _SEGMENT_COLUMNS,
    )
    residuals = segment_means.join(cards, ["card_id"]).withColumn(
        "excess", F.round(F.col("pay") - F.col("usual_pay"))
    )
    market_stats = residuals.agg(
        F.count("*").alias("n_cards"), F.stddev_pop("excess").alias("spread")
    ).first()
    return residuals, market_stats.asDict()


def _extract_card_terms(cards: DataFrame, n_cards: int, min_count: int) -> DataFrame:
    """Return one row per card and ``term``, covering the card's Latin words and the Chinese words it contains.

    A Chinese word must occur at least ``min_count`` times in the segmentation output. It is then matched as a
    substring, even inside a longer word, to be consistent with dictionary matching.
    """
    card_runs = cards.withColumn("run", F.explode("stretches")).select(
        "card_id",
        "pay",
        "excess",
        "run",
        F.array_contains("footer", F.col("run")).alias("in_footer"),
    )
    is_latin = F.ascii("run") <= ord("z")
    run_counts = (
        card_runs.filter(~is_latin).groupBy("run").agg(F.count("*").alias("weight"))
    )
    runs = materialize(run_counts.withColumn("run_id", text_digest(F.col("run"))))
    segmented = runs.join(
        segmentation.segment(runs, segmentation.learn_words(runs, n_cards, min_count)),
        "run_id",
    )
    word_counts = (
        segmented.select("weight", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("weight").alias("n"))
    )
    occurrences = segmentation.find_occurrences(
        runs, word_counts.filter(F.col("n") >= min_count).select("word")
    )
    words_by_run = occurrences.groupBy("run_id").agg(
        F.collect_set("word").alias("words")
    )
    word_lookup = LookupTable.of(
        runs.join(words_by_run, "run_id").select("run", "words"), ["run"]
    )
    return (
        word_lookup.join(card_runs, ["card_id"], "left")
        .withColumn(
            "term",
            F.explode(F.when(is_latin, F.array("run")).otherwise(F.col("words"))),
        )
        .groupBy("card_id", "pay", "excess", "term")
        .agg(F.min("in_footer").alias("in_footer"))
    )


def _exclude_known_terms(candidates: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Drop candidates that the dictionary already matches, components of its terms, and non-skill words."""
    terms = normalise_terms(skill_terms).select("term").distinct()
    matched = find_terms(
        candidates.select(F.col("term").alias("word"), F.col("term").alias("text")),
        terms,
    ).select("word")
    known_terms = terms.select(
        F.explode(_extract_text_runs(F.col("term"))).alias("term")
    ).union(matched)
    return candidates.filter(~contains_any(F.col("term"), _NON_SKILL_TERMS)).join(
        known_terms, "term", "left_anti"
    )
