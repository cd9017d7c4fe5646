"""Match postings against a user-supplied skill dictionary and city list.

Both are tables, so their size is checked before use. A small table is inlined into the query plan, which avoids a
shuffle. A large one stays distributed: texts are exploded into n-grams of its term lengths and joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wagelens.functions import location
from wagelens.functions.skills import build_search_text
from wagelens.functions.text import contains_any, strip, stripped_lines, substrings
from wagelens.operators.lookup import LookupTable
from wagelens.operators.parsing import with_city, with_computed
from wagelens.sources.schemas import get_posting_key
from wagelens.vocabulary import COMPANY_KEYWORDS, UNKNOWN_CITY, CleaningRules

# Maximum number of entries to inline into a query plan. Each adds one substring search per text.
INLINE_ENTRIES = 500


def normalise_terms(skill_terms: DataFrame) -> DataFrame:
    """Strip and lowercase the dictionary terms, and drop blank or incomplete entries."""
    entries = skill_terms.select("skill", F.lower(strip(F.col("term"))).alias("term"))
    return entries.filter(F.col("skill").isNotNull() & (F.col("term") != ""))


def posting_skills(cleaned: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return each posting's key and ``avg_salary``, with a sorted array of the dictionary ``skills`` it mentions."""
    base_cols = [*get_posting_key(cleaned), "avg_salary"]
    terms = normalise_terms(skill_terms)
    texts = with_computed(
        cleaned, text=build_search_text(F.col("title"), F.col("raw_text"))
    ).select(*base_cols, "text")
    null_skill = F.lit(None).cast("string")
    entries = _collect_if_small(terms)
    if entries is None:
        skill_sets = (
            find_terms(texts, terms.distinct())
            .groupBy(*base_cols)
            .agg(F.collect_set("skill").alias("skills"))
        )
        matched = cleaned.select(*base_cols).join(skill_sets, base_cols, "left")
    else:
        mentions = (
            F.when(F.col("text").contains(term), skill)
            for skill, term in _drop_redundant_terms(entries)
        )
        matched = texts.withColumn(
            "skills",
            F.array_except(F.array(null_skill, *mentions), F.array(null_skill)),
        )
    return matched.select(
        *base_cols, F.sort_array(F.coalesce("skills", F.array())).alias("skills")
    )


def with_dictionary_city(
    postings: DataFrame,
    city_names: DataFrame,
    company_words: Sequence[str] = COMPANY_KEYWORDS,
) -> DataFrame:
    """Resolve ``city`` against ``city_names`` using the standard bottom-up rule. Lower IDs take priority."""
    names = city_names.filter(F.col("city") != "").select(
        F.col("city").alias("term"), "city_id"
    )
    entries = _collect_if_small(names)
    if entries is None:
        return _with_joined_city(
            postings,
            names.groupBy("term").agg(F.min("city_id").alias("city_id")),
            company_words,
        )
    cities = dict.fromkeys(
        row.term for row in sorted(entries, key=lambda row: row.city_id)
    )
    return with_city(
        postings, CleaningRules(tuple(cities), tuple(company_words)), "city"
    )


def find_terms(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each row of ``texts`` to the ``entries`` whose ``term`` occurs in its ``text``, and drop that column.

    The cost scales with the number of distinct term lengths, not with the number of terms.
    """
    lookup = LookupTable.of(entries, ["term"])
    lengths = sorted(lookup.table.agg(F.collect_set(F.length("term"))).first()[0])
    passthrough_cols = [name for name in texts.columns if name != "text"]
    ngrams = texts.select(
        *passthrough_cols,
        F.explode(F.array_distinct(substrings(F.col("text"), lengths))).alias("term"),
    )
    return lookup.join(ngrams, passthrough_cols)


def _collect_if_small(entries: DataFrame) -> list[Row] | None:
    """Collect all rows if there are few enough to inline into a query plan, otherwise return ``None``."""
    rows = entries.take(INLINE_ENTRIES + 1)
    return rows if len(rows) <= INLINE_ENTRIES else None


def _drop_redundant_terms(entries: list[Row]) -> list[Row]:
    """Deduplicate entries and drop terms that contain a shorter term for the same skill, such as MySQL for SQL."""
    return [
        entry
        for entry in dict.fromkeys(entries)
        if not any(
            other.skill == entry.skill and other != entry and other.term in entry.term
            for other in entries
        )
    ]


def _with_joined_city(
    postings: DataFrame, names: DataFrame, company_words: Sequence[str]
) -> DataFrame:
    key = list(get_posting_key(postings))
    line = F.col("text")
    prefix = F.col("prefix")
    term = F.col("term")
    lines = postings.select(
        *key, F.posexplode(stripped_lines(F.col("raw_text"))).alias("line_no", "text")
    )
    lines = lines.withColumns(
        {
            "prefix": location.dot_prefix(line),
            "is_company": contains_any(line, company_words),
        }
    )
    in_prefix = F.coalesce(prefix.contains(term), F.lit(False))
    priority = F.struct(-F.col("line_no"), ~in_prefix, "city_id")
    cities = (
        find_terms(lines, names)
        .filter(in_prefix | ~F.col("is_company"))
        .groupBy(*key)
        .agg(
            F.min_by(F.when(in_prefix, prefix).otherwise(term), priority).alias("city")
        )
    )
    return postings.drop("city").join(cities, key, "left").fillna(UNKNOWN_CITY, "city")
