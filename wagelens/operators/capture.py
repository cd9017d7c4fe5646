"""Extract raw postings from captured page elements.

The data can be heavily skewed by page, run or card text: a run may never stop, and a sponsored card appears on
every page. This module therefore avoids window functions over those keys and only uses aggregations, where
partial aggregation reduces each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.cards import card_title, has_card_class, looks_like_card
from wagelens.functions.location import city_hint
from wagelens.operators.lookup import LookupTable
from wagelens.operators.ordering import top_n_per_group
from wagelens.operators.parsing import with_repaired_salary
from wagelens.sources.schemas import POSTING_FIELDS

# The number of postings at which a capture run stops.
DEFAULT_TARGET = 300


def find_card_observations(elements: DataFrame) -> DataFrame:
    """Return the elements that are job cards, with ``found_by``. Duplicate input rows are preserved.

    If the list of pages with no card CSS class can be broadcast, a single scan of the texts is enough.
    Otherwise, elements with the class bypass the shuffle join, as they are cards regardless of the rest of the page.
    """
    has_class = has_card_class(F.col("css_class"))
    is_card_like = looks_like_card(F.col("tag"), F.col("text"))
    pages = elements.groupBy("page_id").agg((~F.max(has_class)).alias("is_unmarked"))
    unmarked_pages = LookupTable.of(pages.filter("is_unmarked"), ["page_id"])
    if unmarked_pages.can_broadcast:
        cards = unmarked_pages.join(elements, ["element_id"], "left").filter(
            has_class | (F.col("is_unmarked") & is_card_like)
        )
    else:
        fallback = unmarked_pages.join(elements, ["element_id"], "left_semi").filter(
            ~has_class & is_card_like
        )
        cards = elements.filter(has_class).unionByName(fallback)
    return cards.select(
        *elements.columns,
        F.when(has_class, "class").otherwise("fallback").alias("found_by"),
    )


def filter_valid_observations(elements: DataFrame) -> DataFrame:
    """Return the card observations that have a ``raw_text`` and a repairable ``salary``."""
    cards = find_card_observations(elements).withColumnRenamed("text", "raw_text")
    return with_repaired_salary(cards).filter(
        F.col("raw_text").isNotNull() & F.col("salary").isNotNull()
    )


def select_cards(elements: DataFrame) -> DataFrame:
    """Return the job cards on each page, with duplicate rows removed."""
    cards = find_card_observations(elements)
    return cards.select(
        "element_id", "run_id", "page_id", "text", "ocr_salary", "found_by"
    ).distinct()


def extract_valid_cards(elements: DataFrame) -> DataFrame:
    """Convert each valid card to a raw posting, without deduplicating on card text."""
    id_cols = ("element_id", "run_id", "page_id")
    return _as_postings(
        filter_valid_observations(elements)
        .select(*id_cols, "salary", "raw_text")
        .distinct(),
        id_cols,
    )


def deduplicate_postings(
    elements: DataFrame, group_cols: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one raw posting per card text, overall or per ``group_cols``, from its first valid observation.

    ``keep`` lists additional columns to take from that observation.
    """
    first = F.min(F.struct("element_id", "salary", *keep)).alias("first")
    # This is a sort-based aggregation; a leading hash avoids comparing long, similar texts during the sort.
    grouped = filter_valid_observations(elements).groupBy(
        F.xxhash64("raw_text", *group_cols), "raw_text", *group_cols
    )
    return _as_postings(
        grouped.agg(first).select(*group_cols, "first.*", "raw_text"),
        (*group_cols, "element_id", *keep),
    )


def take_first_postings(
    elements: DataFrame, target: int = DEFAULT_TARGET, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``target`` distinct postings in capture order, overall or per group, with ``record_no``."""
    numbered = top_n_per_group(
        deduplicate_postings(elements, group_cols),
        target,
        ["element_id"],
        group_cols,
        "record_no",
    )
    return numbered.select(*group_cols, "record_no", "element_id", *POSTING_FIELDS)


def _as_postings(cards: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    card_text = F.col("raw_text")
    return cards.withColumns(
        {"title": card_title(card_text), "city": city_hint(card_text)}
    ).select(*leading_cols, *POSTING_FIELDS)
