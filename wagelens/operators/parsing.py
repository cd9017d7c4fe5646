"""Add parsed columns to postings. No step requires a shuffle, so all of them support streaming input.

Expensive intermediate results, such as regex matches, are projected into temporary columns before use.
Spark then evaluates each once per row, or prunes it if nothing downstream depends on it.

Building the expressions takes thousands of JVM calls, so each parser caches its steps. Streaming queries
would otherwise incur that cost in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions import location, requirements, salary, skills
from wagelens.functions.text import to_number
from wagelens.vocabulary import DEFAULT_RULES, SKILLS, CleaningRules

PAY_COLUMNS = ("min_salary", "max_salary", "avg_salary")

# Ordered projections of aliased columns. Each may reference columns added by earlier projections.
Steps = list[list[Column]]


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in later filters.

    Predicate pushdown substitutes a column's expression for every reference to it, which would run a parser
    dozens of times per row. Spark does not do this for generator output, so the columns are produced by a
    single-element ``inline``. Filters on other columns are still pushed down to the scan.
    """
    return _apply_steps(rows, [_evaluate_once(**columns)], list(columns))


def with_pay(postings: DataFrame, source: str = "salary") -> DataFrame:
    """Add monthly ``min_salary``, ``max_salary`` and ``avg_salary`` in yuan, and the text's ``salary_form``."""
    return _apply_steps(
        postings,
        _pay_steps(source),
        [*PAY_COLUMNS, "salary_form"],
        "_first",
        "_second",
        "_left",
        "_right",
    )


def with_repaired_salary(
    rows: DataFrame, source: str = "ocr_salary", target: str = "salary"
) -> DataFrame:
    """Add the salary text with OCR noise removed and any missing hyphen restored, or null if it is unusable."""
    return _apply_steps(
        rows,
        _repair_steps(source, target),
        [target],
        "_text",
        "_intact",
        "_digits",
        "_value",
    )


def with_city(
    postings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    target: str = "city_clean",
) -> DataFrame:
    """Add the city, found by scanning the card's lines from last to first."""
    return _apply_steps(postings, _city_steps(rules, target), [target], "_line")


def with_district(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``city_clean`` and the ``district`` that follows it on the same line, if any."""
    district = _evaluate_once(
        district=location.line_district(F.col("_line"), rules.cities)
    )
    return _apply_steps(
        postings,
        [*_city_steps(rules, "city_clean"), district],
        ["city_clean", "district"],
        "_line",
    )


def with_experience(postings: DataFrame) -> DataFrame:
    """Add ``exp_years``, the required years of experience parsed from the card."""
    return _apply_steps(postings, _experience_steps(), ["exp_years"], "_span")


def with_degree(postings: DataFrame) -> DataFrame:
    """Add ``degree_value``, the code of the required degree parsed from the card."""
    return _apply_steps(postings, _degree_steps(), ["degree_value"])


def with_skill_flags(postings: DataFrame, names: Sequence[str] = SKILLS) -> DataFrame:
    """Add one flag per skill, indicating whether the title or card mentions it."""
    return _apply_steps(
        postings,
        _skill_steps(tuple(names)),
        list(map(skills.flag_column, names)),
        "_searched",
    )


def with_card_details(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add city, experience, degree and skill flags, merging the parsers' steps into shared projections."""
    parsers = (
        _city_steps(rules, "city_clean"),
        _experience_steps(),
        _degree_steps(),
        _skill_steps(rules.skills),
    )
    steps = [list(chain(*level)) for level in zip_longest(*parsers, fillvalue=[])]
    output_cols = [
        "city_clean",
        "exp_years",
        "degree_value",
        *map(skills.flag_column, rules.skills),
    ]
    return _apply_steps(postings, steps, output_cols, "_line", "_span", "_searched")


def _apply_steps(
    rows: DataFrame, steps: Steps, output_cols: Sequence[str], *temp_cols: str
) -> DataFrame:
    rows = rows.drop(*output_cols)
    for step in steps:
        rows = rows.select("*", *step)
    return rows.drop(*temp_cols)


def _alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _evaluate_once(**columns: Column) -> list[Column]:
    return [F.inline(F.array(F.struct(*_alias_columns(**columns))))]


@cache
def _pay_steps(source: str) -> Steps:
    text = F.col(source)
    first = F.col("_first")
    second = F.col("_second")
    left, right = salary.pay_bounds(first, second)
    pay = salary.pay_columns(F.col("_left"), F.col("_right"))
    return [
        _alias_columns(
            _first=salary.extract_first_number(text),
            _second=salary.extract_second_number(text),
        ),
        _evaluate_once(_left=left, _right=right),
        _alias_columns(**pay, salary_form=salary.salary_form(text, first, second)),
    ]


@cache
def _repair_steps(source: str, target: str) -> Steps:
    text = F.col("_text")
    intact_range = F.col("_intact")
    digits = F.col("_digits")
    return [
        _alias_columns(_text=salary.remove_ocr_noise(F.col(source))),
        _alias_columns(_intact=salary.extract_range(text)),
        _alias_columns(
            _digits=F.when(intact_range.isNull(), salary.leading_thousands(text))
        ),
        _alias_columns(_value=to_number(digits)),
        _evaluate_once(
            **{
                target: F.coalesce(
                    intact_range, salary.restore_hyphen(text, digits, F.col("_value"))
                )
            }
        ),
    ]


@cache
def _city_steps(rules: CleaningRules, target: str) -> Steps:
    return [
        _alias_columns(
            _line=location.location_line(
                F.col("raw_text"), rules.cities, rules.company_words
            )
        ),
        _alias_columns(**{target: location.line_city(F.col("_line"), rules.cities)}),
    ]


@cache
def _experience_steps() -> Steps:
    return [
        _alias_columns(_span=requirements.experience_range(F.col("raw_text"))),
        _alias_columns(exp_years=requirements.range_midpoint(F.col("_span"))),
    ]


@cache
def _degree_steps() -> Steps:
    return [
        _alias_columns(degree_value=requirements.required_degree(F.col("raw_text")))
    ]


@cache
def _skill_steps(names: tuple[str, ...]) -> Steps:
    return [
        _alias_columns(
            _searched=skills.build_search_text(F.col("title"), F.col("raw_text"))
        ),
        skills.skill_flags(F.col("_searched"), names),
    ]
