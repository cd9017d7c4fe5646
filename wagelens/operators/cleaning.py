"""Parse and filter raw postings into the cleaned table used by every report and the model."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wagelens.functions.skills import flag_column
from wagelens.operators import parsing
from wagelens.sources.schemas import POSTING_FIELDS, require_columns
from wagelens.vocabulary import DEFAULT_RULES, CleaningRules

PARSED_COLUMNS = (
    "real_city",
    "city_clean",
    *parsing.PAY_COLUMNS,
    "exp_years",
    "degree_value",
)


def in_pay_band(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether ``avg_salary`` is strictly inside the pay band, or null if it is null."""
    return (F.col("avg_salary") > rules.pay_floor) & (
        F.col("avg_salary") < rules.pay_ceiling
    )


def parse_postings(
    postings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Give every raw posting the columns of the cleaned table, whatever its pay."""
    require_columns(postings, POSTING_FIELDS, "raw postings")
    return _parse_cards(parsing.with_pay(postings), postings.columns, rules)


def clean(
    postings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    observation: Observation | None = None,
) -> DataFrame:
    """Parse raw postings and keep those inside the pay band. Duplicates are preserved.

    Columns other than the four posting fields, such as the key, pass through and come first. The city hint
    from capture is overwritten. ``observation`` collects the ``loaded``, ``parsed`` and ``kept`` row counts
    during the first action on the result, without an extra pass.
    """
    require_columns(postings, POSTING_FIELDS, "raw postings")
    pay_df = parsing.with_pay(postings)
    is_in_band = in_pay_band(rules)
    if observation is not None:
        counts = {
            "loaded": F.count("*"),
            "parsed": F.count("avg_salary"),
            "kept": F.count_if(is_in_band),
        }
        pay_df = pay_df.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
    return _parse_cards(pay_df.filter(is_in_band), postings.columns, rules)


def get_cleaning_rules(cleaned: DataFrame) -> CleaningRules:
    """Return the rules used to clean these postings, from schema metadata that is persisted with the table."""
    rules_json = cleaned.schema["avg_salary"].metadata.get("rules")
    return CleaningRules(**json.loads(rules_json)) if rules_json else DEFAULT_RULES


def _parse_cards(
    pay_df: DataFrame, input_cols: list[str], rules: CleaningRules
) -> DataFrame:
    cleaned_cols = [*POSTING_FIELDS, *PARSED_COLUMNS, *map(flag_column, rules.skills)]
    city = F.col("city_clean")
    parsed = parsing.with_card_details(pay_df, rules).withColumns(
        {"city": city, "real_city": city}
    )
    if rules != DEFAULT_RULES:
        parsed = parsed.withMetadata("avg_salary", {"rules": json.dumps(asdict(rules))})
    return parsed.select(
        *(name for name in input_cols if name not in cleaned_cols), *cleaned_cols
    )
