"""Skill flags: one 0/1 column per skill, named ``has_<skill>``."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.vocabulary import NO_SKILLS, SKILLS

FLAG_PREFIX = "has_"
_SKILL_METADATA_KEY = "skill"


def flag_column(skill: str) -> str:
    """Return the name of a skill's flag column, such as ``has_machine_learning``."""
    return FLAG_PREFIX + re.sub(r"[\s.`]", "_", skill.lower())


def get_skill_columns(schema: StructType) -> dict[str, str]:
    """Map each flag column to its skill name, in schema order.

    Reports and the model discover skills from the schema, so they use the skill list the table was cleaned with.
    """
    default_skills = {flag_column(skill): skill for skill in SKILLS}
    return {
        field.name: field.metadata.get(_SKILL_METADATA_KEY)
        or default_skills.get(field.name, field.name.removeprefix(FLAG_PREFIX))
        for field in schema
        if field.name.startswith(FLAG_PREFIX)
    }


def build_search_text(title: Column, card_text: Column) -> Column:
    """Concatenate and lowercase the title and card text. If either is null, the result is null and matches no skills."""
    return F.lower(F.concat(title, F.lit(" "), card_text))


def skill_flags(search_text: Column, skills: Sequence[str]) -> list[Column]:
    """Build one flag column per skill, storing the original skill name in the column metadata.

    Uses substring matching because Chinese text has no word boundaries: MySQL matches SQL and JavaScript matches Java.
    """
    if len(set(map(flag_column, skills))) < len(skills):
        raise ValueError(
            f"two of these skills would share a flag column: {', '.join(skills)}"
        )
    return [
        F.when(search_text.contains(skill.lower()), 1)
        .otherwise(0)
        .alias(flag_column(skill), metadata={_SKILL_METADATA_KEY: skill})
        for skill in skills
    ]


def has_skill(skills: Column, skill: str) -> Column:
    """Return 1 if a candidate's skills array contains an exact match for the skill, else 0."""
    return F.when(F.array_contains(skills, skill), 1).otherwise(0)


def skill_tags(skills_by_flag: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the flagged skills, or a placeholder if no flag is set."""
    tags = F.concat_ws(
        ",",
        *(F.when(F.col(flag) == 1, skill) for flag, skill in skills_by_flag.items()),
    )
    return F.coalesce(F.nullif(tags, F.lit("")), F.lit(NO_SKILLS))


def skill_set(flag_cols: Sequence[str]) -> Column:
    """Return the indices of the flag columns that are set, in ascending order."""
    indices = (
        F.when(F.col(flag) == 1, index).otherwise(-1)
        for index, flag in enumerate(flag_cols)
    )
    return F.array_remove(F.array(F.lit(-1), *indices), -1)


def small_subsets(skills: Column) -> Column:
    """Return all subsets of a skill set with at most two elements, each in ascending order."""

    def build_subsets_from(first: Column, index: Column) -> Column:
        pairs = F.transform(
            F.slice(skills, index + 2, F.size(skills)),
            lambda second: F.array(first, second),
        )
        return F.array_append(pairs, F.array(first))

    return F.array_append(
        F.flatten(F.transform(skills, build_subsets_from)), F.slice(skills, 1, 0)
    )
