"""Parse dates in common formats, and render other dates in the same format.

Dates are parsed day-first, unless they start with a year or month name, or are only valid as month-first.
Slash-separated dates are parsed month-first whenever possible.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = f"(?:{'|'.join(MONTHS)})"
_NUMBER = "[0-9]{1,2}"
PATTERN = "|".join(
    (
        f"{_YEAR}[-/.]{_NUMBER}[-/.]{_NUMBER}",
        f"{_NUMBER}[-/.]{_NUMBER}[-/.]{_YEAR}",
        f"{_YEAR}年{_NUMBER}月{_NUMBER}",
        f"{_NUMBER} {_MONTH} {_YEAR}",
        f"{_MONTH} {_NUMBER},? {_YEAR}",
    )
)
_FIELD = re.compile("[0-9]+|[A-Za-z]+")


def to_iso_date(date_str: str) -> str:
    """Convert a ``PATTERN`` match to ``YYYY-MM-DD``, or return an empty string if the date is invalid."""
    fields = _FIELD.findall(date_str)
    values = (
        MONTHS.index(field) + 1 if field in MONTHS else int(field) for field in fields
    )
    try:
        return date(**dict(zip(_field_order(date_str), values))).isoformat()
    except ValueError:
        return ""


def format_like(template: str, new_date: date) -> str:
    """Format ``new_date`` with the field order, separators and padding of ``template``, a ``PATTERN`` match."""
    values = (getattr(new_date, field_name) for field_name in _field_order(template))
    has_month_name = any(month in template for month in MONTHS)

    def replace_field(match: re.Match) -> str:
        value = next(values)
        return (
            MONTHS[value - 1]
            if match[0] in MONTHS
            else str(value).zfill(0 if has_month_name else len(match[0]))
        )

    return _FIELD.sub(replace_field, template)


def days_with_same_ambiguity(ref_date: date) -> list[date]:
    """Return the dates in the same year that have the same day/month ambiguity (day <= 12 or not) as ``ref_date``."""
    candidates = (date(ref_date.year, 1, 1) + timedelta(n) for n in range(366))
    return [
        other
        for other in candidates
        if other.year == ref_date.year and (other.day > 12) == (ref_date.day > 12)
    ]


def _field_order(date_str: str) -> tuple[str, str, str]:
    first, second, _ = _FIELD.findall(date_str)
    if re.fullmatch(_YEAR, first):
        return "year", "month", "day"
    if (
        first in MONTHS
        or (second.isdigit() and int(second) > 12)
        or ("/" in date_str and int(first) <= 12)
    ):
        return "month", "day", "year"
    return "day", "month", "year"
