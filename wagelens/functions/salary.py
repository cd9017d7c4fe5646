"""Parse monthly salaries from noisy text.

There are intentionally two rule sets. The capture stage *repairs* raw OCR output and rejects unreliable values.
The cleaning stage *parses* stored text, repaired or not, and is more lenient.

Each rule set is split into steps whose results are reused several times by the next step.
``operators.parsing`` chains them so that every regular expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.text import (
    DIGIT_PATTERN,
    NUMBER_PATTERN,
    SPACES_PATTERN,
    to_number,
)

# A range whose first number is above this is written in yuan, not in thousands.
YUAN_THRESHOLD = 1000
# Maximum valid value for either salary bound, in thousands.
MAX_THOUSANDS = 200
# Largest number that can be parsed as two concatenated bounds.
MAX_CONCATENATED_RANGE = 9999
# OCR repair tries to split numbers above this threshold into a range.
SPLIT_THRESHOLD = 100

_RANGE_PATTERN = (
    f"({NUMBER_PATTERN}){SPACES_PATTERN}-{SPACES_PATTERN}({NUMBER_PATTERN})"
)


def extract_first_number(salary: Column) -> Column:
    """Extract the start of the first range, or the first number if there is no range."""
    return F.coalesce(
        to_number(F.regexp_extract(salary, _RANGE_PATTERN, 1)),
        to_number(F.regexp_extract(salary, NUMBER_PATTERN, 0)),
    )


def extract_second_number(salary: Column) -> Column:
    """Extract the end of the first range, or null if there is no range."""
    return to_number(F.regexp_extract(salary, _RANGE_PATTERN, 2))


def salary_form(salary: Column, first: Column, second: Column) -> Column:
    """Classify the format of a salary string based on its extracted numbers."""
    return (
        F.when(salary.isNull(), "missing")
        .when(first.isNull(), "no_digits")
        .when(
            second.isNotNull(),
            F.when(first > YUAN_THRESHOLD, "yuan_range").otherwise("range"),
        )
        .when(first <= MAX_THOUSANDS, "single")
        .when(first <= MAX_CONCATENATED_RANGE, "fused")
        .otherwise("too_large")
    )


def pay_bounds(first: Column, second: Column) -> tuple[Column, Column]:
    """Return both salary bounds in yuan, in input order. 2140 is parsed as 21-40K with a missing hyphen."""
    is_range = second.isNotNull()
    is_single = first <= MAX_THOUSANDS
    is_concatenated = first <= MAX_CONCATENATED_RANGE
    left = F.when(is_range | is_single, first).when(
        is_concatenated, (first - first % 100) / 100
    )
    right = (
        F.when(is_range, second)
        .when(is_single, first)
        .when(is_concatenated, first % 100)
    )
    multiplier = F.when(is_range & (first > YUAN_THRESHOLD), 1.0).otherwise(1000.0)
    return left * multiplier, right * multiplier


def pay_columns(left: Column, right: Column) -> dict[str, Column]:
    """Build the min, max and midpoint salary columns. All are null if either bound is null or exceeds the maximum."""
    is_valid = (left <= MAX_THOUSANDS * 1000) & (right <= MAX_THOUSANDS * 1000)
    return {
        "min_salary": F.when(is_valid, F.least(left, right)),
        "max_salary": F.when(is_valid, F.greatest(left, right)),
        "avg_salary": F.when(is_valid, (left + right) / 2),
    }


def remove_ocr_noise(ocr_text: Column) -> Column:
    """Keep only letters, numbers, hyphens and periods in OCR text, and convert it to uppercase."""
    return F.upper(F.regexp_replace(ocr_text, r"[^\p{L}\p{N}.\-]+", ""))


def extract_range(text: Column) -> Column:
    """Extract the first range such as ``15-20K`` from normalized text, or null if there is none."""
    return F.regexp_substr(text, F.lit(f"{NUMBER_PATTERN}-{NUMBER_PATTERN}K"))


def leading_thousands(text: Column) -> Column:
    """Extract the digits of a prefix such as ``2040K`` from normalized text, or an empty string if there is none."""
    return F.regexp_extract(text, f"^({DIGIT_PATTERN}++)K", 1)


def restore_hyphen(text: Column, digits: Column, value: Column) -> Column:
    """Repair salary text that has no range, given its leading digits and their numeric value.

    ``2040K`` becomes ``20-40K`` because the two parts are in ascending order. Text with a plausible single
    amount is returned unchanged. Anything else returns null.
    """
    num_digits = F.length(digits)
    is_ascending = (value - value % 100) / 100 < value % 100
    range_text = F.concat(
        F.left(digits, num_digits - 2),
        F.lit("-"),
        F.substring(digits, -2, 2),
        F.lit("K"),
    )
    return F.when(
        (value > SPLIT_THRESHOLD) & (num_digits <= 4) & is_ascending, range_text
    ).when(value <= MAX_THOUSANDS, text)
