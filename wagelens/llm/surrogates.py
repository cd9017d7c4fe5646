"""Keyed, format-preserving surrogates for PII.

Candidates are drawn from a byte stream that only the key holder can compute, so they are deterministic across tasks
and runs and reveal only the original's format and, for a birth date, the year. Retries draw different candidates
from a growing space, so an unused one is always found.
"""

from __future__ import annotations

import hmac
import re
import string
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import count
from typing import TypeVar

from wagelens.llm import dates, names
from wagelens.llm.entities import (
    BIRTH_DATE,
    FAMILY_NAME,
    GIVEN_NAME,
    STREET_ADDRESS,
    Entity,
    detect_script,
)

T = TypeVar("T")

# After this many attempts a format's space is treated as saturated, and candidates grow by one character or syllable.
ATTEMPTS_PER_LENGTH = 8

_CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"
_ALPHABETS = (string.digits, string.ascii_uppercase, _CYRILLIC, _CYRILLIC.upper())
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
_ESCAPED_BREAK = r"\n"
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}

_STREET_SUFFIXES = (*names.STREET_SUFFIXES, *names.HAN_STREET_TYPES)
_ADDRESS_WORDS = (
    *names.TRAILING_STREET_TYPES,
    *names.STREET_TYPES_AFTER_NUMBER,
    *names.LEADING_STREET_TYPES,
    *_STREET_SUFFIXES,
    *names.STREET_PARTICLES,
    *names.HOUSE_NUMBER_MARKERS,
)
_ADDRESS_PART = re.compile(
    rf"(?P<number>\d+)[a-z]?|(?:{'|'.join(_ADDRESS_WORDS).lower()})(?![^\W\d])"
    rf"|(?P<name>[^\W\d]+?)(?=(?:{'|'.join(_STREET_SUFFIXES)})?(?![^\W\d]))"
)


class _KeyedRandom:
    """A deterministic random generator seeded only by the key, the entity and the attempt number."""

    def __init__(self, key: bytes, entity: Entity, attempt: int) -> None:
        seed = hmac.digest(key, repr((*entity, attempt)).encode(), "sha256")
        self._bytes: Iterator[int] = (
            byte for n in count() for byte in hmac.digest(seed, b"%d" % n, "sha512")
        )

    def pick(self, options: Sequence[T]) -> T:
        """Pick one option. Uses 16 random bits, so it suits at most a few thousand options."""
        return options[(next(self._bytes) << 8 | next(self._bytes)) % len(options)]

    def scrambled(self, text: str) -> str:
        """Replace each letter and digit with one from the same alphabet. Hexadecimal text stays hexadecimal."""
        alphabets = (
            _HEX_ALPHABETS if re.fullmatch("[0-9a-fA-F:-]+", text) else _ALPHABETS
        )
        return "".join(
            (
                self.pick(
                    next(
                        (alphabet for alphabet in alphabets if char in alphabet),
                        string.ascii_lowercase,
                    )
                )
                if char.isalnum()
                else char
            )
            for char in text
        )


def candidate(key: bytes, entity: Entity, attempt: int) -> str:
    """Generate a canonical value of the entity's kind, gender, script and format, with valid check digits if any."""
    rng = _KeyedRandom(key, entity, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    value = entity.value
    if entity.kind in (GIVEN_NAME, FAMILY_NAME):
        return _surrogate_name(rng, entity, extra_length)
    if entity.kind == BIRTH_DATE:
        return _surrogate_birth_date(key, date.fromisoformat(value)).isoformat()
    if entity.kind == STREET_ADDRESS:
        return _surrogate_address(rng, value, extra_length)
    if entity.kind == "ip_address":
        octet_ranges = (
            range(1, 255) if extra_length else _OCTETS_BY_LENGTH[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.pick(options)) for options in octet_ranges)
    if entity.kind == "card":
        digits = value[0] + rng.scrambled(value[1:-1])
        return digits + luhn_check_digit(digits)
    if entity.kind == "iban":
        account = rng.scrambled(value[4:])
        remainder = (
            int("".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")) % 97
        )
        return f"{value[:2]}{98 - remainder:02d}{account}"
    if entity.kind == "phone":
        # Keep the first two digits, which identify a Chinese mobile number, or else the one-digit trunk prefix.
        prefix_length = 2 if re.fullmatch(r"1[3-9]\d{9}", value) else 1
        return value[:prefix_length] + rng.scrambled(
            value[prefix_length:] + "0" * extra_length
        )
    if entity.kind == "national_id" and len(value) == 18:
        birth_date = f"{rng.pick(range(1950, 2005))}{rng.pick(range(1, 13)):02d}{rng.pick(range(1, 29)):02d}"
        digits = rng.scrambled(value[:6]) + birth_date + rng.scrambled(value[14:17])
        return (
            digits
            + "10x98765432"[
                sum(int(digit) << 17 - i for i, digit in enumerate(digits)) % 11
            ]
        )
    padded = next(filter(str.isalnum, value)) * extra_length + value
    return _ESCAPED_BREAK.join(map(rng.scrambled, padded.split(_ESCAPED_BREAK)))


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit that completes a card number."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _surrogate_birth_date(key: bytes, birth_date: date) -> date:
    """Return the next date in a keyed permutation of days in the same year, so no date maps to itself or collides."""
    cycle = sorted(
        dates.days_with_same_ambiguity(birth_date),
        key=lambda day: hmac.digest(key, day.isoformat().encode(), "sha256"),
    )
    return cycle[(cycle.index(birth_date) + 1) % len(cycle)]


def _surrogate_address(rng: _KeyedRandom, value: str, extra_length: int) -> str:
    """Replace the street name and house number, preserving street types and house number markers."""

    def replace_part(part: re.Match) -> str:
        if number := part["number"]:
            return (
                str(rng.pick(range(10 ** (len(number) - 1), 10 ** len(number))))
                + part[0][len(number) :]
            )
        return (
            _surrogate_name(rng, Entity(FAMILY_NAME, part["name"]), extra_length)
            if part["name"]
            else part[0]
        )

    return _ADDRESS_PART.sub(replace_part, value)


def _surrogate_name(rng: _KeyedRandom, entity: Entity, extra_length: int) -> str:
    script = detect_script(entity.value)
    if entity.kind == FAMILY_NAME:
        gender, name_pool = names.UNKNOWN, names.FAMILY_NAMES[script]
    else:
        gender = (
            _infer_gender(rng, entity.value)
            if entity.gender == names.UNKNOWN
            else entity.gender
        )
        name_pool = names.GIVEN_NAMES[script, gender]
    if script == names.HAN:
        return "".join(
            rng.pick(name_pool) for _ in range(len(entity.value) + extra_length)
        )

    def generate_part() -> str:
        if not extra_length:
            return rng.pick(name_pool).lower()
        stem = "".join(
            rng.pick(names.SYLLABLES[script]) for _ in range(extra_length + 1)
        )
        return stem + rng.pick(names.NAME_SUFFIXES[script, gender])

    return "-".join(generate_part() for _ in entity.value.split("-"))


def _infer_gender(rng: _KeyedRandom, name: str) -> str:
    matching_genders = [
        gender
        for gender, suffixes in names.GENDERED_SUFFIXES.items()
        if name.endswith(suffixes)
    ]
    return rng.pick(matching_genders or (names.FEMALE, names.MALE))
