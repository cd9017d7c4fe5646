"""Detect personally identifiable information (PII) in text.

A mention spans only the characters to replace, excluding a phone number's country code, a key's vendor prefix or a
name's title. Mentions that differ only in punctuation or case resolve to the same ``Entity``. Given and family names
are separate entities, so "Anna Weber", "Frau Weber" and a later standalone "Weber" still refer to the same person.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagelens.llm import dates, names

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
STREET_ADDRESS = "street_address"
BIRTH_DATE = "birth_date"


class Entity(NamedTuple):
    """A PII value in canonical form. Only given names have a gender."""

    kind: str
    value: str
    gender: str = names.UNKNOWN


class Mention(NamedTuple):
    """An occurrence of an entity in a text, from code point offset ``start`` to ``end``."""

    start: int
    end: int
    entity: Entity


_UPPER = "A-ZÀ-ÖØ-ÞА-ЯЁ"
_LOWER = "a-zß-öø-ÿа-яё"
_NAME = rf"[{_UPPER}][{_LOWER}]{{0,30}}(?:['-]?[{_UPPER}])?[{_LOWER}]{{1,30}}\b"
_HAN = r"[\u4e00-\u9fff]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)[\"']? ?[:=] ?"
_VENDOR_PREFIX = r"(?:AKIA|AIza|gh[pousr]_|xox[abp]-|sk-|sk_live_|Bearer )"
_BIRTH_LABEL = f"(?i:{'|'.join(names.BIRTH_LABELS)}) ?[:：]? ?"
_NUMBER_START = r"(?<!\w)(?<!\d\.)"
_NUMBER_END = r"(?!\w|[.-]\d)"

_HOUSE = r"[1-9][0-9]{0,3}[A-Za-z]?"
_HOUSE_LAST = (
    rf"(?:(?:{'|'.join(names.HOUSE_NUMBER_MARKERS)})\.? )?{_HOUSE}{_NUMBER_END}"
)
_STREET_NAME = (
    rf"(?:(?:{'|'.join(names.STREET_PARTICLES)}) ){{0,2}}{_NAME}(?: {_NAME}){{0,2}}"
)
_STREET_LAST, _STREET_AFTER_NUMBER, _STREET_FIRST, _STREET_ENDING, _HAN_STREET = map(
    "|".join,
    (
        names.TRAILING_STREET_TYPES,
        names.STREET_TYPES_AFTER_NUMBER,
        names.LEADING_STREET_TYPES,
        names.STREET_SUFFIXES,
        names.HAN_STREET_TYPES,
    ),
)
# Prefilter regex mapped to the full pattern for each street address format (street and house number).
_ADDRESSES = {
    rf" (?:{_STREET_LAST})\b": rf"{_NUMBER_START}{_HOUSE} {_STREET_NAME} (?:{_STREET_LAST})\b",
    rf"\d\w?,? (?i:{_STREET_AFTER_NUMBER}) ": rf"{_NUMBER_START}{_HOUSE},? (?i:{_STREET_AFTER_NUMBER}) {_STREET_NAME}",
    rf"(?i:{_STREET_FIRST})\.? ": rf"\b(?i:{_STREET_FIRST})\.? {_STREET_NAME},? {_HOUSE_LAST}",
    rf"(?:{_STREET_ENDING}) \d": rf"\b[{_UPPER}][{_LOWER}]{{2,30}}(?:{_STREET_ENDING}) {_HOUSE_LAST}",
    r"\d号": rf"{_HAN}{{2}}(?:{_HAN_STREET}){_HOUSE}号",
}


class _EntityFormat(NamedTuple):
    """A detection rule. ``hint`` is a fast RE2 prefilter, and the matching group of ``pattern`` is the mention."""

    kind: str
    hint: str
    pattern: str
    flags: re.RegexFlag = re.ASCII


# Ordered from most to least specific. Unbounded quantifiers only begin at the start of a run, keeping matching linear.
_ENTITY_FORMATS = [
    _EntityFormat(
        "secret",
        "PRIVATE KEY-----",
        r"PRIVATE KEY-----([A-Za-z\d+/=\s\\]{32,})-----END",
    ),
    _EntityFormat(
        "secret", r"\.eyJ", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ([\w-]{8,}\.[\w-]*)"
    ),
    _EntityFormat(
        "secret", r"://[^\s:/@]*:[^\s/@]+@", r"://[^\s:/@]{0,64}:([^\s/@\0]{1,256})@"
    ),
    _EntityFormat(
        "secret",
        f"{_SECRET_LABEL}|{_VENDOR_PREFIX}",
        rf"(?:{_SECRET_LABEL}[\"']?|\b){_VENDOR_PREFIX}([\w-]{{16,}})"
        rf"|{_SECRET_LABEL}(?:[\"']([^\s\"'\0]{{6,}})|(?=[A-Za-z]*[\d_+/])([\w+/=-]{{8,}}))",
    ),
    _EntityFormat(
        "email",
        "@",
        r"(?<![\w.%+-])([\w.%+-]+@[\w-]+(?:\.[A-Za-z\d-]+){0,8})\.[A-Za-z]{2,24}",
        re.UNICODE,
    ),
    _EntityFormat(
        BIRTH_DATE,
        f"{_BIRTH_LABEL}(?:[0-9]|{'|'.join(dates.MONTHS)})",
        f"(?<![A-Za-z]){_BIRTH_LABEL}({dates.PATTERN})(?![0-9])",
        re.UNICODE,
    ),
    _EntityFormat(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d[A-Z\d]{0,2})?)\b",
    ),
    _EntityFormat(
        "ip_address",
        r"\d\.\d+\.\d+\.\d",
        rf"{_NUMBER_START}({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)",
    ),
    _EntityFormat(
        "ipv6_address",
        r":[\da-fA-F]{0,4}:[\da-fA-F]",
        r"(?i)(?<![\w:])((?:[\da-f]{1,4}:){7}[\da-f]{1,4}|[\da-f]{4}:(?:[\da-f]{1,4}:){0,5}(?::[\da-f]{1,4}){1,6})\b",
    ),
    _EntityFormat(
        "phone",
        r"\d{3}[.-]\d{4}|\d{11}",
        rf"{_NUMBER_START}((?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}|(?<!\+)1[3-9]\d{{9}}){_NUMBER_END}",
    ),
    _EntityFormat(
        "national_id",
        r"\d-\d\d-\d|\d{17}",
        rf"(?<![\w-])(\d{{3}}-\d\d-\d{{4}}|\d{{6}}(?:19|20)\d{{9}}[\dX]){_NUMBER_END}",
    ),
    _EntityFormat(
        "card", r"\d{15}", rf"{_NUMBER_START}(\d{{16}}|3\d{{14}}){_NUMBER_END}"
    ),
    _EntityFormat(
        "card",
        r"\d{4}[ -]\d{4}",
        rf"{_NUMBER_START}(\d{{4}}(?:[ -]\d{{4}}){{3}}|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
    ),
    _EntityFormat(
        "phone",
        r"\+\d",
        r"\+\d{1,3}[ .-](\(?\d(?:[ .()-]{0,2}\d){6,11})(?!\d)|\+(?:[17]|\d\d)(\d{7,12})(?!\d)",
    ),
    _EntityFormat(
        STREET_ADDRESS,
        "|".join(_ADDRESSES),
        f"({'|'.join(_ADDRESSES.values())})",
        re.UNICODE,
    ),
]
# Entity kinds compared on letters and digits only, so values with different separators resolve to the same entity.
_GROUPED_KINDS = ("iban", "card", "national_id", "phone")

_GENDERS = {
    name: gender
    for (_, gender), given_names in names.GIVEN_NAMES.items()
    for name in given_names
}
_GIVEN = "|".join(name for name in _GENDERS if len(name) > 1)
_TITLE = "|".join(names.TITLES)
_HAN_FAMILY = f"[{''.join(names.FAMILY_NAMES[names.HAN])}]"
_HAN_TITLE = "|".join(names.HAN_TITLES)
_HAN_LABEL = "|".join(names.HAN_LABELS)
_INTRODUCTION = f"(?i:{'|'.join(names.INTRODUCTIONS)})"
_PERSON_PREFILTER = (
    rf"(?:{_GIVEN}|{_TITLE}|{_INTRODUCTION})\.? [{_UPPER}]|{_HAN_TITLE}|{_HAN_LABEL}"
)
_PREFILTERS = [*(form.hint for form in _ENTITY_FORMATS), _PERSON_PREFILTER]
_PERSON_PATTERNS = [
    re.compile(
        rf"\b(?P<title>{_TITLE})\.? (?:(?P<given>{_NAME}) (?:[A-Z]\. )?)?(?P<family>{_NAME})"
    ),
    re.compile(rf"\b(?P<given>{_GIVEN}) (?:[A-Z]\. )?(?P<family>{_NAME})"),
    re.compile(
        rf"\b{_INTRODUCTION} (?!(?:{_TITLE})\b)(?P<given>{_NAME})(?: (?:[A-Z]\. )?(?P<family>{_NAME}))?"
    ),
    re.compile(
        rf"(?P<family>{_HAN_FAMILY})(?P<given>{_HAN}{{1,2}})??(?P<title>{_HAN_TITLE})"
    ),
    re.compile(
        rf"(?:{_HAN_LABEL})[:：] ?(?P<family>{_HAN_FAMILY})(?!.?(?:{_HAN_TITLE}))(?P<given>{_HAN}{{1,2}})"
    ),
]
# Chinese text has no space before an email address, and its characters count as word characters.
_HAN_BEFORE_ADDRESS = re.compile(rf"[^@]*{_HAN}(?=[A-Za-z\d])")
_ANY_NAME = re.compile(rf"\b{_NAME}")
_FEMALE_ENDING = re.compile("(?<=[оеё]в|ин)а$")


def may_have_mentions(texts: pa.Array) -> pa.Array:
    """Apply a fast prefilter that accepts every text with PII and rejects nulls and most other texts."""
    return pc.match_substring_regex(texts, "|".join(_PREFILTERS)).fill_null(False)


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, list[Mention]]]:
    """Yield the row index and the sorted, non-overlapping mentions of each text that contains PII."""
    detectors = [
        *(partial(_find_format_mentions, form) for form in _ENTITY_FORMATS),
        _find_person_mentions,
    ]
    rows = np.flatnonzero(may_have_mentions(texts))
    candidates = texts.take(rows)
    detector_masks = zip(
        *(
            pc.match_substring_regex(candidates, prefilter).to_pylist()
            for prefilter in _PREFILTERS
        )
    )
    for row, text, detector_mask in zip(
        rows.tolist(), candidates.to_pylist(), detector_masks
    ):
        mentions = []
        for detector in compress(detectors, detector_mask):
            new_mentions = list(detector(text))
            mentions = mentions + new_mentions
            text = _mask_mentions(text, new_mentions)
        if mentions:
            yield row, sorted(mentions)


def canonicalize(kind: str, mention_text: str) -> str:
    """Return the canonical form shared by all mentions of an entity."""
    if kind == BIRTH_DATE:
        return dates.to_iso_date(mention_text)
    if kind in _GROUPED_KINDS:
        return "".join(filter(str.isalnum, mention_text)).lower()
    return mention_text if kind == "secret" else mention_text.lower()


def format_like_mention(kind: str, mention_text: str, value: str) -> str:
    """Format a canonical replacement ``value`` to match the separators and case of a mention."""
    if kind in (GIVEN_NAME, FAMILY_NAME):
        return value.title()
    if kind == BIRTH_DATE:
        return dates.format_like(mention_text, date.fromisoformat(value))
    if kind == STREET_ADDRESS:
        return " ".join(
            new if old.islower() else new.title()
            for old, new in zip(mention_text.split(), value.split())
        )
    if kind in _GROUPED_KINDS:
        characters = iter(value)
        grouped = "".join(
            next(characters) if old.isalnum() else old for old in mention_text
        )
        return (grouped + "".join(characters)).upper()
    if kind == "secret":
        return value
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(mention_text.ljust(len(value)), value)
    )


def detect_script(name: str) -> str:
    """Return the script a name is written in: Han, Cyrillic or Latin."""
    return (
        names.HAN
        if re.match(_HAN, name)
        else names.CYRILLIC if re.match("(?i)[а-яё]", name) else names.LATIN
    )


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Mask mentions with NUL characters so that less specific patterns cannot overlap them."""
    pieces, prev_end = [], 0
    for start, end, _ in mentions:
        pieces += [text[prev_end:start], "\0" * (end - start)]
        prev_end = end
    return "".join(pieces) + text[prev_end:]


def _find_format_mentions(form: _EntityFormat, text: str) -> Iterator[Mention]:
    for match in re.finditer(form.pattern, text, form.flags):
        start, end = match.span(match.lastindex)
        if form.kind == "email" and (
            han_prefix := _HAN_BEFORE_ADDRESS.match(text, start, end)
        ):
            start = han_prefix.end()
        value = canonicalize(form.kind, text[start:end])
        if any(map(str.isalnum, value)):
            yield Mention(start, end, Entity(form.kind, value))


def _find_person_mentions(text: str) -> list[Mention]:
    """Find names indicated by a title, a label or a known given name, plus their other occurrences in the text."""
    people = _propagate_genders(
        [
            _name_parts(match)
            for pattern in _PERSON_PATTERNS
            for match in pattern.finditer(text)
        ]
    )
    non_overlapping = []
    for mention in sorted(
        chain(*people, _find_name_references(text, people)),
        key=lambda mention: mention.start,
    ):
        if not non_overlapping or non_overlapping[-1].end <= mention.start:
            non_overlapping.append(mention)
    return non_overlapping


def _name_parts(match: re.Match) -> list[Mention]:
    family = _FEMALE_ENDING.sub("", match["family"] or "")
    start = match.start("family")
    parts = (
        [Mention(start, start + len(family), Entity(FAMILY_NAME, family.lower()))]
        if family
        else []
    )
    if given := match["given"]:
        gender = (names.TITLES | names.HAN_TITLES).get(
            match.groupdict().get("title"), names.UNKNOWN
        )
        if gender == names.UNKNOWN:
            gender = _GENDERS.get(given) or _GENDERS.get(given[-1], gender)
        parts.append(
            Mention(*match.span("given"), Entity(GIVEN_NAME, given.lower(), gender))
        )
    return parts


def _propagate_genders(people: list[list[Mention]]) -> list[list[Mention]]:
    """Fill in unknown genders from other mentions of the same name, as in "Ms Kim Roux, Dr Kim Roux"."""
    gendered = (
        part.entity for part in chain(*people) if part.entity.gender != names.UNKNOWN
    )
    lookup = {entity._replace(gender=names.UNKNOWN): entity for entity in gendered}
    return [
        [part._replace(entity=lookup.get(part.entity, part.entity)) for part in person]
        for person in people
    ]


def _find_name_references(text: str, people: list[list[Mention]]) -> Iterator[Mention]:
    """Yield occurrences of already detected names.

    Parts of alphabetic names match individually. Chinese names must match in full, as their parts are ordinary words too.
    """
    entities_by_name = {
        part.entity.value: part.entity for person in people for part in person
    }
    for match in _ANY_NAME.finditer(text):
        for variant in (match[0], _FEMALE_ENDING.sub("", match[0])):
            if entity := entities_by_name.get(variant.lower()):
                yield Mention(match.start(), match.start() + len(variant), entity)
    full_names = {
        "".join(part.entity.value for part in person): person
        for person in people
        if len(person) == 2
    }
    for start in (match.start() for match in re.finditer(_HAN_FAMILY, text)):
        if person := full_names.get(text[start : start + 3]) or full_names.get(
            text[start : start + 2]
        ):
            family, given = (part.entity for part in person)
            yield Mention(start, start + 1, family)
            yield Mention(start + 1, start + 1 + len(given.value), given)
