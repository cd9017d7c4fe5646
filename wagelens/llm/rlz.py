"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of word sequences, for long factors only.

Sequences are encoded as bytes with ``WORD_BYTES`` per word, so slicing and comparison are fast memory operations.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

WORD_BYTES = 4


class Factor(NamedTuple):
    """A match between words ``start`` to ``end`` of a sequence and block ``source`` at offset ``source_start``."""

    start: int
    end: int
    source: int
    source_start: int


class Reference:
    """A suffix array over blocks of words. Suffixes shorter than ``min_words`` are not indexed."""

    def __init__(self, min_words: int) -> None:
        self._shortest = min_words * WORD_BYTES
        self._blocks: set[bytes] = set()
        self._suffixes: list[bytes] = []
        self._origins: list[tuple[int, int]] = []

    def add(self, block: bytes, source: int) -> None:
        """Index a block under the id ``source``. Duplicates of an indexed block are ignored."""
        if block in self._blocks:
            return
        self._blocks.add(block)
        for start in range(0, len(block) - self._shortest + 1, WORD_BYTES):
            rank = bisect_left(self._suffixes, suffix := block[start:])
            self._suffixes.insert(rank, suffix)
            self._origins.insert(rank, (source, start // WORD_BYTES))

    def parse(self, words: bytes) -> Iterator[Factor]:
        """Greedily yield the longest match at each position, or skip one word as a literal if none is long enough.

        A plain greedy parse resumes at a factor's end and so misses a long match that straddles that boundary.
        To catch those, this parser resumes at the first position whose window extends beyond the factor.
        """
        offset = 0
        while offset + self._shortest <= len(words) and self._suffixes:
            remaining = words[offset:]
            rank, window = (
                bisect_left(self._suffixes, remaining),
                remaining[: self._shortest],
            )
            matches = [
                (
                    _common_prefix_length(remaining, self._suffixes[neighbour]),
                    self._origins[neighbour],
                )
                for neighbour in (rank - 1, rank)
                if 0 <= neighbour < len(self._suffixes)
                and self._suffixes[neighbour].startswith(window)
            ]
            if matches:
                length, origin = max(matches)
                yield Factor(
                    offset // WORD_BYTES, offset // WORD_BYTES + length, *origin
                )
                offset += length * WORD_BYTES - self._shortest
            offset += WORD_BYTES


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return (8 * size - difference.bit_length()) // (8 * WORD_BYTES)
