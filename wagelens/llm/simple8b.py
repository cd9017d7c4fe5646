"""Simple-8b encoding (Anh and Moffat, 2010) for unsigned 32-bit ids, with escapes for outliers.

A 64-bit word has a selector in its top 4 bits and equal-width slots in the other 60, the first id in the lowest bits.
A slot with all bits set is an escape: its id is the next entry in a separate list, so an isolated large id does not
widen the slots of its small neighbours. No word spans two blocks, and each block's id, word and escape counts are
stored, so any range of blocks can be decoded independently, with one vectorized operation per selector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wagelens.llm import arrays

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
WORD_TYPE = np.dtype("<u8")
ESCAPE_TYPE = np.dtype("<u4")
BLOCK_IDS = 1024

# An escape costs 32 bits, which is worthwhile if the id is over twice as wide as this many neighbours on each side.
_NEIGHBOUR_COUNT = 3
_SENTINEL_WIDTH = 255


class EncodedBlocks(NamedTuple):
    """Encoded blocks. ``sizes`` has one row per block: its id, word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    sizes: np.ndarray


def encode(ids: np.ndarray, block_size: int = BLOCK_IDS) -> EncodedBlocks:
    """Greedily pack as many ids as fit into each word. All blocks but the last hold ``block_size`` ids."""
    block_bounds = np.append(np.arange(0, len(ids), block_size), len(ids))
    word_starts, selectors = _choose_words(
        _densest_selectors(_required_bit_widths(ids)), block_bounds
    )
    words = selectors.astype(WORD_TYPE) << PAYLOAD_BITS
    is_escaped = np.zeros(len(ids), bool)
    for word_indices, shifts, slot_mask in _slots_by_selector(selectors):
        positions = word_starts[word_indices] + np.arange(len(shifts))[:, None]
        slots = np.minimum(ids[positions], slot_mask)
        words[word_indices] |= np.bitwise_or.reduce(slots << shifts)
        is_escaped[positions[slots == slot_mask]] = True
    escapes = np.flatnonzero(is_escaped)
    offsets = [
        block_bounds,
        np.searchsorted(word_starts, block_bounds),
        np.searchsorted(escapes, block_bounds),
    ]
    return EncodedBlocks(
        words,
        ids[escapes].astype(ESCAPE_TYPE),
        np.diff(np.column_stack(offsets), axis=0),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids from the words and escapes of consecutive blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    word_starts = arrays.lengths_to_offsets(COUNTS[selectors])
    ids = np.zeros(word_starts[-1], ESCAPE_TYPE)
    is_escaped = np.zeros(word_starts[-1], bool)
    for word_indices, shifts, slot_mask in _slots_by_selector(selectors):
        positions = word_starts[word_indices] + np.arange(len(shifts))[:, None]
        ids[positions] = slots = words[word_indices] >> shifts & slot_mask
        is_escaped[positions[slots == slot_mask]] = True
    ids[is_escaped] = escapes
    return ids


def _slots_by_selector(
    selectors: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.uint64]]:
    """Return the word indices, slot shifts (a column vector) and slot mask for each selector of nonzero width."""
    return [
        (
            np.flatnonzero(selectors == selector),
            np.arange(0, count * width, width, dtype=WORD_TYPE)[:, None],
            np.uint64((1 << width) - 1),
        )
        for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist()))
        if width
    ]


def _required_bit_widths(ids: np.ndarray) -> np.ndarray:
    """Return the minimum width that holds each id without setting all bits, or 1 for an outlier worth escaping."""
    widths = np.frexp(ids + 1.0)[1].astype(np.uint8) * (ids > 0)
    sliding_max = arrays.sliding_extreme(
        np.maximum, np.pad(widths, _NEIGHBOUR_COUNT), _NEIGHBOUR_COUNT
    )
    neighbour_max = np.maximum(
        np.maximum(sliding_max[: len(ids)], sliding_max[_NEIGHBOUR_COUNT + 1 :]), 1
    )
    widths[widths > 2 * neighbour_max] = 1
    return widths


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector with the most slots that fits the ids starting there.

    A selector fits wherever a denser one does, so counting those that fit finds the densest.
    """
    max_widths = np.pad(widths, (0, COUNTS[0]), constant_values=_SENTINEL_WIDTH)
    covered = 1
    selectors = np.full(len(widths), len(COUNTS), np.uint8)
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        if step := count - covered:
            max_widths = np.maximum(max_widths[:-step], max_widths[step:])
            covered = count
        selectors -= max_widths[: len(widths)] <= width
    return selectors


def _choose_words(
    densest: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, scanning all blocks in lockstep."""
    densest_by_remaining = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(
        np.uint8
    )
    chosen = np.full(len(densest), _SENTINEL_WIDTH, np.uint8)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        chosen[positions] = selectors = np.maximum(
            densest[positions], densest_by_remaining.take(ends - positions, mode="clip")
        )
        positions = positions + COUNTS[selectors]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    word_starts = np.flatnonzero(chosen != _SENTINEL_WIDTH)
    return word_starts, chosen[word_starts]
