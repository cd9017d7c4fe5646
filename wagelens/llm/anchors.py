"""Split texts into blocks so that identical word windows always fall in blocks with the same anchor.

A window's anchor is its minimizer (the smallest hash of its n-grams), so it depends only on the window's words.
Adjacent windows usually share an anchor, and each run of such windows forms a block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wagelens.llm import arrays

# Longer runs of windows, e.g. in a text that repeats one word, are split into multiple blocks.
WINDOWS_PER_BLOCK = 128

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Blocks(NamedTuple):
    """Parallel arrays of each block's text index, word offset in that text, word count and anchor."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def split_into_blocks(
    words: pa.Array, offsets: np.ndarray, window: int, anchor_words: int
) -> Blocks:
    """Split word-tokenized texts into blocks. Every window is fully contained in exactly one block."""
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    row = arrays.parent_indices(n_windows)
    position = arrays.concat_ranges(offsets[:-1], n_windows)
    anchor = arrays.sliding_extreme(
        np.minimum, _ngram_hashes(words, anchor_words), window - anchor_words + 1
    )[position]
    run_starts = arrays.run_starts(row, anchor)
    run_idx, offset_in_run, block_sizes = arrays.cut(
        np.diff(run_starts, append=len(row)), WINDOWS_PER_BLOCK
    )
    starts = run_starts[run_idx] + offset_in_run
    return Blocks(
        row[starts],
        position[starts] - offsets[row[starts]],
        block_sizes + window - 1,
        anchor[starts].view(np.int64),
    )


def _ngram_hashes(words: pa.Array, n: int) -> np.ndarray:
    """Hash the n-gram at each position by repeatedly combining the hashes of two shorter n-grams."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    span = 1
    while span < n:
        step = min(span, n - span)
        hashes = (hashes[:-step] * _MULTIPLIER + hashes[step:]) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        span += step
    return hashes
