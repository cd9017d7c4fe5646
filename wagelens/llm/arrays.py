"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array.

``offsets`` always has one more entry than there are rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def cut(
    lengths: np.ndarray, max_length: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split rows into ``max_length`` chunks plus a remainder. Return each chunk's row, offset in the row and length."""
    n_chunks = -(-lengths // max_length)
    row = parent_indices(n_chunks)
    size = np.broadcast_to(max_length, len(lengths))[row]
    start = concat_ranges(0, n_chunks) * size
    return row, start, np.minimum(lengths[row] - start, size)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own chunk."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys: index 0 and every index where any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over each full window of ``width`` values, doubling the span each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = ufunc(values[:-step], values[step:])
        span += step
    return values


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must not contain nulls."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with one element per row, without copying the values."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


class NGrams:
    """Word n-grams as space-separated UTF-8 bytes."""

    def __init__(self, words: pa.Array) -> None:
        all_words = pa.LargeListArray.from_arrays(
            [0, len(words)], words.cast(pa.large_binary())
        )
        self._joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        self._starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    def at(self, positions: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Yield the n-grams that start at the given word positions. Each length must be at least 1."""
        joined = self._joined
        starts = self._starts[positions]
        ends = self._starts[positions + lengths] - 1
        return (joined[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
