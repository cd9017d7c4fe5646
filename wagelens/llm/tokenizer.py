"""Cached batch encoding with a ``tokenizers`` vocabulary, several times faster than encoding each text separately.

Most tokenizers never merge across word boundaries. For these, texts are split into segments at word boundaries, each
distinct segment is encoded once and cached, and the ids are reassembled. The result matches encoding the text in one
call. If a tokenizer fails a probe for this property, texts are encoded without splitting.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wagelens.llm import arrays

ID_TYPE = np.dtype("<u4")
# When a worker's cache exceeds this size, the least frequently used segments are evicted.
MEMO_BYTES = 32 << 20
# Bytes of uncached segments passed to the tokenizer per call.
_CALL_BYTES = 2 << 10

# Non-ASCII whitespace code points. Runs of whitespace are never split.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:], "big") for space in _UNICODE_SPACES
]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = " It's one of the best,  e.g. in New York...\n\n  a.com x,y 1,000.5 é\xa0 中文 。\tend. \n"


def vocabulary_file(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer JSON file on the driver and broadcast it. The broadcast size depends only on the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Tokens(NamedTuple):
    """Concatenated tokens of several texts, with spans as code point offsets into the concatenated texts."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def closed_with(self, end_id: int) -> Tokens:
        """Return the tokens with ``end_id`` appended to each text."""
        return Tokens(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )


class _TokenCache:
    """Segment-to-token cache backed by flat arrays, which use a fraction of the memory of a dict of lists."""

    def __init__(self, n_fields: int) -> None:
        self.lengths = np.zeros(0, np.int32)
        # One row per token: its id and, optionally, its start and end offsets within the segment.
        self.tokens = np.zeros((0, n_fields), ID_TYPE)
        self._pieces = pa.array([], pa.large_string())
        self._uses = np.zeros(0, np.int32)
        self._sorted_hashes = np.zeros(0, np.int64)
        self._places_by_hash = np.zeros(0, np.int32)

    def find(self, segments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache slot of each segment, or -1 on a miss."""
        if not len(self._pieces):
            return np.full(len(segments), -1)
        slots = self._places_by_hash.take(
            np.searchsorted(self._sorted_hashes, hashes), mode="clip"
        )
        is_hit = pc.equal(self._pieces.take(slots), segments).to_numpy(
            zero_copy_only=False
        )
        self._uses[slots[is_hit]] += 1
        return np.where(is_hit, slots, -1)

    def add(
        self,
        segments: pa.Array,
        hashes: np.ndarray,
        encoded: list[tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Cache new segments with their token counts and tokens, and return their slots."""
        slots = np.arange(len(segments)) + len(self._pieces)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._places_by_hash = np.insert(
            self._places_by_hash, insert_positions, slots[order]
        )
        self._pieces, self._uses = pa.concat_arrays([self._pieces, segments]), np.pad(
            self._uses, (0, len(segments))
        )
        self.lengths = np.concatenate(
            [self.lengths, *(lengths for lengths, _ in encoded)], dtype=np.int32
        )
        self.tokens = np.concatenate([self.tokens, *(tokens for _, tokens in encoded)])
        return slots

    def trim(self) -> None:
        """Evict the least frequently used segments if the cache exceeds ``MEMO_BYTES``."""
        if self._pieces.nbytes + self.tokens.nbytes <= MEMO_BYTES:
            return
        sizes = (
            pc.binary_length(self._pieces).to_numpy()
            + 8
            + self.lengths * self.tokens[:1].nbytes
        )
        usage_order = np.argsort(-self._uses, kind="stable")
        keep_mask = np.empty(len(sizes), bool)
        keep_mask[usage_order] = np.cumsum(sizes[usage_order]) <= MEMO_BYTES * 2 // 3
        self.tokens, self.lengths = (
            self.tokens[np.repeat(keep_mask, self.lengths)],
            self.lengths[keep_mask],
        )
        self._pieces, self._uses = self._pieces.filter(keep_mask), self._uses[keep_mask]
        index_mask = keep_mask[self._places_by_hash]
        new_slots = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._sorted_hashes = self._sorted_hashes[index_mask]
        self._places_by_hash = new_slots[self._places_by_hash[index_mask]]


class Encoder:
    """A tokenizer that caches encoded segments, with special tokens, padding and truncation disabled."""

    def __init__(self, definition: str, with_spans: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._with_spans = with_spans
        self._memo = _TokenCache(3 if with_spans else 1)
        self.cuts_texts = self._passes_probe()

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize ``texts``, which must not contain nulls."""
        data, text_offsets = arrays.to_byte_buffer(texts)
        return self._encode_pieces(
            data, text_offsets, _word_ends(data) if self.cuts_texts else text_offsets
        )

    def _encode_pieces(
        self, data: np.ndarray, text_offsets: np.ndarray, split_points: np.ndarray
    ) -> Tokens:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = (
            arrays.to_binary_array(data, segment_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        slots = self._places(segments.dictionary)
        codes = segments.indices.to_numpy()
        starts = arrays.lengths_to_offsets(self._memo.lengths)[slots][codes]
        lengths = self._memo.lengths[slots][codes]
        tokens = self._memo.tokens.take(arrays.concat_ranges(starts, lengths), axis=0)
        bounds = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(segment_offsets, text_offsets)
        ]
        if not self._with_spans:
            return Tokens(tokens[:, 0], bounds)
        base = np.repeat(
            arrays.lengths_to_offsets(
                pc.utf8_length(segments.dictionary).to_numpy()[codes]
            )[:-1],
            lengths,
        )
        return Tokens(tokens[:, 0], bounds, base + tokens[:, 1], base + tokens[:, 2])

    def _places(self, segments: pa.Array) -> np.ndarray:
        """Return the cache slots of distinct segments, encoding and caching any misses."""
        self._memo.trim()
        segment_texts = segments.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, segment_texts), np.int64, len(segment_texts))
        slots = self._memo.find(segments, hashes)
        misses = np.flatnonzero(slots < 0)
        chunks = arrays.chunk_by_size(
            pc.binary_length(segments).to_numpy()[misses], _CALL_BYTES
        )
        encoded = [
            self._encode_apart(segment_texts[misses[chunk]].tolist())
            for chunk in chunks
        ]
        slots[misses] = self._memo.add(segments.take(misses), hashes[misses], encoded)
        return slots

    def _encode_apart(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        tokens = np.array(encoding.ids, ID_TYPE).reshape(-1, 1)
        if self._with_spans:
            spans = np.fromiter(chain.from_iterable(encoding.offsets), ID_TYPE)
            tokens = np.hstack([tokens, spans.reshape(-1, 2)])
        return (
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(segments)),
            tokens,
        )

    def _passes_probe(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected = self._tokenizer.encode(probe, add_special_tokens=False)
        data, offsets = arrays.to_byte_buffer(pa.array([probe]))
        actual = self._encode_pieces(data, offsets, _word_ends(data))
        spans_match = (
            not self._with_spans
            or list(zip(actual.starts, actual.ends)) == expected.offsets
        )
        return actual.ids.tolist() == expected.ids and spans_match


@lru_cache(maxsize=1)
def worker_encoder(definition: str, with_spans: bool = False) -> Encoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    return Encoder(definition, with_spans)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces after a visible character, and of commas or periods after a letter."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" "))) + 2
    suffixes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    return np.concatenate(
        [
            spaces[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)],
            punct[_IS_LETTER[data[punct - 1]]],
        ]
    )
