"""Benchmark decontamination: detect training documents that contain benchmark items.

Items are chunked into short entries in a BM25 index, and every passage of every document is run as a query. Passages
overlap so that any entry-sized span of text falls entirely within one passage. An entry scoring above the threshold
makes its item a candidate, which is verified by the n-gram overlap of its question and answer with the text around
the passage. Entries also overlap so that every minimum-length excerpt of an item falls entirely within one entry, and
each entry's threshold is capped at the score of its lowest-scoring excerpt. Verbatim excerpts are thus always detected.

Matching ignores case and punctuation, and treats each Chinese or Japanese character as a word. The index is broadcast
in size-bounded shards, with one pass over the documents per shard, so the search never shuffles documents.
All shards weight terms using statistics from the full benchmark, so sharding does not affect the results.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm import arrays, bm25, documents, tasks
from wagelens.llm.documents import KEY_COLUMNS
from wagelens.sources.scratch import materialize, materialize_with_metrics
from wagelens.sources.tables import create_empty_df

# Target bytes of benchmark text per index shard.
SHARD_BYTES = 16 << 20

_LEAKS_SCHEMA = (
    "doc_id bigint, key_id bigint, key_hash bigint, item_id bigint, bm25_score double, "
    "question_overlap double, answer_overlap double, leak string"
)
_WORD_COUNTS_SCHEMA = (
    "shard bigint, word string, n_holding bigint, n_starting bigint, n_uses bigint"
)
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+(?=\S)|(?<=[。！？])(?=\S)")


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and verification."""

    # Maximum words per index entry. Also the stride between passages, which are twice this long.
    entry_words: int = 32
    # Fraction of an entry's BM25 self-score that a passage must reach. Lowered if one of its excerpts scores less.
    threshold: float = 0.4
    # N-gram size. A word of an item is matched if it belongs to an n-gram that also occurs in the text.
    run_words: int = 4
    # Minimum fraction of a question's or an answer's words that must match.
    min_overlap: float = 0.5
    # Minimum matched words for a question-only or answer-only leak. For any other excerpt they must be consecutive.
    min_words: int = 13

    def __post_init__(self) -> None:
        if (
            not 0.01 <= self.threshold <= 1
            or self.entry_words < 1
            or self.run_words < 1
        ):
            raise ValueError(
                "threshold must be from 0.01 to 1, and entries and runs must have words"
            )

    @property
    def excerpt_words(self) -> int:
        """Number of consecutive matching words that guarantees an item is retrieved as a candidate."""
        return max(min(self.min_words, self.entry_words), 1)


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row for each benchmark item found in each document.

    ``items`` has ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose last sentence is treated as
    the answer. The result has ``doc_id``, ``item_id``, the highest ``bm25_score``, ``question_overlap`` and
    ``answer_overlap`` (null for a part with no words) and ``leak``: ``full`` if every part matches, otherwise
    ``question``, ``answer`` or ``excerpt``. A part shorter than ``run_words`` also matches if it appears verbatim
    within ``entry_words`` words of the other part, provided all or at least ``min_words`` of that part's words match.

    Null and empty texts never match, and neither texts nor items are truncated. Items shorter than ``run_words`` are
    indistinguishable from chance matches and are never reported. Items are deduplicated, and tied scores never cause
    an item to be missed. Documents are searched row by row, so a duplicate row is reported twice and a null id stays
    null. The result is empty if either input is empty. Other columns are ignored.
    """
    return _search_shards(docs, _build_shards(items, settings), settings).drop(
        *KEY_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag, preserving all columns.

    The first shard is applied as a map-side filter, so a single-shard benchmark needs one pass and no join,
    regardless of how many documents are contaminated. Leaks from any other shards are materialized and anti-joined.
    """
    df = documents.standardize_columns(docs)
    shards = _build_shards(items, settings)
    if shards and (shared := _broadcast_index(shards[0], settings)):
        tasks.ship_library(docs.sparkSession)
        df = df.filter(_is_clean(F.col("text"), shared))
    if shards[1:]:
        df = documents.join_findings(
            df,
            _search_shards(docs, shards[1:], settings).select(*KEY_COLUMNS).distinct(),
            "left_anti",
        )
    return documents.restore_columns(df, docs)


def normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase words without punctuation, returning the words and per-text offsets."""
    data, offsets = arrays.to_byte_buffer(pc.utf8_lower(texts))
    spaced = arrays.to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(
        pa.large_string()
    )
    # ASCII and accented Latin texts need no more work. Apply the much slower Unicode classes only to the rest.
    needs_unicode = pc.match_substring_regex(spaced, r"[^\t-\r -~À-ÖØ-öø-ɏ]")
    separated = pc.replace_substring_regex(
        spaced.filter(needs_unicode), _UNSPACED_SCRIPTS, r" \0 "
    )
    separated = pc.replace_substring_regex(separated, _NON_WORD_PATTERN, " ")
    return arrays.split_words(pc.replace_with_mask(spaced, needs_unicode, separated))


class _BenchmarkStats(NamedTuple):
    """Benchmark-wide entry and word totals, plus the entry frequency (``n_holding``) of each ``word`` in one shard."""

    holding: DataFrame
    n_entries: int
    n_words: int

    def statistics(self, vocabulary: pa.Array) -> bm25.CollectionStats:
        """Return the collection statistics aligned with the shard's vocabulary."""
        frequencies = self.holding.toArrow()
        indices = pc.index_in(
            vocabulary, frequencies["word"].combine_chunks().cast(vocabulary.type)
        )
        return bm25.CollectionStats(
            frequencies["n_holding"].take(indices).to_numpy(),
            self.n_entries,
            self.n_words,
        )


class _Shard(NamedTuple):
    """Items that are indexed together. ``counts`` is not needed if the shard covers the whole benchmark."""

    items: DataFrame
    counts: _BenchmarkStats | None = None


class _BenchmarkIndex:
    """A shard's items encoded as term ids, with a BM25 index over their entries."""

    def __init__(
        self,
        items: list[dict],
        settings: LeakSettings,
        counts: _BenchmarkStats | None = None,
    ) -> None:
        self.settings = settings
        self.item_ids = [item["item_id"] for item in items]
        self.vocabulary, self._terms, offsets = _item_terms(items)
        self._bounds = offsets[::2]
        self._question_words = offsets[1::2] - offsets[:-1:2]

        self.item_of, starts, lengths = _split_into_entries(self._bounds, settings)
        terms = self._terms[arrays.concat_ranges(starts, lengths)]
        entry_offsets = arrays.lengths_to_offsets(lengths)
        excerpts = self._excerpts(starts, entry_offsets)
        statistics = counts and counts.statistics(self.vocabulary)
        self.index = (
            bm25.BM25Index(
                terms, entry_offsets, len(self.vocabulary), excerpts, statistics
            )
            if len(terms)
            else None
        )

    def verify(
        self, item: int, text: np.ndarray, passage_starts: list[int]
    ) -> dict | None:
        """Return the leak type and overlaps, or None if the text around the passages matches too little of the item."""
        terms = self._terms[self._bounds[item] : self._bounds[item + 1]]
        settings = self.settings
        ngrams, spans, scanned_to = set(), [], 0
        for start in sorted(passage_starts):
            span_start = max(start - len(terms), scanned_to)
            span_end = start + 2 * settings.entry_words + len(terms)
            ngrams.update(_runs(text[span_start:span_end], settings.run_words))
            spans.append((span_start, span_end))
            scanned_to = max(span_end - settings.run_words, 0)
        matched = np.zeros(len(terms), bool)
        for position, ngram in enumerate(_runs(terms, settings.run_words)):
            if ngram in ngrams:
                matched[position : position + settings.run_words] = True

        question = slice(self._question_words[item])
        answer = slice(self._question_words[item], None)
        shorter, longer = sorted((answer, question), key=lambda part: len(terms[part]))
        if 0 < len(terms[shorter]) < settings.run_words <= len(terms):
            longer_matched, text_positions = _match_spans(
                terms[longer], text, spans, settings.run_words
            )
            is_strong_match = (
                longer_matched.all()
                or np.count_nonzero(longer_matched) >= settings.min_words
            )
            if is_strong_match and _occurs_nearby(
                terms[shorter], text, text_positions, settings.entry_words
            ):
                matched[longer] |= longer_matched
                matched[shorter] = True

        parts = {"question": matched[question], "answer": matched[answer]}
        overlaps = {
            name: np.count_nonzero(part) / len(part)
            for name, part in parts.items()
            if len(part)
        }
        leaked_parts = [
            name
            for name, overlap in overlaps.items()
            if overlap >= settings.min_overlap
        ]
        if len(leaked_parts) == len(overlaps):
            leak_type = "full"
        elif leaked_parts and np.count_nonzero(matched) >= settings.min_words:
            leak_type = leaked_parts[0]
        elif arrays.sliding_extreme(np.minimum, matched, settings.min_words).any():
            leak_type = "excerpt"
        else:
            return None
        return {
            "leak": leak_type,
            **{f"{name}_overlap": overlaps.get(name) for name in parts},
        }

    def _excerpts(
        self, entry_starts: np.ndarray, entry_offsets: np.ndarray
    ) -> bm25.Excerpts:
        """Return the ranges of entry terms that must each be enough to retrieve their item as a candidate."""
        settings = self.settings
        lengths = np.diff(entry_offsets)
        windows = arrays.concat_ranges(
            entry_offsets[:-1], np.maximum(lengths - settings.excerpt_words + 1, 0)
        )

        # A part shorter than one n-gram may fall in the next passage, so the longer part alone must retrieve the item.
        question_len = self._question_words[self.item_of]
        answer_len = np.diff(self._bounds)[self.item_of] - question_len
        shorter_len = np.minimum(question_len, answer_len)
        longer_len = np.maximum(question_len, answer_len)
        offset = (
            self._bounds[self.item_of]
            + np.where(question_len < answer_len, question_len, 0)
            - entry_starts
        )
        needs_excerpt = (
            (shorter_len < settings.run_words)
            & (offset >= 0)
            & (offset + longer_len <= lengths)
        )
        return bm25.Excerpts(
            np.append(windows, (entry_offsets[:-1] + offset)[needs_excerpt]),
            np.append(
                np.full(len(windows), settings.excerpt_words), longer_len[needs_excerpt]
            ),
            settings.threshold,
        )


def _split_into_entries(
    offsets: np.ndarray, settings: LeakSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's item index, start offset and length. Adjacent entries overlap by ``excerpt_words - 1``."""
    lengths = np.diff(offsets)
    overlap = settings.excerpt_words - 1
    n_entries = np.maximum(
        -(-(lengths - overlap) // (settings.entry_words - overlap)), lengths > 0
    )
    item = arrays.parent_indices(n_entries)
    entry_no = arrays.concat_ranges(0, n_entries)
    start, next_start = (
        (entry_no + step) * (lengths[item] - overlap) // n_entries[item]
        for step in (0, 1)
    )
    return item, offsets[item] + start, next_start + overlap - start


def _build_shards(items: DataFrame, settings: LeakSettings) -> list[_Shard]:
    fields = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    text_cols = (
        F.coalesce(F.col(field).cast("string"), F.lit("")).alias(field)
        for field in fields
    )
    distinct_df = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    items_df, metrics = materialize_with_metrics(
        distinct_df, n_bytes=F.sum(F.octet_length(F.concat(*fields)))
    )
    n_shards = -(-(metrics["n_bytes"] or 0) // SHARD_BYTES)
    if n_shards <= 1:
        return [_Shard(items_df)] * n_shards

    shard_col = F.pmod(F.xxhash64("item_id", *fields), F.lit(n_shards))
    sharded_df = items_df.select(
        *fields, shard_col.alias("shard"), F.concat(*fields).alias("content")
    )
    counts_df = tasks.map_batches(
        sharded_df, _count_words, _WORD_COUNTS_SCHEMA, settings=settings
    )
    counts_df, totals = materialize_with_metrics(
        counts_df, n_entries=F.sum("n_starting"), n_words=F.sum("n_uses")
    )
    agg_df = counts_df.groupBy("word").agg(
        F.sum("n_holding").alias("n_holding"), F.collect_set("shard").alias("shards")
    )
    freq_df = materialize(
        agg_df.select("word", "n_holding", F.explode("shards").alias("shard"))
    )
    return [
        _Shard(
            items_df.filter(shard_col == shard),
            _BenchmarkStats(freq_df.filter(F.col("shard") == shard), **totals),
        )
        for shard in range(n_shards)
    ]


def _count_words(
    batches: tasks.Batches, settings: LeakSettings
) -> Iterator[tasks.Columns]:
    """Count, per shard and word, the entries containing it, the entries starting with it and its total occurrences."""
    for batch in tasks.slice_batches(batches, "content"):
        vocabulary, terms, offsets = _item_terms(
            batch.drop_columns("content").to_pylist()
        )
        item, starts, lengths = _split_into_entries(offsets[::2], settings)
        if not len(item):
            continue
        entry = arrays.parent_indices(lengths)
        shard = batch["shard"].to_numpy()[item]
        pairs = shard[entry] << 32 | terms[arrays.concat_ranges(starts, lengths)]
        pairs, pair_indices, n_occurrences = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        yield {
            "shard": pairs >> 32,
            "word": vocabulary.take(pairs & 0xFFFFFFFF),
            "n_holding": np.bincount(np.unique(pair_indices << 32 | entry) >> 32),
            "n_starting": np.bincount(
                pair_indices[arrays.run_starts(entry)], minlength=len(pairs)
            ),
            "n_uses": n_occurrences,
        }


def _broadcast_index(shard: _Shard, settings: LeakSettings) -> Broadcast | None:
    """Build and broadcast a shard's index, or return None if the shard has no words."""
    benchmark = _BenchmarkIndex(
        shard.items.toArrow().sort_by("item_id").to_pylist(), settings, shard.counts
    )
    return (
        None
        if benchmark.index is None
        else shard.items.sparkSession.sparkContext.broadcast(benchmark)
    )


def _search_shards(
    docs: DataFrame, shards: list[_Shard], settings: LeakSettings
) -> DataFrame:
    leaks = []
    for shard in shards:
        if shared := _broadcast_index(shard, settings):
            leaks.append(
                materialize(
                    tasks.map_batches(
                        documents.select_texts(docs, *KEY_COLUMNS),
                        _search,
                        _LEAKS_SCHEMA,
                        shared=shared,
                    )
                )
            )
            shared.unpersist()
    return reduce(
        DataFrame.union, leaks, create_empty_df(docs.sparkSession, _LEAKS_SCHEMA)
    )


def _is_clean(text: Column, shared: Broadcast) -> Column:
    def is_clean(texts: pa.Array) -> pa.Array:
        indexed_batch = pa.record_batch(
            {"row": np.arange(len(texts)), "text": texts.fill_null("")}
        )
        clean_mask = np.ones(len(texts), bool)
        for batch in tasks.slice_batches([indexed_batch]):
            contaminated_rows = [
                leak["row"]
                for leak in _find_leaks_in_texts(batch["text"], shared.value)
            ]
            clean_mask[batch["row"].to_numpy()[contaminated_rows]] = False
        return pa.array(clean_mask)

    return F.arrow_udf(is_clean, "boolean")(text)


def _item_terms(items: list[dict]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode items, returning the vocabulary, the term ids and the offsets of each question and answer."""
    words, offsets = normalized_words(
        pa.array([part for item in items for part in _split_item(item)], pa.string())
    )
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _split_item(item: dict) -> tuple[str, str]:
    if "text" not in item:
        return item["question"], item["answer"]
    text = item["text"]
    answer_start = max(
        (match.end() for match in _SENTENCE_BREAK.finditer(text)), default=len(text)
    )
    return text[:answer_start], text[answer_start:]


def _runs(terms: np.ndarray, length: int) -> Iterator[tuple[int, ...]]:
    term_list = terms.tolist()
    return zip(*(term_list[shift:] for shift in range(length)))


def _match_spans(
    part: np.ndarray, text: np.ndarray, spans: list[tuple[int, int]], ngram_size: int
) -> tuple[np.ndarray, set[int]]:
    """Return a mask of the part's words matched in the spans, and their text positions. A short part is one n-gram."""
    length = min(ngram_size, len(part))
    part_ngrams = set(_runs(part, length))
    matched_ngrams = set()
    text_positions = set()
    for start, end in spans:
        for text_position, ngram in enumerate(_runs(text[start:end], length), start):
            if ngram in part_ngrams:
                matched_ngrams.add(ngram)
                text_positions.update(range(text_position, text_position + length))
    matched = np.zeros(len(part), bool)
    for position, ngram in enumerate(_runs(part, length)):
        if ngram in matched_ngrams:
            matched[position : position + length] = True
    return matched, text_positions


def _occurs_nearby(
    part: np.ndarray, text: np.ndarray, positions: set[int], max_gap: int
) -> bool:
    """Return whether the part occurs verbatim within ``max_gap`` words of ``positions`` without overlapping them."""
    target = tuple(part.tolist())
    radius = max_gap + len(part)
    for boundary in (
        position
        for position in positions
        if not {position - 1, position + 1} <= positions
    ):
        start = max(boundary - radius, 0)
        for position, ngram in enumerate(
            _runs(text[start : boundary + radius + 1], len(part)), start
        ):
            if ngram == target and positions.isdisjoint(
                range(position, position + len(part))
            ):
                return True
    return False


def _search(batches: tasks.Batches, shared: Broadcast) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        if leaks := _find_leaks_in_texts(batch["text"], shared.value):
            columns = {name: [leak[name] for leak in leaks] for name in leaks[0]}
            yield tasks.select_columns(
                batch, ["doc_id", *KEY_COLUMNS], columns["row"]
            ) | columns


def _find_leaks_in_texts(texts: pa.Array, benchmark: _BenchmarkIndex) -> list[dict]:
    """Return the verified leaks, each with the index of its text as ``row``."""
    words, offsets = normalized_words(texts)
    terms = pc.index_in(words, benchmark.vocabulary).fill_null(-1).to_numpy()
    rows, starts, queries = _split_into_passages(
        terms, offsets, benchmark.settings.entry_words
    )
    passage, entry, scores = benchmark.index.search(
        *queries, benchmark.settings.threshold
    )
    candidates = defaultdict(list)
    for hit, candidate in enumerate(
        zip(rows[passage].tolist(), benchmark.item_of[entry].tolist())
    ):
        candidates[candidate].append(hit)
    return [
        {
            "row": row,
            "item_id": benchmark.item_ids[item],
            "bm25_score": scores[hits].max(),
            **leak,
        }
        for (row, item), hits in candidates.items()
        if (
            leak := benchmark.verify(
                item,
                terms[offsets[row] : offsets[row + 1]],
                starts[passage[hits]].tolist(),
            )
        )
    ]


def _split_into_passages(
    terms: np.ndarray, offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Return each passage's text index and start, plus the passages' distinct in-vocabulary terms with offsets."""
    row, start, length = arrays.cut(np.diff(offsets), stride)
    in_vocab = np.flatnonzero(terms >= 0)
    passage = arrays.parent_indices(length)[in_vocab]
    pairs = passage << 32 | terms[in_vocab]
    pairs = np.sort(np.concatenate([pairs, pairs[start[passage] > 0] - (1 << 32)]))
    pairs = pairs[arrays.run_starts(pairs)]
    return (
        row,
        start,
        (pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(row) + 1) << 32)),
    )
