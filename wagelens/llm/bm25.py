"""A BM25 inverted index that returns every entry above a threshold, using block-max WAND (Ding and Suel, 2011).

Scores are normalized by the entry's self-score, so one threshold applies to all entries: a query scores 1 if it
contains all of an entry's terms. Blocks are aligned ranges of entry IDs, and each term stores its maximum impact per
block. Summing those maxima prunes most blocks without scanning them (Dimopoulos, Nepomnyachiy and Suel, 2013). In the
remaining blocks, WAND cursors skip to pivots, and only entries that can still reach the threshold are scored. Each
step is vectorized over a batch of queries.

An entry that must match a low-scoring excerpt needs a lower threshold. This is implemented by scaling up its impacts
during the search, so that the other entries in its block are still pruned at the original threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wagelens.llm import arrays

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

# Terms in at least this fraction of blocks store their maxima in a dense row. The block size limits how many qualify.
_DENSE_FRACTION = 1 / 8
# Limits memory use by capping the number of (query, block) pairs and open cursors per step.
_CELLS_PER_STEP = 1 << 19
# Prevents rounding error in the summed upper bounds from pruning an entry that is exactly at the threshold.
_TOLERANCE = 1e-9


class Excerpts(NamedTuple):
    """Spans of indexed terms, each within one entry. A query containing a span matches its entry at ``threshold``."""

    starts: np.ndarray
    lengths: np.ndarray
    threshold: float


class CollectionStats(NamedTuple):
    """Collection-wide statistics: the document frequency of each indexed term, the entry count and the word count."""

    n_holding: np.ndarray
    n_entries: int
    n_words: int


class BM25Index:
    """An index over entries given as a flat array of term IDs with offsets. Entries must not be empty.

    When indexing a shard of a larger collection, pass the global ``statistics`` so scores match the full index.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        excerpts: Excerpts | None = None,
        statistics: CollectionStats | None = None,
    ) -> None:
        lengths = np.diff(offsets)
        self.n_entries = len(lengths)
        self._n_blocks = -(-len(lengths) // BLOCK_ENTRIES)
        postings = terms.astype(np.int64) * self.n_entries + arrays.parent_indices(
            lengths
        )
        postings, posting_idx, tf = np.unique(
            postings, return_inverse=True, return_counts=True
        )
        term, entry = np.divmod(postings, self.n_entries)

        stats = statistics or CollectionStats(
            np.bincount(term, minlength=n_terms), self.n_entries, len(terms)
        )
        idf = np.log1p(
            (stats.n_entries - stats.n_holding + 0.5) / (stats.n_holding + 0.5)
        )
        mean_length = stats.n_words / stats.n_entries
        weight = (
            idf[term]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * lengths[entry] / mean_length))
        )
        # Postings are sorted by term and entry. A trailing sentinel stops every cursor.
        self._postings = np.append(postings, n_terms * self.n_entries)
        impacts = weight / np.bincount(entry, weight)[entry]
        self._scales = np.ones(self.n_entries)
        if excerpts is not None:
            score_ratios = (
                _excerpt_scores(excerpts, posting_idx, impacts) / excerpts.threshold
            )
            np.minimum.at(
                self._scales, entry[posting_idx[excerpts.starts]], score_ratios
            )
        self._impacts = impacts / self._scales[entry]

        block_starts = arrays.run_starts(term, entry // BLOCK_ENTRIES)
        self._blocks = entry[block_starts] // BLOCK_ENTRIES
        # Clip upper bounds at 1, which meets every threshold. Larger values would only make their sums less precise.
        self._maxima = np.minimum(np.maximum.reduceat(self._impacts, block_starts), 1)
        self._block_max_at = np.repeat(
            self._maxima, np.diff(block_starts, append=len(term))
        )
        self._n_blocks_of = np.bincount(term[block_starts], minlength=n_terms)
        self._first_block_of = arrays.lengths_to_offsets(self._n_blocks_of)

        is_dense = self._n_blocks_of >= max(_DENSE_FRACTION * self._n_blocks, 2)
        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense_maxima = np.zeros((is_dense.sum(), self._n_blocks))
        row = self._dense_row[term[block_starts]]
        self._dense_maxima[row[row >= 0], self._blocks[row >= 0]] = self._maxima[
            row >= 0
        ]

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, entry ID and score of every match. Queries are ragged rows of distinct terms."""
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        sizes = np.diff(offsets)
        batch_size = max(_CELLS_PER_STEP // max(self._dense_maxima.shape), 1)
        for start in range(0, len(sizes), batch_size):
            batch = offsets[start : start + batch_size + 1]
            is_candidate = (
                self._block_bounds(terms[batch[0] : batch[-1]], np.diff(batch))
                >= threshold - _TOLERANCE
            )
            queries, blocks = np.nonzero(is_candidate)
            for chunk in arrays.chunk_by_size(sizes[start + queries], _CELLS_PER_STEP):
                query = start + queries[chunk]
                query_terms = terms[
                    arrays.concat_ranges(offsets[query], sizes[query])
                ].astype(np.int64)
                matches = self._wand(
                    arrays.parent_indices(sizes[query]),
                    query_terms,
                    blocks[chunk],
                    threshold - _TOLERANCE,
                )
                hits += [
                    (query[search_id], entry, score * self._scales[entry])
                    for search_id, entry, score in matches
                ]
        return tuple(map(np.concatenate, zip(*hits)))

    def _block_bounds(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the score upper bound for each query and block: the sum of the query terms' block maxima."""
        query = arrays.parent_indices(sizes)
        row = self._dense_row[terms]
        is_dense = row >= 0
        has_term = np.zeros((len(sizes), len(self._dense_maxima)))
        has_term[query[is_dense], row[is_dense]] = 1
        query, terms = query[~is_dense], terms[~is_dense]
        blocks_per_term = self._n_blocks_of[terms]
        maxima_idx = arrays.concat_ranges(self._first_block_of[terms], blocks_per_term)
        cells = (
            np.repeat(query * self._n_blocks, blocks_per_term)
            + self._blocks[maxima_idx]
        )
        sparse_bounds = np.bincount(
            cells, self._maxima[maxima_idx], len(sizes) * self._n_blocks
        )
        return has_term @ self._dense_maxima + sparse_bounds.reshape(len(sizes), -1)

    def _wand(
        self,
        search_id: np.ndarray,
        term: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> list[tuple]:
        """Run WAND search ``i`` over ``blocks[i]``, with one cursor for each ``term`` whose ``search_id`` is ``i``."""
        target = blocks * BLOCK_ENTRIES
        end = np.minimum(target + BLOCK_ENTRIES, self.n_entries)
        term_base = term * self.n_entries
        hits = []
        while len(search_id):
            cursor = np.searchsorted(self._postings, term_base + target[search_id])
            entry = self._postings[cursor] - term_base
            in_block = np.flatnonzero(entry < end[search_id])
            order = in_block[
                np.argsort(
                    search_id[in_block] * self.n_entries + entry[in_block],
                    kind="stable",
                )
            ]
            search_id = search_id[order]
            term_base = term_base[order]
            cursor = cursor[order]
            entry = entry[order]

            # The pivot is the entry of the first cursor at which the cumulative upper bound reaches the threshold.
            starts = arrays.run_starts(search_id)
            cum_bounds = np.append(0, np.cumsum(self._block_max_at[cursor]))
            pivots = np.searchsorted(cum_bounds, cum_bounds[starts] + threshold) - 1
            has_pivot = pivots < np.append(starts[1:], len(search_id))
            starts = starts[has_pivot]
            pivots = pivots[has_pivot]
            target = end.copy()
            target[search_id[starts]] = entry[pivots]

            # If no cursor is behind the pivot, score it and advance past it. Otherwise, skip those cursors to it.
            aligned = search_id[starts[entry[starts] == entry[pivots]]]
            on_pivot = entry == target[search_id]
            scores = np.bincount(
                search_id[on_pivot], self._impacts[cursor[on_pivot]], len(blocks)
            )
            matched = aligned[scores[aligned] >= threshold]
            hits.append((matched, target[matched], scores[matched]))
            target[aligned] += 1
            is_active = target[search_id] < end[search_id]
            search_id = search_id[is_active]
            term_base = term_base[is_active]
        return hits


def _excerpt_scores(
    excerpts: Excerpts, posting_idx: np.ndarray, impacts: np.ndarray
) -> np.ndarray:
    """Score each excerpt against its own entry. As in a query, a repeated term counts once."""
    order = np.argsort(posting_idx, kind="stable")
    prev_occurrence = np.full(len(posting_idx), -1)
    repeats = np.flatnonzero(np.diff(posting_idx[order]) == 0)
    prev_occurrence[order[repeats + 1]] = order[repeats]
    scores = np.zeros(len(excerpts.starts))
    token_impacts = impacts[posting_idx]
    for offset in range(excerpts.lengths.max(initial=0)):
        in_excerpt = offset < excerpts.lengths
        starts = excerpts.starts[in_excerpt]
        scores[in_excerpt] += token_impacts[starts + offset] * (
            prev_occurrence[starts + offset] < starts
        )
    return scores
