"""Find pairs of 64-bit values within a small Hamming distance using a binary trie self-join.

A sorted array is an implicit trie: each node is a range of values with a common prefix, and its children split that
range on the first differing bit. Nodes are traversed in pairs. Each mismatch in the prefix bits fixed in both nodes
counts toward the distance budget, and a pair that exceeds the budget is pruned along with its descendants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Node pairs expanded per vectorized step. Depth-first traversal bounds the memory used by pending pairs.
_PAIRS_PER_STEP = 1 << 16
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)
# Prefix masks, indexed by the number of low-order suffix bits to exclude.
_PREFIX_MASKS = np.append(~(_POWERS_OF_TWO - np.uint64(1)), np.uint64(0))


def find_close_pairs(
    values: np.ndarray, roots: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all values in the same trie with a Hamming distance of at most ``budget``.

    ``roots`` holds the start index of each trie. Values within a trie must be distinct and sorted ascending.
    """
    cumulative_ones = np.zeros((64, len(values) + 1), np.int32)
    np.cumsum(
        (values & _POWERS_OF_TWO[:, None]) > 0, axis=1, out=cumulative_ones[:, 1:]
    )

    def count_suffix_bits(nodes: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            _POWERS_OF_TWO, values[nodes[0]] ^ values[nodes[1] - 1], "right"
        )

    def split_nodes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (start, end), bit = nodes, count_suffix_bits(nodes) - 1
        split_point = end - (cumulative_ones[bit, end] - cumulative_ones[bit, start])
        return np.stack([start, split_point]), np.stack([split_point, end])

    root_nodes = np.stack([roots, np.append(roots[1:], len(values))])
    stack = [(root_nodes, root_nodes)]
    while stack:
        left, right = stack.pop()
        left_suffix_bits = count_suffix_bits(left)
        right_suffix_bits = count_suffix_bits(right)
        suffix_bits = np.maximum(left_suffix_bits, right_suffix_bits)
        in_budget = (
            np.bitwise_count(
                (values[left[0]] ^ values[right[0]]) & _PREFIX_MASKS[suffix_bits]
            )
            <= budget
        )
        is_self_pair = left[0] == right[0]
        is_match = in_budget & ~is_self_pair & (suffix_bits == 0)
        if is_match.any():
            yield left[0, is_match], right[0, is_match]

        zeros, ones = split_nodes(left[:, is_self_pair & (suffix_bits > 0)])
        should_expand = in_budget & ~is_self_pair & (suffix_bits > 0)
        split_left = left_suffix_bits >= right_suffix_bits
        children = split_nodes(np.where(split_left, left, right)[:, should_expand])
        unsplit = np.where(split_left, right, left)[:, should_expand]
        left = np.hstack([zeros, ones, zeros, *children])
        right = np.hstack([zeros, ones, ones, unsplit, unsplit])
        for start in range(0, left.shape[1], _PAIRS_PER_STEP):
            stack.append(
                (
                    left[:, start : start + _PAIRS_PER_STEP],
                    right[:, start : start + _PAIRS_PER_STEP],
                )
            )


def label_components(values: np.ndarray, roots: np.ndarray, budget: int) -> np.ndarray:
    """Label each value with the lowest index in its connected component, without materializing all close pairs."""
    labels = np.arange(len(values))
    for left, right in find_close_pairs(values, roots, budget):
        while (labels[left] != labels[right]).any():
            pair_labels = labels[left], labels[right]
            np.minimum.at(labels, np.maximum(*pair_labels), np.minimum(*pair_labels))
            while (labels[labels] != labels).any():
                labels = labels[labels]
    return labels
