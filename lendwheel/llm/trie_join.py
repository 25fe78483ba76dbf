"""Hamming-distance search over 64-bit fingerprints using a binary trie self-join."""

from collections.abc import Iterator

import numpy as np

from lendwheel.llm.arrays import lengths_to_offsets, concat_ranges

_PAIRS_PER_BATCH = 2**17
_POSITION_BITS = 32


class BinaryTries:
    """Path-compressed tries, one per contiguous range of distinct fingerprints sorted ascending.

    Nodes are numbered in level order, starting with the roots, and siblings have adjacent indices.
    Each node represents the common bit prefix of all fingerprints in its subtree.
    """

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        # Split each range between the two adjacent fingerprints with the highest differing bit.
        heights = np.bitwise_count(
            _smear_highest_bit(fingerprints[1:] ^ fingerprints[:-1])
        )
        split_keys = heights.astype(np.int64) << _POSITION_BITS | np.arange(
            len(heights)
        )

        offsets = lengths_to_offsets(sizes)
        levels = [(offsets[:-1], offsets[1:] - 1)]
        while len(internal_nodes := np.flatnonzero(np.subtract(*levels[-1]))):
            first, last = (bound[internal_nodes] for bound in levels[-1])
            candidates = split_keys[concat_ranges(first, last - first)]
            max_keys = np.maximum.reduceat(
                candidates, lengths_to_offsets(last - first)[:-1]
            )
            split_index = max_keys % 2**_POSITION_BITS
            levels.append(
                (_interleave(first, split_index + 1), _interleave(split_index, last))
            )

        first, last = map(np.concatenate, zip(*levels, strict=True))
        self._example = fingerprints[first]
        self._open_bits = _smear_highest_bit(self._example ^ fingerprints[last])
        self._left_child = len(sizes) + 2 * (np.cumsum(first < last) - 1)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all fingerprint pairs in the same trie within Hamming distance ``max_distance``.

        Traverses pairs of nodes, starting from every sibling pair. A pair is pruned as soon as its
        prefixes, compared up to the shorter one, differ in more than ``max_distance`` bits.
        """
        left_children = self._left_child[self._open_bits > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _PAIRS_PER_BATCH:
                stack += zip(
                    np.array_split(nodes_a, 2), np.array_split(nodes_b, 2), strict=True
                )
                continue
            suffix_mask = self._open_bits[nodes_a] | self._open_bits[nodes_b]
            distances = np.bitwise_count(
                (self._example[nodes_a] ^ self._example[nodes_b]) & ~suffix_mask
            )
            is_candidate = distances <= max_distance
            is_leaf_pair = suffix_mask == 0
            if np.any(is_match := is_candidate & is_leaf_pair):
                yield self._example[nodes_a[is_match]], self._example[nodes_b[is_match]]
            if np.any(should_descend := is_candidate & ~is_leaf_pair):
                stack.append(
                    self._descend(nodes_a[should_descend], nodes_b[should_descend])
                )

    def _descend(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each pair into two by replacing the shorter-prefix node with each of its children."""
        expand_a = self._open_bits[nodes_a] >= self._open_bits[nodes_b]
        child = self._left_child[np.where(expand_a, nodes_a, nodes_b)]
        return _interleave(child, child + 1), np.repeat(
            np.where(expand_a, nodes_b, nodes_a), 2
        )


def _smear_highest_bit(values: np.ndarray) -> np.ndarray:
    """Return a mask for each value covering its highest set bit and all lower bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
