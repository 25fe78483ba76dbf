"""Exact nearest neighbor search in Hamming space using multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. Step s probes table s mod m at radius
s div m. Any code not seen by the end of that step differs in more than s bits, so a query terminates
once its k-th verified distance is at most s.
"""

import math
from collections.abc import Iterator

import numpy as np

from lendwheel.llm.arrays import lengths_to_offsets, batch_slices, concat_ranges, runs

_MAX_SEGMENT_BITS = 20
_LOOKUPS_PER_BATCH = 2**19


class MultiIndex:
    """An index over binary codes, given as one row of bytes each. Ties are broken by row order."""

    def __init__(self, codes: np.ndarray, k: int):
        self._rows = _first_k_occurrences(codes, k)
        self._k = min(k, len(self._rows))
        self._words = _to_uint64_words(codes[self._rows])
        self._bits = 8 * codes.shape[1]
        segment_bits = min(max(len(self._rows).bit_length() - 1, 1), _MAX_SEGMENT_BITS)
        self._segments = np.array_split(
            np.arange(self._bits), math.ceil(self._bits / segment_bits)
        )
        self._tables = [
            (
                np.argsort(keys),
                lengths_to_offsets(np.bincount(keys, minlength=2 ** len(segment))),
            )
            for segment, keys in zip(
                self._segments, self._keys(codes[self._rows]), strict=True
            )
        ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's k nearest codes, nearest first."""
        num_rows = len(self._rows)
        keys = self._keys(queries)
        query_words = _to_uint64_words(queries)
        # Results are encoded as distance * num_rows + row. Initial sentinels exceed any real distance.
        top_k = np.tile(
            (self._bits + 1) * num_rows + np.arange(self._k), (len(queries), 1)
        )
        active_ids, step = np.arange(len(queries)), 0
        while len(active_ids):
            radius, table_id = divmod(step, len(self._tables))
            for query_ids, row_ids in self._probe(
                table_id, radius, keys[table_id], active_ids
            ):
                distances = np.bitwise_count(
                    query_words[query_ids] ^ self._words[row_ids]
                ).sum(axis=1, dtype=int)
                self._keep_best(top_k, query_ids, distances * num_rows + row_ids)
            active_ids = active_ids[top_k[active_ids, -1] // num_rows > step]
            step += 1
        return self._rows[top_k % num_rows], top_k // num_rows

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(pos: int) -> np.ndarray:
            return (codes[:, pos // 8] >> pos % 8 & 1).astype(np.int32)

        segments = map(np.ndarray.tolist, self._segments)
        return [
            sum(get_bit(pos) << (pos - segment[0]) for pos in segment)
            for segment in segments
        ]

    def _probe(
        self, table_id: int, radius: int, keys: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) pairs whose segments differ in exactly ``radius`` bits."""
        row_ids, offsets = self._tables[table_id]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for query_batch in batch_slices(
            np.full(len(query_ids), len(flip_masks)), _LOOKUPS_PER_BATCH
        ):
            buckets = (keys[query_ids[query_batch], None] ^ flip_masks).ravel()
            probe_query_ids = np.repeat(query_ids[query_batch], len(flip_masks))
            sizes = offsets[buckets + 1] - offsets[buckets]
            for probe_batch in batch_slices(sizes, _LOOKUPS_PER_BATCH):
                candidate_ids = row_ids[
                    concat_ranges(offsets[buckets[probe_batch]], sizes[probe_batch])
                ]
                yield np.repeat(
                    probe_query_ids[probe_batch], sizes[probe_batch]
                ), candidate_ids

    def _keep_best(
        self, top_k: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        is_better = candidates < top_k[query_ids, -1]
        stride = (self._bits + 2) * len(self._rows)
        updated_ids = np.unique(query_ids[is_better])
        existing = updated_ids[:, None] * stride + top_k[updated_ids]
        new = query_ids[is_better] * stride + candidates[is_better]
        merged = np.union1d(existing, new)
        top_indices = np.searchsorted(merged, updated_ids * stride)[
            :, None
        ] + np.arange(self._k)
        top_k[updated_ids] = merged[top_indices] % stride


def _first_k_occurrences(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each code's first k occurrences. Later duplicates cannot be in the top k."""
    words = _to_uint64_words(codes)
    order = np.lexsort(words.T)
    starts, counts = runs(*words[order].T)
    return np.sort(order[concat_ranges(starts, np.minimum(counts, k))])


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
