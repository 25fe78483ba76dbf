"""Cache token ids for each distinct text chunk, since most words in a corpus are repeated."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwheel.llm.arrays import lengths_to_offsets, concat_ranges, strings

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 * 2**20
# Each batch lookup scans the entire cache, so batches are larger here than elsewhere.
CACHE_BATCH_BYTES = 5 * 2**20


class TokenCache:
    """Caches token ids by chunk, evicting the least frequently used entries above ``max_bytes``.

    ``encode_fn`` takes uncached chunks and returns their concatenated ids and per-chunk id counts.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._offsets = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.uint32)

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all chunks, concatenated in order, and each chunk's offset."""
        encoded = chunks.dictionary_encode()
        cache_idx = self._entries(encoded.dictionary)
        dictionary_idx = encoded.indices.to_numpy()
        starts = self._offsets[cache_idx]
        lengths = (self._offsets[cache_idx + 1] - starts)[dictionary_idx]
        token_ids = self._ids[concat_ranges(starts[dictionary_idx], lengths)]
        while self._size() > self._max_bytes and len(self._uses):
            self._forget_half()
        return token_ids, lengths_to_offsets(lengths)

    def _entries(self, distinct_chunks: pa.Array) -> np.ndarray:
        lookup_idx = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(lookup_idx >= 0)
        self._uses[hits] += 1
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[lookup_idx[hits]] = hits
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._uses) + np.arange(len(misses))
            self._remember(distinct_chunks.take(misses))
        return cache_idx

    def _remember(self, chunks: pa.Array) -> None:
        token_ids, lengths = self._encode(strings(chunks))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, token_ids.astype(TOKEN_ID_DTYPE))
        self._uses = np.append(self._uses, np.ones(len(chunks), np.uint32))

    def _size(self) -> int:
        return (
            self._chunks.nbytes
            + self._ids.nbytes
            + self._offsets.nbytes
            + self._uses.nbytes
        )

    def _forget_half(self) -> None:
        retained_idx = np.argsort(self._uses, kind="stable")[
            (len(self._uses) + 1) // 2 :
        ]
        lengths = np.diff(self._offsets)[retained_idx]
        self._ids = self._ids[concat_ranges(self._offsets[retained_idx], lengths)]
        self._chunks, self._offsets = self._chunks.take(
            retained_idx
        ), lengths_to_offsets(lengths)
        self._uses = self._uses[retained_idx] // 2
