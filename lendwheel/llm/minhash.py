"""MinHash signatures over character shingles, LSH banding, and exact Jaccard similarity."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from lendwheel.llm.arrays import (
    to_code_points,
    extend_hashes,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    splitmix64,
)

# Small enough for the working arrays to fit in the CPU cache.
_CHARS_PER_BATCH = 2**16
_COLUMNS_PER_BATCH = 2**13
_GOLDEN_RATIO = {
    np.uint32: np.uint32(0x9E3779B1),
    np.uint64: np.uint64(0x9E3779B97F4A7C15),
}
_EMPTY_SLOT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A line shorter than ``shingle_chars`` is a single shingle. The number of bands, each with
    ``band_rows`` rows, is chosen so that a pair at the threshold is found with probability
    ``recall``; recall is much higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    band_rows: int = 6
    recall: float = 0.995

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(math.log(1 - self.recall, 1 - self.threshold**self.band_rows))

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return a 64-bit key for each line and band. Lines that share a key are candidates."""
        slots = self.bands * self.band_rows
        keys = np.tile(splitmix64(np.arange(self.bands)), (len(lines), 1))
        line_costs = np.fromiter(map(len, lines), np.int64) + slots
        for batch in batch_slices(line_costs, _CHARS_PER_BATCH):
            signatures = _compute_signatures(lines[batch], self.shingle_chars, slots)
            for band_row in np.hsplit(signatures, self.band_rows):
                keys[batch] = extend_hashes(keys[batch], band_row)
        return splitmix64(keys)

    def matches(
        self, lines: Sequence[str], block_sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the matching pairs within consecutive blocks of lines, as (2, n) index arrays."""
        offsets = lengths_to_offsets(block_sizes)
        lengths = np.fromiter(map(len, lines), np.int64)
        for batch in batch_slices(
            np.add.reduceat(lengths, offsets[:-1]), _CHARS_PER_BATCH
        ):
            start = offsets[batch.start]
            end = offsets[batch.stop]
            yield start + np.hstack(
                list(self._compare(lines[start:end], block_sizes[batch]))
            )

    def _compare(
        self, lines: Sequence[str], block_sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        shingles = _SortedShingles(lines, block_sizes, self.shingle_chars)
        offsets = lengths_to_offsets(block_sizes)
        pair_blocks = np.flatnonzero(block_sizes == 2)
        pairs = np.array([offsets[pair_blocks], offsets[pair_blocks] + 1])
        yield pairs[
            :,
            self._similar(
                shingles.recurring()[pair_blocks], *shingles.set_sizes[pairs]
            ),
        ]
        for block in np.flatnonzero(block_sizes > 2).tolist():
            set_sizes = shingles.set_sizes[offsets[block] : offsets[block + 1]]
            is_similar = self._similar(
                shingles.shared(block), set_sizes[:, None], set_sizes
            )
            pairs = np.array(is_similar.nonzero())
            yield offsets[block] + pairs[:, pairs[0] < pairs[1]]

    def _similar(
        self, intersection: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        return intersection / (left_size + right_size - intersection) >= self.threshold


class _SortedShingles:
    """Shingles for blocks of lines, sorted within each block so that equal shingles are adjacent.

    Each entry is a 64-bit shingle hash with the line index packed into the low bits.
    """

    def __init__(self, lines: Sequence[str], block_sizes: np.ndarray, width: int):
        hashes, counts = _hash_shingles(lines, width, np.uint64)
        line_mask = np.uint64(2 ** len(lines).bit_length() - 1)
        entries = hashes & ~line_mask | segment_ids(counts).view(np.uint64)
        self._first_lines = lengths_to_offsets(block_sizes)
        self._bounds = lengths_to_offsets(counts)[self._first_lines]
        for start, end in pairwise(self._bounds.tolist()):
            entries[start:end].sort()

        adjacent_xor = np.empty(len(entries) + 1, np.uint64)
        np.bitwise_xor(entries[1:], entries[:-1], out=adjacent_xor[1:-1])
        adjacent_xor[self._bounds] = line_mask + 1
        self._same_shingle = adjacent_xor <= line_mask
        self._same_entry = adjacent_xor[:-1] == 0
        self._line = (entries & line_mask).view(np.int64)
        self.set_sizes = counts - np.bincount(
            self._line[self._same_entry], minlength=len(lines)
        )

    def recurring(self) -> np.ndarray:
        """Count cross-line shingle repeats per block. For two lines, this is the intersection size."""
        repeat_indices = np.flatnonzero(self._same_shingle[:-1] & ~self._same_entry)
        return np.diff(np.searchsorted(repeat_indices, self._bounds))

    def shared(self, block: int) -> np.ndarray:
        """Return a block's pairwise intersection sizes, as a matrix product over repeated shingles."""
        start, end = self._bounds[block : block + 2]
        start_line, end_line = self._first_lines[block : block + 2]
        same_shingle = self._same_shingle[start : end + 1]
        (repeated,) = (same_shingle[:-1] | same_shingle[1:]).nonzero()
        rows = self._line[start + repeated] - start_line
        columns = (~same_shingle[repeated]).cumsum() - 1

        intersections = np.zeros((end_line - start_line, end_line - start_line))
        while len(columns):
            batch_end = columns.searchsorted(_COLUMNS_PER_BATCH)
            incidence = np.zeros(
                (len(intersections), columns[batch_end - 1] + 1), np.float32
            )
            incidence[rows[:batch_end], columns[:batch_end]] = 1
            intersections += incidence @ incidence.T
            rows = rows[batch_end:]
            columns = columns[batch_end:] - _COLUMNS_PER_BATCH
        return intersections


def _compute_signatures(lines: Sequence[str], width: int, slots: int) -> np.ndarray:
    """Compute MinHash signatures using one-permutation hashing (Shrivastava, 2017).

    Each shingle is hashed once and assigned to one slot, which keeps its minimum hash. Each empty
    slot is densified from the first non-empty slot in its own fixed random probe order. Two lines
    then agree in a slot with probability equal to their Jaccard similarity.
    """
    hashes, counts = _hash_shingles(lines, width, np.uint32)
    signatures = np.full((len(lines), slots), _EMPTY_SLOT, np.uint32)
    flat_indices = np.repeat(
        np.arange(len(lines), dtype=np.uint32) * np.uint32(slots), counts
    )
    flat_indices += (hashes >> np.uint32(16)) * np.uint32(slots) >> np.uint32(16)
    np.minimum.at(signatures.ravel(), flat_indices, hashes)

    flat = signatures.ravel()
    original = signatures.ravel().copy()
    empty_indices = np.flatnonzero(flat == _EMPTY_SLOT)
    slot_ids = empty_indices % slots
    for probe_offsets in _densification_offsets(slots):
        fill_values = original[empty_indices + probe_offsets[slot_ids]]
        flat[empty_indices] = fill_values
        if not len(remaining := np.flatnonzero(fill_values == _EMPTY_SLOT)):
            break
        empty_indices = empty_indices[remaining]
        slot_ids = slot_ids[remaining]
    return signatures


@cache
def _densification_offsets(slots: int) -> np.ndarray:
    """Return the relative offset of the slot to probe, for each attempt and slot."""
    probe_orders = np.argsort(
        splitmix64(np.arange(slots * slots)).reshape(slots, slots), axis=0
    )
    return probe_orders - np.arange(slots)


def _hash_shingles(
    lines: Sequence[str], width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return one shingle hash of type ``dtype`` per character, and the hash count for each line.

    Short lines are padded to ``width``. Positions too close to the end of a line for a full shingle
    repeat the line's first shingle.
    """
    padded = [line.ljust(width, "\n") for line in lines]
    counts = np.fromiter(map(len, padded), np.int64)
    offsets = lengths_to_offsets(counts)
    code_points = to_code_points("".join(padded) + "\n" * (width - 1)).astype(
        dtype, copy=False
    )
    hashes = np.zeros(offsets[-1], dtype)
    multiplier = _GOLDEN_RATIO[dtype]
    for i in range(width):
        hashes += code_points[i : i + len(hashes)]
        hashes *= multiplier
    hashes ^= hashes >> 15
    hashes *= multiplier
    hashes[offsets[1:, None] - np.arange(1, width)] = hashes[offsets[:-1, None]]
    return hashes, counts
