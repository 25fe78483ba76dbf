"""Split texts into super-k-mers: runs of consecutive word windows that share a minimiser.

A window's minimiser is the minimum hash of its phrases (word n-grams). It depends only on the
window's words, so identical windows go to the same bucket. Adjacent windows usually share a
minimiser and are shuffled as one string, so shuffle volume is about three times the text size
rather than one copy of the text per word in the window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lendwheel.llm.arrays import extend_hashes, runs, splitmix64, rolling_hashes
from lendwheel.llm.words import Words

PHRASE_WORDS = 8
# Longer runs only occur in periodic text. Split them so record size is bounded for any document.
_MAX_WINDOWS = 1024
_COMMON_PHRASE_SLOTS = 2**22
_COMMON_PHRASE_PENALTY = np.uint64(2**63)


class SuperKmers(NamedTuple):
    """Super-k-mers as parallel arrays: text index in the batch, start word, window count, etc."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray
    strings: pa.Array


class Minimisers:
    """A minimiser ordering that ranks ``common_phrases`` last to avoid bucket skew.

    A common phrase occurs in many different windows. Using it as their minimiser would send them
    all to one bucket, so it is only selected when a window contains no rarer phrase.
    """

    def __init__(self, window_words: int, common_phrases: np.ndarray):
        self._window = window_words
        self._is_common = np.zeros(_COMMON_PHRASE_SLOTS, bool)
        self._is_common[common_phrases % _COMMON_PHRASE_SLOTS] = True

    def cut(self, texts: pa.Array) -> SuperKmers:
        """Split a batch into super-k-mers. In their strings, each word is followed by one space."""
        words = Words(texts)
        joined, offsets = words.spaced()
        hashes = hash_phrases(joined, offsets, self._window)
        is_common = self._is_common[hashes % _COMMON_PHRASE_SLOTS]
        sort_keys = hashes.view(np.uint64)
        sort_keys[is_common] |= _COMMON_PHRASE_PENALTY

        window_starts = words.windows(self._window)
        min_hashes = _sliding_minimum(
            sort_keys, self._window - phrase_width(self._window) + 1
        )[window_starts]
        text_idx = words.text_of[window_starts]
        positions = window_starts - words.first[text_idx]
        run_starts, run_lengths = runs(min_hashes, text_idx, positions // _MAX_WINDOWS)
        first_word = window_starts[run_starts]
        ends = offsets[first_word + run_lengths + self._window - 1]
        spans = zip(offsets[first_word].tolist(), ends.tolist(), strict=True)
        strings = pa.array(
            [joined[start:end] for start, end in spans], pa.large_binary()
        )
        return SuperKmers(
            text_idx[run_starts],
            positions[run_starts],
            run_lengths,
            splitmix64(min_hashes[run_starts]),
            strings,
        )


def phrase_width(window_words: int) -> int:
    return min(PHRASE_WORDS, window_words)


def hash_phrases(joined: bytes, offsets: np.ndarray, window_words: int) -> np.ndarray:
    """Return a non-negative hash of the phrase starting at each word of ``Words.spaced``.

    The hash is only used for bucketing, so it covers just each word's length and its first and
    last eight bytes.
    """
    padded = np.frombuffer(joined + bytes(8), np.uint8)
    uint64_view = sliding_window_view(padded, 8).view("<u8")[:, 0]
    starts = offsets[:-1]
    lengths = np.diff(offsets) - 1
    unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    prefix = uint64_view[starts] << unused_bits >> unused_bits
    suffix = uint64_view[starts + np.maximum(lengths - 8, 0)] << unused_bits
    word_hashes = splitmix64(extend_hashes(prefix, suffix) + lengths.view(np.uint64))
    hashes = splitmix64(rolling_hashes(word_hashes, phrase_width(window_words)))
    return (hashes >> np.uint64(1)).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
