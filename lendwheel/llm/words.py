"""Vectorised whitespace tokenisation that avoids allocating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName, is_true
from lendwheel.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

SPACE = ord(" ")


def has_word(text: ColumnOrName) -> Column:
    """Return whether the text contains anything other than ASCII whitespace. False for null."""
    return is_true(F.ltrim(text, F.lit(string.whitespace)) != "")


def normalize_whitespace(column: str) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim. Null becomes an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(column, F.lit("")), whitespace_pattern, " ")
    )


class Words:
    """A batch of texts tokenised on ASCII whitespace, with words indexed across the whole batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_offsets[t]`` and has
    ``counts[t]`` words, starting at word index ``first[t]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = unpack_binary(texts)
        self._inside = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.counts)

    @cached_property
    def values(self) -> pa.Array:
        """The words as an Arrow binary array."""
        return pack_binary(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def ids(self) -> np.ndarray:
        """Return the dictionary-encoded ID of each word. IDs are only valid within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def windows(self, width: int) -> np.ndarray:
        """Return the index of the first word of each sliding window of ``width`` words."""
        return concat_ranges(self.first[:-1], self.window_counts(width))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by a space, and their byte offsets in it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], SPACE, np.uint8)
        buffer[is_word_byte] = self.data[self._inside]
        return buffer.tobytes(), offsets
