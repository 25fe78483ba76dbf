"""Tokenize documents and split them into chunks that fit in a training sequence."""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lendwheel.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    strings,
    unpack_binary,
)
from lendwheel.llm.token_memo import CACHE_BATCH_BYTES, TOKEN_ID_DTYPE, TokenCache
from lendwheel.llm.words import Words
from lendwheel.llm.workers import Batches, Columns, limit_batch_bytes, map_batches

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 256
_IS_CAPITAL, _IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (ascii_uppercase, ascii_letters, '.,:;!?")#$%&*')
)
# A letter before a combining mark is not lowercased, because case affects Unicode composition.
_FIRST_COMBINING_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    *,
    by_word: bool = False
) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full chunks and a remainder. ``ids`` holds little-endian unsigned
    32-bit integers, and ``start`` is the chunk's token offset in the document. ``tokenizer_file``
    is a JSON file for the ``tokenizers`` library; it is broadcast, so executors need no local copy.

    Set ``by_word`` for a tokenizer that lowercases, drops whitespace and splits trailing
    punctuation from letters. Each distinct word is then encoded once, which produces the same ids
    many times faster.

    A null or empty text produces only the end id. Rows are processed independently, so duplicate
    rows produce duplicate chunks and a null ``doc_id`` stays null. Other columns are ignored.
    """
    definition = documents_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        encoder = _encoder(definition.value)
        encode = encoder.encode_by_word if by_word else encoder.encode_whole
        for batch in limit_batch_bytes(batches, "text", CACHE_BATCH_BYTES):
            ids, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_index = segment_ids(chunk_counts)
            chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_index] - chunk_index * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index,
                "start": chunk_index * capacity,
                "length": chunk_lengths,
                "ids": pack_binary(
                    np.insert(ids, offsets[1:], end_id),
                    lengths_to_offsets(chunk_lengths),
                ),
            }

    return map_batches(
        documents_df.select("doc_id", "text"), chunk_batches, _CHUNK_SCHEMA
    )


class _Encoder:
    """Encodes a batch of texts as a flat array of token ids and each text's offset into it."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = TokenCache(self._encode_words)

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            strings(texts), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _split_normalized_words(texts)
        ids, offsets = self._memo.encode(words)
        return ids, offsets[first_word_indices]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for word_batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(word_batch))
            )
        return np.array(ids, TOKEN_ID_DTYPE), np.concatenate(lengths)


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return normalized words ("Word." becomes "word" and ".") and each text's first word index."""
    words = Words(texts)
    data, offsets = unpack_binary(words.values)
    data = np.append(data, np.uint8(0))
    capital_offsets = offsets[_IS_CAPITAL[data[offsets]]]
    data[capital_offsets[data[capital_offsets + 1] < _FIRST_COMBINING_BYTE]] += ord(
        "a"
    ) - ord("A")

    punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION.take(data))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[offsets] = is_boundary[
        punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries), np.searchsorted(
        boundaries, offsets[words.first]
    )


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> _Encoder:
    """Return an encoder cached per worker, so that later tasks reuse its warm token cache."""
    return _Encoder(definition)
