"""Byte-level BPE for DataFrames: encoding, decoding and incremental edits of encoded text.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training reads. They match tiktoken's ids without special tokens. The rank file is read on the
driver and broadcast, so executors do not need a local copy.
"""

from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lendwheel.llm.arrays import pack_binary, strings, unpack_binary
from lendwheel.llm.frames import with_struct_fields
from lendwheel.llm.prefix_bpe import PrefixEncoder, parse_ranks
from lendwheel.llm.token_memo import CACHE_BATCH_BYTES, TOKEN_ID_DTYPE, TokenCache
from lendwheel.llm.words import SPACE
from lendwheel.llm.workers import Columns, make_arrow_udf

# Standard pre-tokenization pattern for byte-level vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_ENCODED_SCHEMA = "ids binary, n_tokens long"


def encode_texts(df: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize each row's full ``text``, adding the ``ids`` and ``n_tokens`` columns.

    Null text is treated as empty and produces no ids. Rows are encoded independently, so duplicate
    rows get identical results.
    """
    encode_udf = _make_codec_udf(df, ranks_file, _Codec.encode, _ENCODED_SCHEMA)
    return with_struct_fields(df, encode_udf("text"))


def decode_ids(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding the ``decoded`` column.

    Null ids decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD.
    """
    decode_udf = _make_codec_udf(df, ranks_file, _Codec.decode, "decoded binary")
    return with_struct_fields(df, decode_udf("ids"))


def encode_and_decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Apply ``encode_texts`` then ``decode_ids`` using one Python worker per task instead of two."""
    round_trip_udf = _make_codec_udf(
        df, ranks_file, _Codec.round_trip, f"{_ENCODED_SCHEMA}, decoded binary"
    )
    return with_struct_fields(df, round_trip_udf("text"))


def apply_incremental_edit(df: DataFrame, ranks_file: str) -> DataFrame:
    """Update ``ids`` and ``n_tokens`` for a text edit, re-encoding only the surrounding words.

    The characters in the zero-based range [``edit_start``, ``edit_end``) are replaced with
    ``replacement``. A null or too large position means the end of the text, so two null positions
    append. A null replacement deletes the range. The result matches encoding the full edited text.
    """
    edit_udf = _make_codec_udf(df, ranks_file, _Codec.edit, _ENCODED_SCHEMA)
    positions = (F.col(name).cast("long") for name in ("edit_start", "edit_end"))
    return with_struct_fields(df, edit_udf("ids", *positions, "replacement"))


class _Codec:
    def __init__(self, rank_file_content: bytes):
        ranks = parse_ranks(rank_file_content)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocab = [
            tokens_by_rank.get(rank, _REPLACEMENT_BYTES)
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._tokens = pa.array(vocab, pa.large_binary())
        # This regex engine uses the same Unicode version as tiktoken's, so letter classes match.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._encoder = PrefixEncoder(ranks)
        self._memo = TokenCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> Columns:
        data, text_offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_starts(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, chunk_offsets = self._memo.encode(pack_binary(data, boundaries))
        offsets = chunk_offsets[np.searchsorted(boundaries, text_offsets)]
        return {"ids": pack_binary(ids, offsets), "n_tokens": np.diff(offsets)}

    def decode(self, packed_ids: pa.Array) -> Columns:
        raw, offsets = unpack_binary(packed_ids)
        if np.any(offsets % TOKEN_ID_DTYPE.itemsize):
            raise ValueError("ids must hold whole 32-bit integers")
        data, token_offsets = self._bytes_of(raw.view(TOKEN_ID_DTYPE))
        return {
            "decoded": pack_binary(
                data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
            )
        }

    def round_trip(self, texts: pa.Array) -> Columns:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["ids"])

    def edit(
        self,
        packed_ids: pa.Array,
        starts: pa.Array,
        ends: pa.Array,
        replacements: pa.Array,
    ) -> Columns:
        ids = (
            np.frombuffer(packed or b"", TOKEN_ID_DTYPE)
            for packed in packed_ids.to_pylist()
        )
        edits = starts.to_pylist(), ends.to_pylist(), strings(replacements)
        edited = list(map(self._splice, ids, *edits))
        return {
            "ids": [row_ids.tobytes() for row_ids in edited],
            "n_tokens": list(map(len, edited)),
        }

    def _splice(
        self, ids: np.ndarray, start: int | None, end: int | None, replacement: str
    ) -> np.ndarray:
        data, token_offsets = self._bytes_of(ids)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        start, end = (
            len(data) if pos is None else char_offsets.take(pos, mode="clip")
            for pos in (start, end)
        )
        end = max(start, end)
        boundaries = _find_word_starts(data)
        left = boundaries[boundaries + 1 < start].max(initial=0)
        right = boundaries[boundaries >= end].min(initial=len(data))
        prefix = data[left:start].tobytes()
        suffix = data[end:right].tobytes()
        new_ids = self._encode_text(
            (prefix + replacement.encode() + suffix).decode(errors="replace")
        )
        head_end, tail_start = np.searchsorted(token_offsets, [left, right])
        return np.concatenate(
            [ids[:head_end], np.array(new_ids, TOKEN_ID_DTYPE), ids[tail_start:]]
        )

    def _bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return unpack_binary(self._tokens.take(np.minimum(ids, len(self._tokens) - 1)))

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for match, _ in self._split(text):
            ids += self._encoder.encode(match.encode())
        return ids

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode in sorted order so each chunk reuses most prefix results from the previous one.
        ids_by_chunk = {chunk: self._encode_text(chunk) for chunk in sorted(chunks)}
        encoded = [ids_by_chunk[chunk] for chunk in chunks]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), lengths


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces followed by a byte that cannot start a whitespace character.

    A ``SPLIT_PATTERN`` match always starts at each of these offsets.
    """
    spaces = np.flatnonzero((data[:-1] == SPACE) & (data[1:] > SPACE))
    return spaces[~np.isin(data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES)]


@lru_cache(maxsize=1)
def _get_codec(rank_file_content: bytes) -> _Codec:
    """Return the worker's cached codec, so later tasks reuse its warm token cache."""
    return _Codec(rank_file_content)


def _make_codec_udf(
    df: DataFrame, ranks_file: str, method: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    spark = df.sparkSession
    broadcast_ranks = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())
    return make_arrow_udf(
        spark,
        lambda *columns: method(_get_codec(broadcast_ranks.value), *columns),
        schema,
        CACHE_BATCH_BYTES,
    )
