"""Exact substring deduplication across documents, using super-k-mer partitioning.

Super-k-mers are shuffled into buckets by minimiser, where the word windows are sorted and compared
directly, so equality never depends on a hash. Each task shuffles the text of a recurring
super-k-mer only once: its copies in later documents are already known to be duplicates, so heavily
repeated text does not skew any bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    batch_slices,
    concat_ranges,
    runs,
    splitmix64,
    unpack_binary,
)
from lendwheel.llm.buckets import get_bucket_count, iter_buckets, sort_into_buckets
from lendwheel.llm.frames import (
    left_join_value,
    document_key,
    repartition_and_sort,
    select_keyed_texts,
    staged,
    with_struct_fields,
)
from lendwheel.llm.super_kmers import Minimisers, hash_phrases, phrase_width
from lendwheel.llm.words import Words
from lendwheel.llm.workers import (
    Batches,
    Columns,
    limit_batch_bytes,
    map_batches,
    make_arrow_udf,
)

WINDOW_WORDS = 50

# Metadata shuffled with each super-k-mer. ``tag`` is the upper 32 bits of its minimiser.
_HEADER_DTYPE = np.dtype(
    {
        "names": ["doc_id", "version", "start", "windows", "bytes", "tag"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<i4", "<u4"],
    }
)
_NULL_DOC_ID = np.iinfo(np.int64).max
_BATCH_BYTES = 5 * 2**20
_WINDOWS_PER_BATCH = 2**17
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"

# Common phrases are estimated from a sample. They only affect bucket assignment, never the output.
_SAMPLED_DOCUMENTS, _SAMPLED_PHRASES = 0.1, 0.1
_MIN_COMMON_PHRASE_HITS = 4
_PHRASE_LANES, _MOST_COMMON_PER_LANE = 2**9, 2**9


def drop_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed`` and ``removed``.

    A word is removed if it lies in a window of ``window_words`` words that also occurs in a
    document with a smaller ``doc_id``. Windows are compared on the original input, ignoring
    whitespace. ``removed`` lists the passages as half-open ranges of word indices. Each word is
    removed along with its trailing whitespace; the rest of ``text`` is unchanged.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against
    each other, and null ids sort last.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    common_phrases_bc = spark.sparkContext.broadcast(
        _find_common_phrases(texts, window_words)
    )
    buckets = get_bucket_count(documents)

    def bucket_partition(batches: Batches) -> Iterator[Columns]:
        minimisers = Minimisers(window_words, common_phrases_bc.value)
        tracker = _DuplicateTracker()
        for batch in limit_batch_bytes(batches, "text", _BATCH_BYTES):
            yield from _bucket_super_kmers(batch, minimisers, tracker, buckets)

    bucketed_df = map_batches(
        texts, bucket_partition, "bucket int, headers binary, strings binary"
    )
    find_spans = partial(_find_duplicate_spans, window_words=window_words)
    spans = map_batches(
        repartition_and_sort(bucketed_df, "bucket"),
        find_spans,
        "doc_id long, version long, start int, end int",
    )
    span_list = F.collect_list(F.struct("start", "end")).alias("spans")
    spans_by_document = spans.groupBy(
        F.struct("doc_id", "version").alias("document")
    ).agg(span_list)
    join_key = document_key().dropFields("nameless")
    join_key = join_key.withField(
        "doc_id", F.coalesce(join_key.doc_id, F.lit(_NULL_DOC_ID))
    )
    joined_df, spans_col = left_join_value(
        documents, join_key, staged(spans_by_document)
    )
    return with_struct_fields(
        documents,
        make_arrow_udf(spark, _remove_spans, _RESULT_SCHEMA)("text", spans_col),
        joined_df,
    )


def _find_common_phrases(texts: DataFrame, window_words: int) -> np.ndarray:
    """Return the most frequent phrase hashes per shard. A global ranking would run in one task."""

    def sample_phrases(batches: Batches) -> Iterator[Columns]:
        rng = np.random.default_rng(0)
        for batch in limit_batch_bytes(batches, "text"):
            words = Words(batch["text"])
            starts = words.windows(phrase_width(window_words))
            sampled_starts = starts[rng.random(len(starts)) < _SAMPLED_PHRASES]
            yield {
                "phrase": hash_phrases(*words.spaced(), window_words)[sampled_starts]
            }

    sample_df = texts.select("text").sample(_SAMPLED_DOCUMENTS, seed=0)
    phrase_counts = (
        map_batches(sample_df, sample_phrases, "phrase long").groupBy("phrase").count()
    )
    shard_window = Window.partitionBy(F.col("phrase") % _PHRASE_LANES).orderBy(
        F.desc("count"), "phrase"
    )
    common_df = phrase_counts.filter(F.col("count") >= _MIN_COMMON_PHRASE_HITS)
    ranked_df = common_df.select(
        "phrase", F.row_number().over(shard_window).alias("rank")
    )
    return (
        ranked_df.filter(F.col("rank") <= _MOST_COMMON_PER_LANE)
        .toArrow()["phrase"]
        .to_numpy()
    )


class _DuplicateTracker:
    """Flags super-k-mers that the current task has also seen in a document with a smaller id.

    Only duplicated super-k-mers are carried over to the next batch, which covers the hot keys.
    """

    def __init__(self):
        self._strings = pa.array([], pa.large_binary())
        self._doc_ids = np.zeros(0, np.int64)

    def among(self, strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        encoded = pa.concat_arrays([strings, self._strings]).dictionary_encode()
        keys = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), _NULL_DOC_ID)
        np.minimum.at(min_doc_ids, keys, np.append(doc_ids, self._doc_ids))
        is_duplicate = doc_ids > min_doc_ids[keys[: len(strings)]]
        duplicate_keys = np.unique(keys[: len(strings)][is_duplicate])
        self._strings, self._doc_ids = (
            encoded.dictionary.take(duplicate_keys),
            min_doc_ids[duplicate_keys],
        )
        return is_duplicate


def _bucket_super_kmers(
    batch: pa.RecordBatch,
    minimisers: Minimisers,
    tracker: _DuplicateTracker,
    buckets: int,
) -> Iterator[Columns]:
    """Yield bucketed super-k-mers to compare, then header-only records for known duplicates."""
    kmers = minimisers.cut(batch["text"])
    headers = np.empty(len(kmers.text), _HEADER_DTYPE)
    headers["doc_id"] = batch["doc_id"].fill_null(_NULL_DOC_ID).to_numpy()[kmers.text]
    headers["version"] = batch["version"].to_numpy()[kmers.text]
    headers["start"], headers["windows"] = kmers.start, kmers.windows
    headers["bytes"] = pc.binary_length(kmers.strings)
    headers["tag"] = kmers.minimiser >> np.uint64(32)
    is_duplicate = tracker.among(kmers.strings, headers["doc_id"])

    candidate_idx = np.flatnonzero(~is_duplicate)
    order, bucket_ids, offsets = sort_into_buckets(
        kmers.minimiser[candidate_idx], buckets
    )
    data, string_offsets = unpack_binary(kmers.strings.take(candidate_idx[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    yield {
        "bucket": bucket_ids,
        "headers": pack_binary(headers[candidate_idx[order]], offsets),
        "strings": [
            compress(payload)
            for payload in np.split(data, string_offsets[offsets])[1:-1]
        ],
    }
    duplicates = headers[is_duplicate]
    order, bucket_ids, offsets = sort_into_buckets(
        splitmix64(duplicates["doc_id"]), buckets
    )
    packed_headers = pack_binary(duplicates[order], offsets)
    yield {
        "bucket": bucket_ids,
        "headers": packed_headers,
        "strings": [None] * len(bucket_ids),
    }


def _find_duplicate_spans(batches: Batches, window_words: int) -> Iterator[Columns]:
    decompress = zstandard.ZstdDecompressor().decompress
    for bucket in iter_buckets(batches):
        duplicates = _unpack_headers(bucket.filter(bucket["strings"].is_null()))
        yield _build_spans(
            duplicates, duplicates["start"], duplicates["windows"], window_words
        )

        records = bucket.drop_null()
        headers = _unpack_headers(records)
        data = np.frombuffer(
            b"".join(map(decompress, records["strings"].to_pylist())), np.uint8
        )
        strings = pack_binary(data, lengths_to_offsets(headers["bytes"]))
        for candidate_idx in _iter_cross_document_candidates(headers):
            yield _find_duplicate_windows(
                headers[candidate_idx], strings.take(candidate_idx), window_words
            )


def _iter_cross_document_candidates(headers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield indices of super-k-mers whose minimiser spans several documents, batched by minimiser."""
    order = np.argsort(headers["tag"])
    starts, sizes = runs(headers["tag"][order])
    doc_ids = headers["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    window_counts = np.add.reduceat(headers["windows"][order], starts, dtype=np.int64)
    for batch_slice in batch_slices(window_counts[is_shared], _WINDOWS_PER_BATCH):
        yield order[
            concat_ranges(starts[is_shared][batch_slice], sizes[is_shared][batch_slice])
        ]


def _find_duplicate_windows(
    headers: np.ndarray, strings: pa.Array, window_words: int
) -> Columns:
    """Sort all windows as word id sequences and return the spans duplicated in later documents."""
    words = Words(strings)
    starts = words.windows(window_words)
    kmer_idx = words.text_of[starts]
    word_ids = sliding_window_view(words.ids(), window_words)[starts]
    window_keys = word_ids.view(f"S{word_ids.itemsize * window_words}").ravel()
    duplicate_idx = np.flatnonzero(
        _seen_in_earlier_document(window_keys, headers["doc_id"][kmer_idx])
    )

    run_starts, run_lengths = runs(
        kmer_idx[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    run_kmers = kmer_idx[duplicate_idx[run_starts]]
    positions = (
        headers["start"][run_kmers]
        + starts[duplicate_idx[run_starts]]
        - words.first[run_kmers]
    )
    return _build_spans(headers[run_kmers], positions, run_lengths, window_words)


def _seen_in_earlier_document(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that also occur in a document with a smaller id."""
    order = np.argsort(keys)
    starts, sizes = runs(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = doc_ids[order] > np.repeat(
        np.minimum.reduceat(doc_ids[order], starts), sizes
    )
    return is_duplicate


def _unpack_headers(records: pa.RecordBatch) -> np.ndarray:
    return unpack_binary(records["headers"])[0].view(_HEADER_DTYPE)


def _build_spans(
    headers: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> Columns:
    keys = {name: headers[name].copy() for name in ("doc_id", "version")}
    return keys | {"start": starts.copy(), "end": starts + window_counts + (width - 1)}


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = Words(texts)
    word_offsets = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0))
    starts, ends = (
        word_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        ends, None, len(words) + 1
    )
    removed_idx = np.flatnonzero(np.cumsum(coverage_deltas))

    run_starts, run_lengths = runs(
        words.text_of[removed_idx], removed_idx - np.arange(len(removed_idx))
    )
    first_word = removed_idx[run_starts]
    text_idx = words.text_of[removed_idx[run_starts]]
    next_word_start = np.append(words.starts, len(words.data))[first_word + run_lengths]
    removed_bytes = (
        np.minimum(next_word_start, words.text_offsets[text_idx + 1])
        - words.starts[first_word]
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    retained_data = np.delete(
        words.data, concat_ranges(words.starts[first_word], removed_bytes)
    )
    deduplicated = pack_binary(
        retained_data,
        words.text_offsets - lengths_to_offsets(removed_bytes)[span_offsets],
    )

    span_starts = first_word - words.first[text_idx]
    removed_spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + run_lengths], ["start", "end"]
    )
    return {
        "text": pc.if_else(
            texts.is_valid(), deduplicated.view(pa.large_string()), None
        ),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(run_lengths)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
    }
