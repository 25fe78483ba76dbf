"""LSH candidate generation: group distinct lines that share a MinHash band without shuffling text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from lendwheel.llm.arrays import (
    pack_binary,
    concat_ranges,
    runs,
    splitmix64,
    strings,
    unpack_binary,
)
from lendwheel.llm.buckets import get_bucket_count, iter_buckets, sort_into_buckets
from lendwheel.llm.frames import repartition_and_sort
from lendwheel.llm.minhash import LineSimilarity
from lendwheel.llm.workers import Batches, Columns, limit_batch_bytes, map_batches

# Matches the seed of Spark's xxhash64, so a line has the same digest in Python and in Spark.
_DIGEST_SEED = 42
_ENTRY_DTYPE = np.dtype([("key", np.uint64), ("digest", np.uint64)])
_BUCKET_BLOCK_SCHEMA = "bucket int, large boolean, entries binary"
_GROUP_SCHEMA = "group long, digest long, large boolean"
_BATCH_BYTES = 8 * 2**20
MAX_SMALL_GROUP_SIZE = 16


def find_candidate_groups(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return rows of ``group`` and ``digest`` (a member line's xxhash64), possibly with duplicates.

    A group of up to ``MAX_SMALL_GROUP_SIZE`` lines is identified by a hash of its members, so bands
    that match the same lines collapse into one group. A larger group is identified by its band key
    and flagged as ``large``.
    """
    buckets = get_bucket_count(documents)
    bucket_keys = partial(_bucket_band_keys, similarity=similarity, buckets=buckets)
    blocks_df = map_batches(documents.select("text"), bucket_keys, _BUCKET_BLOCK_SCHEMA)
    return map_batches(
        repartition_and_sort(blocks_df, "bucket"), _groups, _GROUP_SCHEMA
    )


def _bucket_band_keys(
    batches: Batches, similarity: LineSimilarity, buckets: int
) -> Iterator[Columns]:
    """Yield the band keys of a partition's lines, packed by bucket.

    Hot lines and keys appear in every batch, so tracking only the previous batch is enough to avoid
    shuffling them repeatedly.
    """
    previous_lines, large_keys = {}, np.zeros(0, np.uint64)
    for batch in limit_batch_bytes(batches, "text", _BATCH_BYTES):
        distinct_lines = dict.fromkeys("\n".join(strings(batch["text"])).split("\n"))
        lines, previous_lines = [
            line for line in distinct_lines if line not in previous_lines
        ], distinct_lines
        digests = [xxh64_intdigest(line.encode(), _DIGEST_SEED) for line in lines]
        entries = np.empty((len(lines), similarity.bands), _ENTRY_DTYPE)
        entries["key"] = similarity.band_keys(lines)
        entries["digest"] = np.array(digests, np.uint64)[:, None]
        entries = entries.ravel()

        # A key's bucket needs only enough of a task's lines to detect that the group is large. The
        # rest are already known members, so they are bucketed by digest to avoid hot-key skew.
        keys = entries["key"]
        is_excess = _excess_occurrence_mask(keys, MAX_SMALL_GROUP_SIZE + 1) | _is_in(
            keys, large_keys
        )
        large_keys = np.unique(keys[is_excess])
        for is_large, bucket_field in ((False, "key"), (True, "digest")):
            selected = entries[is_excess == is_large]
            order, bucket_ids, offsets = sort_into_buckets(
                selected[bucket_field], buckets
            )
            packed = pack_binary(selected.take(order), offsets)
            yield {
                "bucket": bucket_ids,
                "large": np.full(len(bucket_ids), is_large),
                "entries": packed,
            }


def _excess_occurrence_mask(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask selecting all but the first ``limit`` occurrences of each key."""
    sorted_keys = np.sort(keys)
    hot_indices = np.flatnonzero(
        _is_in(keys, sorted_keys[limit:][sorted_keys[limit:] == sorted_keys[:-limit]])
    )
    hot_indices = hot_indices[np.argsort(keys[hot_indices], kind="stable")]
    starts, sizes = runs(keys[hot_indices])
    mask = np.zeros(len(keys), bool)
    mask[hot_indices[concat_ranges(starts + limit, sizes - limit)]] = True
    return mask


def _groups(batches: Batches) -> Iterator[Columns]:
    for bucket in iter_buckets(batches):
        data, offsets = unpack_binary(bucket["entries"])
        large_flags = bucket["large"].to_numpy(zero_copy_only=False)
        entries = data.view(_ENTRY_DTYPE)
        known_large = np.repeat(large_flags, np.diff(offsets) // _ENTRY_DTYPE.itemsize)
        yield _rows(
            entries["key"][known_large],
            entries["digest"][known_large],
            known_large[known_large],
        )

        sorted_keys = np.sort(entries["key"])
        collisions = entries[
            ~known_large
            & _is_in(
                entries["key"], sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
            )
        ]
        collisions = collisions.take(
            np.lexsort((collisions["digest"], collisions["key"]))
        )
        collisions = collisions.take(runs(collisions["key"], collisions["digest"])[0])
        starts, sizes = runs(collisions["key"])
        membership_hashes = np.repeat(
            np.add.reduceat(splitmix64(collisions["digest"]), starts), sizes
        )
        is_large = np.repeat(sizes > MAX_SMALL_GROUP_SIZE, sizes)
        has_multiple = np.repeat(sizes > 1, sizes)
        group_ids = np.where(is_large, collisions["key"], membership_hashes)
        yield _rows(
            group_ids[has_multiple],
            collisions["digest"][has_multiple],
            is_large[has_multiple],
        )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _rows(group_ids: np.ndarray, digests: np.ndarray, is_large: np.ndarray) -> Columns:
    return {
        "group": group_ids.view(np.int64),
        "digest": digests.view(np.int64),
        "large": is_large,
    }
