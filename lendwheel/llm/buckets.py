"""Hash bucketing to shuffle many small records as a few packed rows, one per batch and bucket.

With one row per record, Spark's shuffle overhead would exceed the cost of processing the record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendwheel.llm.arrays import runs
from lendwheel.llm.workers import Batches, rebatch_by_key
from lendwheel.session import get_shuffle_partitions

# A task processes one bucket at a time, so it holds only about 1/N of its partition in memory.
BUCKETS_PER_PARTITION = 16


def get_bucket_count(documents: DataFrame) -> int:
    """Return the number of buckets.

    It scales with the input, so a low shuffle partition count does not increase memory use.
    """
    num_partitions = max(
        get_shuffle_partitions(documents.sparkSession), documents.rdd.getNumPartitions()
    )
    return num_partitions * BUCKETS_PER_PARTITION


def sort_into_buckets(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort records by bucket, the non-empty buckets and their offsets."""
    buckets = ((hashes >> np.uint64(8)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts, _ = runs(buckets[order])
    return order, buckets[order[starts]].astype(np.int32), np.append(starts, len(order))


def iter_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch of packed rows per bucket. The partition must be sorted by ``bucket``."""
    for batch in rebatch_by_key(batches, "bucket"):
        for start, length in zip(*runs(batch["bucket"].to_numpy()), strict=True):
            yield batch.slice(start, length)
