"""Exact top-k nearest neighbor search over binary codes.

The corpus is hash-partitioned by id into shards and the queries into blocks, so duplicate codes do
not cause skew. Every block searches the multi-index of every shard, and the top results for each
query are merged. Nothing is broadcast, so either side can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName, as_column
from lendwheel.llm.arrays import runs, unpack_binary
from lendwheel.llm.frames import repartition_and_sort, staged
from lendwheel.llm.multi_index import MultiIndex
from lendwheel.llm.workers import Batches, Columns, map_batches, rebatch_by_key

ROWS_PER_SHARD = 2**20
QUERIES_PER_BLOCK = 2**16


def binary_quantize(vector: ColumnOrName) -> Column:
    """Quantize a vector to one bit per element (1 if positive), zero-padded to whole bytes.

    Null and NaN elements map to 0. A null or empty vector returns null.
    """
    vector = as_column(vector)

    def encode_hex_byte(start: Column) -> Column:
        elements = (F.nanvl(F.get(vector, start + bit), F.lit(0.0)) for bit in range(8))
        bits = (
            F.when(element > 0, 128 >> bit).otherwise(0)
            for bit, element in enumerate(elements)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(starts, encode_hex_byte), "")),
    )


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = ROWS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query by Hamming distance.

    Both inputs need ``vec_id`` and a binary ``code``; other columns are ignored. The output has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``distance``. Ties are broken by the smaller id.
    A query that is also in the corpus matches itself.

    Only codes of equal length are compared, so a query may return fewer than ``k`` rows. Rows with a
    null id, or a null or empty code, are ignored. Inputs are deduplicated, and an id with several
    codes is queried, and can be matched, by each of them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = staged(_filter_valid_codes(queries))
    corpus_df = staged(_filter_valid_codes(corpus))
    num_blocks = max(math.ceil(queries_df.count() / block_queries), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(corpus_df.count() / shard_rows, parallelism / num_blocks)
    )

    def split_and_replicate(
        df: DataFrame, num_parts: int, num_replicas: int
    ) -> DataFrame:
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))
        ).alias("copy")
        return df.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(num_parts)).alias("part"),
            replica_id,
        )

    def assign_cells(
        df: DataFrame, shard_col: str, block_col: str, is_query: bool
    ) -> DataFrame:
        cell_id = (F.col(shard_col) * num_blocks + F.col(block_col)).alias("cell")
        code_length = F.length("code").alias("bytes")
        return df.select(
            cell_id, code_length, F.lit(is_query).alias("is_query"), "vec_id", "code"
        )

    cells_df = assign_cells(
        split_and_replicate(corpus_df, num_shards, num_blocks),
        "part",
        "copy",
        is_query=False,
    ).union(
        assign_cells(
            split_and_replicate(queries_df, num_blocks, num_shards),
            "copy",
            "part",
            is_query=True,
        )
    )
    candidates_df = map_batches(
        repartition_and_sort(cells_df, "cell", "bytes", "is_query", "vec_id"),
        partial(_search_cells, k=k),
        "query_id long, vec_id long, distance int",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    distinct_df = df.select(F.col("vec_id").cast("long"), "code").distinct()
    return distinct_df.filter(F.isnotnull("vec_id") & (F.length("code") > 0))


def _search_cells(batches: Batches, k: int) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "cell"):
        starts, sizes = runs(batch["cell"].to_numpy(), batch["bytes"].to_numpy())
        for cell in map(batch.slice, starts, sizes):
            query_start = cell["is_query"].false_count
            if 0 < query_start < len(cell):
                shard = cell[:query_start]
                block = cell[query_start:]
                indices, distances = MultiIndex(_to_code_matrix(shard), k).search(
                    _to_code_matrix(block)
                )
                yield {
                    "query_id": np.repeat(block["vec_id"].to_numpy(), indices.shape[1]),
                    "vec_id": shard["vec_id"].take(indices.ravel()),
                    "distance": distances.ravel(),
                }


def _to_code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_binary(batch["code"])[0].reshape(len(batch), -1)
