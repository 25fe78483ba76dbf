import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendwheel.llm import queries
from lendwheel.llm.hamming_search import find_nearest_neighbors, binary_quantize
from lendwheel.llm.multi_index import MultiIndex
from tests.llm.support import table, add_conflicting_columns


def brute_force_search(query_rows, corpus, k):
    for query_id, query_code in query_rows:
        distances = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in corpus
            if len(code) == len(query_code)
        )
        for rank, (distance, vec_id) in enumerate(distances[:k], start=1):
            yield query_id, rank, vec_id, distance


@pytest.mark.parametrize(
    ("rows", "size", "k"), [(1, 1, 3), (300, 1, 7), (3_000, 8, 10), (200, 21, 1)]
)
def test_multi_index_matches_full_scan(rows, size, k):
    codes, query_codes = np.vsplit(
        np.random.default_rng(0).integers(0, 256, (rows + 40, size), "u1"), [rows]
    )
    distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    neighbors, neighbor_distances = MultiIndex(codes, k).search(query_codes)
    assert np.array_equal(
        neighbors, np.argsort(distances, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(neighbor_distances, np.sort(distances, axis=1)[:, :k])


def test_sharded_search_handles_skewed_codes_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [(i, b"hot!" if i % 3 == 0 else rng.randbytes(4)) for i in range(600)]
    rows += [(-1, b"\x01"), (-2, b"\x03")]
    edge_cases = [(None, b"hot!"), (1_000, None), (1_001, b""), *rows[:30]]
    corpus_df = add_conflicting_columns(
        table(spark, rows + edge_cases, "vec_id long, code binary"), "rank", "cell"
    )
    result = find_nearest_neighbors(
        corpus_df, corpus_df, 5, shard_rows=100, block_queries=250
    ).collect()
    assert sorted(result) == sorted(brute_force_search(rows, rows, 5))
    assert find_nearest_neighbors(corpus_df, corpus_df.limit(0), 5).collect() == []
    assert find_nearest_neighbors(corpus_df.limit(0), corpus_df, 5).collect() == []


def test_binary_quantize_edge_cases(spark):
    vectors = [None, [], [1.0, -1.0, None, math.nan, 0.0, 2.0, -0.0, 3.0, 4.0]]
    df = table(spark, enumerate(vectors), "at int, vector array<float>").orderBy("at")
    assert df.select(binary_quantize("vector")).collect() == [
        (None,),
        (None,),
        (b"\x85\x80",),
    ]


def test_full_recall_on_sample_data(spark, large_data):
    rows = pq.read_table(f"{large_data}/embeddings.parquet").to_pylist()
    codes = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in rows
    ]
    expected = brute_force_search([row for row in codes if row[0] % 50 == 0], codes, 10)
    assert sorted(queries.nearest_embeddings(spark, large_data).collect()) == sorted(
        expected
    )
