import random
from itertools import pairwise

import pyarrow as pa

from lendwheel.llm import components
from lendwheel.llm.components import EDGE_SCHEMA, connected_components
from lendwheel.llm.workers import rebatch_by_key
from tests.llm.support import find_connected_components, table
from tests.support import largest_partition_share


def test_chain_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-300, 300), 600)
    edges = [*pairwise(chain), *((5_000, leaf) for leaf in range(1_000, 2_000))]
    edges += [
        (rng.randrange(6_000, 7_000), rng.randrange(6_000, 7_000)) for _ in range(600)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)

    result = connected_components(
        table(spark, edges + edges[:50], EDGE_SCHEMA, 8)
    ).collect()
    assert sorted(result) == sorted(
        edge for edge in roots.items() if edge[0] != edge[1]
    )


def test_giant_component_root_does_not_skew_shards(spark, monkeypatch):
    max_shares = []
    shard_edges = components._to_both_shards

    def shard_and_record_skew(edges_df, num_shards):
        max_shares.append(largest_partition_share(shard_edges(edges_df, num_shards)))
        return shard_edges(edges_df, num_shards)

    monkeypatch.setattr(components, "_to_both_shards", shard_and_record_skew)
    tree_df = spark.range(1, 16_001).selectExpr("id AS node", "id DIV 30 AS parent")
    result = (
        connected_components(tree_df, links_per_shard=1_000)
        .groupBy("parent")
        .count()
        .collect()
    )
    assert result == [(0, 16_000)]
    assert max(max_shares) < 0.12


def test_empty_input_and_self_loops_produce_no_components(spark):
    for edges in ([], [(1, 1)]):
        assert connected_components(table(spark, edges, EDGE_SCHEMA)).collect() == []


def test_rebatch_splits_only_at_key_boundaries():
    keys = [[1, 1], [1, 2], [], [2], [3], [4, 5, 5]]
    batches = (pa.record_batch({"key": pa.array(part, pa.int64())}) for part in keys)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2], [3, 4], [5, 5]]
