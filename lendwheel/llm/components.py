"""Connected components of an edge table, computed with distributed union-find.

Nodes are hash-partitioned into shards of bounded size. In each iteration, every edge is sent to the
shards of both endpoints, and each shard runs union-find locally. The shard emits two-level stars: a
node points to the minimum node of its component in its own shard, and only that node points to the
overall minimum (Park et al., 2016). This limits skew, since even the root of a giant component
receives few edges from other shards.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.llm.arrays import extend_hashes, splitmix64
from lendwheel.llm.frames import staged
from lendwheel.llm.workers import Batches, Columns, map_batches

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_SHARD = 2**19


def connected_components(
    links: DataFrame, links_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each non-root ``node`` with the root (minimum node) of its component as ``parent``.

    ``links`` must match ``EDGE_SCHEMA``. Edges are undirected and may contain duplicates.
    """
    stars, checksum = staged(links), True
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(stars.count() / links_per_shard), parallelism)
    while checksum:
        schema = f"{EDGE_SCHEMA}, root long, disagreement long"
        stars = staged(
            map_batches(_to_both_shards(stars, shards), _union_find_shard, schema)
        )
        (checksum,) = stars.agg(F.bit_xor("disagreement")).first()
    return stars.filter("node != root").select("node", F.col("root").alias("parent"))


def union_find(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the minimum node of its component."""
    nodes, endpoints = np.unique([left, right], return_inverse=True)
    roots = nodes[_find_roots(len(nodes), endpoints)]
    return {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}


def _to_both_shards(links: DataFrame, shards: int) -> DataFrame:
    shard_columns = {
        f"{endpoint}_shard": F.pmod(F.hash(endpoint), F.lit(shards))
        for endpoint in ("node", "parent")
    }
    with_shards = links.select("node", "parent").withColumns(shard_columns)
    replicated = with_shards.withColumn(
        "shard", F.explode(F.array_distinct(F.array(*shard_columns)))
    )
    return replicated.repartitionById(shards, "shard")


def _union_find_shard(batches: Batches) -> Iterator[Columns]:
    """Yield each node's new ``parent``, plus its current ``root`` if this shard owns the node.

    Both shards of a cross-shard edge hash it together with the root they computed. These hashes
    XOR to zero over the whole table exactly when all shards agree, which signals convergence.
    """
    if not (shard_batches := list(batches)):
        return
    table = pa.concat_batches(shard_batches)
    links = {name: table[name].to_numpy() for name in table.schema.names}
    nodes, endpoints = np.unique([links["node"], links["parent"]], return_inverse=True)
    owner_shard = np.empty(len(nodes), np.int64)
    owner_shard[endpoints] = links["node_shard"], links["parent_shard"]
    root = _find_roots(len(nodes), endpoints)

    _, local_roots, star_ids = np.unique(
        owner_shard * len(nodes) + root, return_index=True, return_inverse=True
    )
    parent = local_roots[star_ids]
    parent[local_roots] = root[local_roots]

    low, high = np.sort(
        endpoints[:, owner_shard[endpoints[0]] != owner_shard[endpoints[1]]], axis=0
    )
    edge_hashes = np.unique(
        splitmix64(reduce(extend_hashes, splitmix64(nodes[[low, high, root[low]]])))
    )
    checksum = np.zeros(len(nodes), np.int64)
    checksum[0] = np.bitwise_xor.reduce(edge_hashes.view(np.int64))
    yield {
        "node": nodes,
        "parent": nodes[parent],
        "root": pa.array(nodes[root], mask=owner_shard != links["shard"][0]),
        "disagreement": checksum,
    }


def _find_roots(count: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, using root hooking and pointer jumping."""
    parent = np.arange(count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return parent
