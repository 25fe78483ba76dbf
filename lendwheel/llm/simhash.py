"""Near-duplicate detection with SimHash, using a self-join of binary tries.

Fingerprints are deduplicated before the search, which is partitioned by subtree. If the bits are
split into d + 1 blocks, two fingerprints within Hamming distance d match on at least one block.
Each block therefore gets its own trie with that block's bits as the prefix, and nodes only need to
be compared within a subtree below that prefix. A subtree that is too large for one task is split
recursively in the same way, on the bits that are not yet fixed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendwheel.llm.arrays import segment_ids, batch_slices, concat_ranges, runs
from lendwheel.llm.components import EDGE_SCHEMA, connected_components, union_find
from lendwheel.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    repartition_and_sort,
    select_keyed_texts,
    salted_left_join,
    staged,
    unique_column_name,
    with_struct_fields,
)
from lendwheel.llm.trie_join import BinaryTries
from lendwheel.llm.words import Words
from lendwheel.llm.workers import (
    Batches,
    Columns,
    map_batches,
    make_arrow_udf,
    rebatch_by_key,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SUBTREE_LEAVES = 2**16

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_TEXTS_PER_BATCH = 4096


def with_fingerprints(df: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a long ``fingerprint`` column holding the 64-bit SimHash of each text.

    Shingles are ASCII-lowercased words, joined by spaces and hashed with XXH64. Repeated shingles
    count each time, and a text shorter than ``shingle_words`` forms a single shingle. A bit is set
    if more than half of the hashes have it set, so ties give 0. Null or blank text hashes to 0.
    """
    fingerprint_fn = partial(_fingerprint_batch, width=shingle_words)
    return with_struct_fields(
        df, make_arrow_udf(df.sparkSession, fingerprint_fn, "fingerprint long")("text")
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``fingerprint`` and near-duplicate group.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and ``kept`` flags that document. Ties between
    different texts with that id are broken by a hash of the text. Identical rows get identical
    results. Null ids sort last, and null or blank texts are grouped like any other text. Other
    columns are ignored.
    """
    fingerprinted = staged(
        with_fingerprints(select_keyed_texts(documents), shingle_words).drop("text")
    )
    doc_key = F.struct(*DOCUMENT_KEY_COLUMNS)
    distinct = staged(
        fingerprinted.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )

    edges = build_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    parents = connected_components(edges).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("parent", "fingerprint").alias("root")
    members = distinct.join(parents, "fingerprint", "left").select(
        "fingerprint", "first", root
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    groups = salted_left_join(members, representatives, "root", "fingerprint").select(
        "fingerprint", "leader"
    )
    return salted_left_join(fingerprinted, groups, "fingerprint", "doc_id").select(
        *fingerprinted.columns,
        F.col("leader.doc_id").alias("component_id"),
        (doc_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document ``simhash_groups`` keeps for each group, once even if it is repeated."""
    key_col = unique_column_name(documents, "key")
    kept_df = simhash_groups(documents, shingle_words, max_distance).filter("kept")
    kept_keys = kept_df.select(F.struct(*DOCUMENT_KEY_COLUMNS).alias(key_col))
    # Match the join key types exactly so that dropDuplicates can reuse the join's shuffle.
    keyed_df = documents.withColumn(
        key_col, document_key().cast(kept_keys.schema[key_col].dataType)
    )
    representatives = keyed_df.join(kept_keys, key_col, "left_semi")
    return representatives.dropDuplicates([key_col]).drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Return edges between distinct fingerprints, preserving the components of all close pairs."""
    subtree = F.struct("fixed_bits", F.expr("fingerprint & fixed_bits").alias("prefix"))
    # A subtree with more leaves than this is guaranteed to have enough free bits to split again.
    is_oversized = F.col("count") > max(subtree_leaves, 2**max_distance)
    pending = fingerprints.withColumn("fixed_bits", F.lit(0).cast("long"))
    masks = [0]
    leaf_dfs = []
    while masks:
        exploded = pending.withColumn(
            "fixed_bits", F.explode(_refine_masks(masks, max_distance + 1))
        )
        assigned = exploded.select("fingerprint", subtree.alias("subtree"))
        oversized = assigned.groupBy("subtree").count().filter(is_oversized)
        masks = [
            mask
            for (mask,) in oversized.select("subtree.fixed_bits").distinct().collect()
        ]
        if masks:
            with_counts = staged(
                salted_left_join(
                    assigned, oversized, "subtree", spread_by="fingerprint"
                )
            )
            pending = with_counts.filter(F.isnotnull("count")).select(
                "fingerprint", "subtree.fixed_bits"
            )
            assigned = with_counts.filter(F.isnull("count"))
        leaf_dfs.append(
            assigned.select("fingerprint", F.xxhash64("subtree").alias("tree"))
        )

    leaves = reduce(DataFrame.union, leaf_dfs)
    join_fn = partial(_join_subtrees, max_distance=max_distance)
    return map_batches(repartition_and_sort(leaves, "tree"), join_fn, EDGE_SCHEMA)


def _refine_masks(masks: list[int], num_blocks: int) -> Column:
    """Map a row's ``fixed_bits`` (one of ``masks``) to masks that each add a block of free bits."""
    entries = []
    for mask in masks:
        free_bits = np.array(
            [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        )
        child_masks = (
            mask | int(np.sum(1 << block))
            for block in np.array_split(free_bits, num_blocks)
        )
        entries += [
            F.lit(mask).cast("long"),
            F.array(*(F.lit(child_mask).cast("long") for child_mask in child_masks)),
        ]
    return F.create_map(*entries)[F.col("fixed_bits")]


def _join_subtrees(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tree"):
        tree_ids = batch["tree"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((fingerprints, tree_ids))
        order = order[runs(tree_ids[order], fingerprints[order])[0]]
        tries = BinaryTries(fingerprints[order], runs(tree_ids[order])[1])
        for left, right in tries.close_pairs(max_distance):
            yield union_find(left.view(np.int64), right.view(np.int64))


def _fingerprint_batch(texts: pa.Array, width: int) -> Columns:
    slices = batch_slices(np.ones(len(texts), int), _TEXTS_PER_BATCH)
    return {
        "fingerprint": np.concatenate(
            [_compute_simhash(texts[rows], width) for rows in slices]
        )
    }


def _compute_simhash(texts: pa.Array, width: int) -> np.ndarray:
    words = Words(texts)
    joined, offsets = words.spaced()
    joined = joined.lower()
    shingle_counts = np.maximum(words.window_counts(width), words.counts > 0)
    text_idx = segment_ids(shingle_counts)
    first_word = concat_ranges(words.first[:-1], shingle_counts)
    ends = offsets[np.minimum(first_word + width, words.first[text_idx + 1])] - 1
    spans = zip(offsets[first_word].tolist(), ends.tolist(), strict=True)
    hashes = np.array(
        [xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    # Counting byte values takes one eighth as many steps as counting individual bits.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, FINGERPRINT_BITS // 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
