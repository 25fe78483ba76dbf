"""Exact and near-duplicate line removal across a corpus.

Identical lines are first collapsed into one node. MinHash LSH generates candidate groups of nodes,
exact Jaccard similarity verifies the matches, and union-find merges them into connected components.
The first line of each component is kept. Only candidate lines are shuffled for comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.columns import ColumnOrName
from lendwheel.llm.arrays import runs, strings
from lendwheel.llm.components import EDGE_SCHEMA, connected_components, union_find
from lendwheel.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    left_join_value,
    document_key,
    repartition_and_sort,
    select_keyed_texts,
    staged,
    unique_column_name,
    with_struct_fields,
)
from lendwheel.llm.line_candidates import find_candidate_groups
from lendwheel.llm.minhash import LineSimilarity
from lendwheel.llm.words import has_word
from lendwheel.llm.workers import Batches, Columns, map_batches, rebatch_by_key
from lendwheel.relational.joins import join_lookup
from lendwheel.relational.rows import first_per_key

LINES_PER_BLOCK = 512
# Lines longer than this count as multiple lines when sizing blocks.
_LINE_BYTES = 4096
_POSITION_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "line_number")


def drop_repeated_lines(
    documents: DataFrame,
    similarity: LineSimilarity | None = None,
    block_lines: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Lines are split on line feeds and compared without normalization. Among transitively matching
    lines, the one with the lowest ``doc_id``, then line number, is kept; this also applies within a
    document. Lines without a word are always kept. Candidates are compared in blocks of about
    ``block_lines``, which does not affect the result.

    A null text stays null and has zero lines. Null ids sort last. Different texts with the same id
    are ordered by hash, while identical rows are treated as one document and get the same result.
    """
    similarity = similarity or LineSimilarity()
    nodes_df = staged(_get_distinct_lines(documents))
    candidates_df = staged(_find_candidate_lines(documents, nodes_df, similarity))
    parents_df = _cluster_candidates(candidates_df, similarity, block_lines)

    clustered_df = nodes_df.join(parents_df, "node", "left").withColumn(
        "root", F.coalesce("parent", "node")
    )
    retained_df = first_per_key(clustered_df, ["root"], _POSITION_COLUMNS)
    return _filter_lines(documents, _collect_per_document(retained_df, "line_number"))


def _get_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return one row per distinct line with its ``node`` id, ``digest`` and first position.

    Lines are considered equal if two independent 64-bit hashes both match.
    """
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    lines_df = (
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY_COLUMNS, exploded_lines)
        .filter(has_word("line"))
    )
    hash_cols = {"digest": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")}
    hashed_df = lines_df.withColumns(hash_cols).drop("line")
    distinct_df = first_per_key(hashed_df, list(hash_cols), _POSITION_COLUMNS)
    return distinct_df.select(
        "digest", *_POSITION_COLUMNS, F.monotonically_increasing_id().alias("node")
    )


def _find_candidate_lines(
    documents: DataFrame, nodes_df: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the nodes that share a band with another node, with their ``groups`` and ``line``."""
    groups = F.collect_set(F.struct("group", "large")).alias("groups")
    groups_df = (
        find_candidate_groups(documents, similarity).groupBy("digest").agg(groups)
    )
    doc_candidates_df = _collect_per_document(
        nodes_df.join(groups_df, "digest"), F.struct("node", "line_number", "groups")
    )
    joined_df, candidates_col = left_join_value(
        documents.select("doc_id", "text"), document_key(), staged(doc_candidates_df)
    )
    split_df = joined_df.filter(candidates_col.isNotNull()).select(
        candidates_col.alias("wanted"), _split_lines_once("lines")
    )
    candidates_with_text = F.transform(
        "wanted", lambda node: node.withField("line", F.get("lines", node.line_number))
    )
    return split_df.select(F.inline(candidates_with_text))


def _cluster_candidates(
    candidates_df: DataFrame, similarity: LineSimilarity, block_lines: int
) -> DataFrame:
    """Compute connected components of matching lines, avoiding all-pairs comparison in large groups.

    A large group is first split into blocks. If it still has multiple components, the lines outside
    its largest component are compared against all of its blocks so that no match is missed.
    """
    weight = F.ceil(F.octet_length("line") / _LINE_BYTES).alias("weight")
    members_df = candidates_df.select("node", "line", weight, F.inline("groups"))
    num_blocks = F.ceil(F.sum("weight") / block_lines).alias("blocks")
    block_counts_df = (
        members_df.filter("large").groupBy("group").agg(num_blocks).filter("blocks > 1")
    )
    blocked_df = join_lookup(members_df, block_counts_df, "group")
    parents_df = connected_components(
        _find_matches(
            _assign_tiles(blocked_df, _block_id("blocks"), F.lit(0)), similarity
        )
    )

    multi_block_df = blocked_df.filter(F.isnotnull("blocks"))
    if multi_block_df.isEmpty():
        return parents_df
    cross_block_tiles_df = _build_unmatched_tiles(
        multi_block_df.join(parents_df, "node", "left"), block_lines
    )
    return connected_components(
        parents_df.union(_find_matches(cross_block_tiles_df, similarity))
    )


def _build_unmatched_tiles(members_df: DataFrame, block_lines: int) -> DataFrame:
    """Build tiles that pair each line outside its group's largest component with the whole group."""
    clustered_df = members_df.withColumn("root", F.coalesce("parent", "node"))
    components_df = clustered_df.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    num_unmatched_blocks = F.ceil(
        (F.sum("weight") - F.max("weight")) / block_lines
    ).alias("straggler_blocks")
    main_root = F.max(F.struct("weight", "root")).root.alias("main_root")
    group_stats_df = (
        components_df.groupBy("group")
        .agg(main_root, num_unmatched_blocks)
        .filter("straggler_blocks > 0")
    )
    multi_component_df = join_lookup(clustered_df, group_stats_df, "group").filter(
        F.isnotnull("main_root")
    )

    def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
        return df.withColumn(
            "each", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
        )

    unmatched_df = replicate_rows(
        multi_component_df.filter("root != main_root"), "blocks"
    )
    all_members_df = replicate_rows(multi_component_df, "straggler_blocks")
    return _assign_tiles(
        unmatched_df, F.col("each"), _block_id("straggler_blocks")
    ).union(_assign_tiles(all_members_df, _block_id("blocks"), F.col("each")))


def _block_id(count_col: str) -> Column:
    """Return a line's block id. The hash includes the group, so blocks of similar groups overlap."""
    return F.pmod(F.xxhash64("group", "node"), F.col(count_col))


def _assign_tiles(
    members_df: DataFrame, tile_row: Column, tile_column: Column
) -> DataFrame:
    return members_df.select(
        F.xxhash64("group", tile_row, tile_column).alias("tile"), "node", "line"
    )


def _find_matches(tiles_df: DataFrame, similarity: LineSimilarity) -> DataFrame:
    verify = partial(_verify_tiles, similarity=similarity)
    return map_batches(repartition_and_sort(tiles_df, "tile"), verify, EDGE_SCHEMA)


def _verify_tiles(batches: Batches, similarity: LineSimilarity) -> Iterator[Columns]:
    """Compare the lines in each tile and yield the edges of a spanning forest of their matches."""
    for batch in rebatch_by_key(batches, "tile"):
        _, tile_sizes = runs(batch["tile"].to_numpy())
        matches = similarity.matches(strings(batch["line"]), tile_sizes)
        edges = [np.stack(list(union_find(*pairs).values())) for pairs in matches]
        yield union_find(*batch["node"].to_numpy()[np.hstack(edges)])


def _collect_per_document(nodes_df: DataFrame, value_col: ColumnOrName) -> DataFrame:
    return nodes_df.groupBy(F.struct(*DOCUMENT_KEY_COLUMNS)).agg(
        F.collect_list(value_col)
    )


def _filter_lines(documents: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Keep only the lines whose numbers are in ``retained_df``, plus any lines without a word."""
    joined_df, retained_indices = left_join_value(
        documents, document_key(), retained_df
    )
    lines_name = unique_column_name(joined_df, "lines")
    lines = F.col(lines_name)
    wordless_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~has_word(line), i))
    )
    indices = F.sort_array(
        F.concat(wordless_indices, F.coalesce(retained_indices, F.array()))
    )
    result = F.struct(
        F.array_join(F.transform(indices, lambda i: F.get(lines, i)), "\n").alias(
            "text"
        ),
        F.zeroifnull(F.array_size(lines)).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(lines) - F.array_size(indices))
        .cast("long")
        .alias("n_removed"),
    )
    return with_struct_fields(
        documents, result, joined_df.select("*", _split_lines_once(lines_name))
    )


def _split_lines_once(name: str) -> Column:
    """Split ``text`` into lines. The ``explode`` stops Spark from repeating the split for each line."""
    return F.explode(F.array(F.split("text", "\n"))).alias(name)
