"""Pack document chunks into as few fixed-length training sequences as possible.

A single plan covers the whole corpus, which avoids half-empty sequences at the end of each
partition. Only the chunk count per length is collected to the driver. Chunks are indexed within
each length, and the plan maps index ranges to sequences.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.llm.frames import staged
from lendwheel.llm.packing_plan import Placement, plan_packing
from lendwheel.relational.rows import create_literal_df
from lendwheel.session import get_shuffle_partitions
from lendwheel.sources.schemas import LONG, build_schema

_PLAN_SCHEMA = build_schema(**dict.fromkeys([*Placement._fields, "first_number"], LONG))


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    *,
    groups: int = 256,
    large_share: float = 1 / 3,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``chunks_df`` must have ``doc_id``, ``piece`` and ``length`` columns. Chunks longer than
    ``large_share`` of the capacity are packed by linear grouping into ``groups`` size classes, and
    the rest by best-fit decreasing.

    Chunks of equal length are interchangeable and are ordered by their ids, so the result is
    deterministic for a given number of shuffle partitions. Duplicate rows and rows with null ids
    each get their own position. Both columns are null for a chunk whose length is null, below 1 or
    above the capacity.
    """
    spark = chunks_df.sparkSession
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark)))
    size = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    staged_df = staged(
        chunks_df.select(
            F.struct("*").alias("row"), size.alias("size"), salt.alias("lane")
        )
    )

    length_counts = dict(
        staged_df.filter(F.col("size") > 0).groupBy("size").count().collect()
    )
    placements = plan_packing(length_counts, capacity, groups, large_share)
    plan_df = create_literal_df(spark, _with_start_indices(placements), _PLAN_SCHEMA)

    slot_index = F.col("number") - F.col("first_number")
    join_condition = (F.col("size") == F.col("length")) & slot_index.between(
        0, F.expr("sequences * copies - 1")
    )
    placed_df = _number_chunks_by_length(staged_df).join(
        F.broadcast(plan_df), join_condition, "left"
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("copies")
    )
    offset = F.col("offset") + slot_index % F.col("copies") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return placed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(chunks.ids, F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            ids.alias("ids"),
            chunks.doc_id.alias("doc_ids"),
            chunks.offset.alias("offsets"),
        )
    )


def _number_chunks_by_length(staged_df: DataFrame) -> DataFrame:
    """Number the chunks of each size from 0, salting by ``lane`` to avoid skew on common sizes."""
    size_window = Window.partitionBy("size").orderBy("lane")
    bucket_offset = (F.sum("count").over(size_window) - F.col("count")).alias("before")
    bucket_offsets_df = (
        staged_df.groupBy("size", "lane").count().select("size", "lane", bucket_offset)
    )
    bucket_window = Window.partitionBy("size", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    chunk_index = F.col("before") + F.row_number().over(bucket_window) - 1
    return staged_df.join(bucket_offsets_df, ["size", "lane"]).withColumn(
        "number", chunk_index
    )


def _with_start_indices(placements: list[Placement]) -> Iterator[tuple[int, ...]]:
    placed_counts = Counter()
    for placement in placements:
        yield *placement, placed_counts[placement.length]
        placed_counts[placement.length] += placement.sequences * placement.copies
