"""Distributed running sums and ranks over a whole table, or over groups of any size.

A regular window processes each group in a single task. This module instead range-partitions rows
at sampled boundaries into buckets (``_slot``) of roughly equal size. A window runs within each
bucket, and totals from earlier buckets are added from a small offsets table. The rows are shuffled
once and returned sorted.

Only groups that reach a boundary can have rows in an earlier bucket, so the rows between two
boundaries need at most three offsets, one for each of these cells (``_cell``):

- the tail of the group that contains the lower boundary;
- the head of the group that contains the upper boundary;
- the rows that tie with the upper boundary.

A tied key can cover much of the table, in which case it is sampled as several boundaries. Its rows
share one result, which comes from the offsets without a window, so they are spread across that
many buckets.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import combine_cents, split_cents
from lendwheel.functions.columns import (
    ColumnOrName,
    as_column,
    first_match,
    literal_array,
)
from lendwheel.session import get_shuffle_partitions
from lendwheel.sources.schemas import INT

MIN_ROWS_PER_BUCKET = 100
TARGET_ROWS_PER_SLOT = 1_000_000
# These two cap the offsets table and the sample. Both scale up if there are more shuffle partitions.
MAX_BUCKETS = 2**15
MAX_SAMPLE_SIZE = 1_000_000
SAMPLES_PER_BUCKET = 200

_CELLS_PER_BUCKET = 3
_TAIL, _HEAD, _TIE = range(_CELLS_PER_BUCKET)


def descending(column: ColumnOrName) -> list[Column]:
    """Return ``order_by`` keys that sort a numeric column in descending order with nulls last."""
    column = as_column(column)
    return [column.isNull(), -column]


def add_running_totals(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    *,
    within: str | None = None,
    sums: Mapping[str, ColumnOrName] | None = None,
    rank: str | None = None,
) -> DataFrame:
    """Add running sums and a rank, and return the rows sorted by ``within``, then ``order_by``.

    Keys sort ascending with nulls first. ``sums`` maps each output column to the amount to sum over
    the group, up to and including the current row and its ties. Sums are exact to the cent, and
    null until the first non-null amount. ``rank`` names an output column that holds one plus the
    number of strictly preceding rows in the group.

    ``rows`` is scanned several times, so ``materialize`` it first if it is expensive to compute.
    """
    sums = sums or {}
    parts = {"_rows": F.lit(1)}
    for name, amount in sums.items():
        parts[f"_{name}_cents"], parts[f"_{name}_remainder"] = split_cents(amount)

    keyed_df = _add_sort_key(rows, within, order_by)
    boundaries = _RangeBoundaries(keyed_df.select("_key"))
    bucketed_df = boundaries.place(keyed_df)

    partition_cols = ["_slot", *filter(None, [within])]
    bucket_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    with_offsets = (
        bucketed_df.repartitionById(boundaries.slots, "_slot")
        .withColumns(
            {
                f"{name}_in_slot": F.sum(part).over(bucket_window)
                for name, part in parts.items()
            }
            | {"_rank_in_slot": F.rank().over(bucket_window)}
        )
        .join(F.broadcast(_offsets(bucketed_df, boundaries, parts)), "_cell", "left")
        .sortWithinPartitions(*partition_cols, *order_by)
    )

    output_cols = [
        combine_cents(
            _running_total(f"_{name}_cents"), _running_total(f"_{name}_remainder")
        ).alias(name)
        for name in sums
    ]
    if rank:
        rank_in_cell = F.when(_is_on_boundary(), 1).otherwise(F.col("_rank_in_slot"))
        output_cols.append((F.zeroifnull("_rows_before") + rank_in_cell).alias(rank))
    return with_offsets.select(*rows.columns, *output_cols)


class _RangeBoundaries:
    """Sampled sort keys that define the range buckets, embedded in the query plan as literals.

    Literals keep a row's cell assignment deterministic across task retries.
    """

    def __init__(self, keys_df: DataFrame):
        boundaries = _sample_boundaries(keys_df)
        occurrences = Counter(tuple(boundary.items()) for boundary in boundaries)
        group_ids = {boundary.get("group"): i for i, boundary in enumerate(boundaries)}
        self.slots = len(boundaries) + 1
        self._keys = literal_array(boundaries, keys_df.schema["_key"].dataType)
        self._repeats = literal_array(
            [occurrences[tuple(boundary.items())] for boundary in boundaries], INT
        )
        self._groups = literal_array(
            [group_ids[boundary.get("group")] for boundary in boundaries], INT
        )

    def place(self, keyed_df: DataFrame) -> DataFrame:
        """Assign each row a ``_slot`` and ``_cell`` by binary search over the boundaries."""
        key = F.col("_key")
        bucket_index = F.col("_edges_below")
        indexed_df = keyed_df.withColumn("_edges_below", F.lit(0))
        for bit in reversed(range((self.slots - 1).bit_length())):
            step = F.when(
                F.get(self._keys, bucket_index + (2**bit - 1)) < key, 2**bit
            ).otherwise(0)
            indexed_df = indexed_df.withColumn("_edges_below", bucket_index + step)
        # Spark traces a join key's lineage back to the scan, and the expression would triple in
        # size with each search step. A generator acts as an optimization barrier.
        indexed_df = indexed_df.withColumn(
            "_edges_below", F.explode(F.array(bucket_index))
        )

        lower = F.get(self._keys, bucket_index - 1)
        upper = F.get(self._keys, bucket_index)
        cell_type = first_match(
            [
                (key == upper, _TIE),
                (key.group.eqNullSafe(upper.group) & upper.isNotNull(), _HEAD),
            ],
            F.when(key.group.eqNullSafe(lower.group) & lower.isNotNull(), _TAIL),
        )
        tie_salt = F.when(
            _is_on_boundary(),
            F.spark_partition_id() % F.get(self._repeats, bucket_index),
        )
        with_cell = indexed_df.withColumn(
            "_cell", bucket_index * _CELLS_PER_BUCKET + cell_type
        )
        return with_cell.withColumn("_slot", bucket_index + tie_salt.otherwise(0))

    def group_of_cell(self) -> Column:
        """Return an ID shared by all cells of the same group."""
        boundary_index = F.floor((F.col("_cell") - _HEAD) / _CELLS_PER_BUCKET).cast(INT)
        return F.get(self._groups, boundary_index)


def _add_sort_key(
    rows: DataFrame, within: str | None, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_key``, a composite sort key struct with the same data type as the boundaries."""
    fields = (as_column(key).alias(f"key{i}") for i, key in enumerate(order_by))
    keyed_df = rows.withColumn(
        "_key", F.struct(as_column(within or F.lit(0)).alias("group"), *fields)
    )
    return keyed_df.withColumn(
        "_key", F.col("_key").cast(keyed_df.schema["_key"].dataType.toNullable())
    )


def _sample_boundaries(keys_df: DataFrame) -> list[dict]:
    """Return evenly spaced keys from a bounded sample, in sort order."""
    row_count = keys_df.count()
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    target_buckets = max(parallelism, math.ceil(row_count / TARGET_ROWS_PER_SLOT))
    max_buckets = max(MAX_BUCKETS, get_shuffle_partitions(keys_df.sparkSession))
    num_buckets = max(
        2, min(target_buckets, max_buckets, row_count // MIN_ROWS_PER_BUCKET)
    )
    sample_size = min(
        num_buckets * SAMPLES_PER_BUCKET, MAX_SAMPLE_SIZE * max_buckets // MAX_BUCKETS
    )
    sample = keys_df.sample(sample_size / max(row_count, sample_size), seed=0)
    sorted_sample = sample.agg(F.sort_array(F.collect_list("_key")).alias("keys"))
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(num_buckets - 1)),
        lambda bucket: F.get("keys", (bucket / num_buckets * F.size("keys")).cast(INT)),
    )
    return json.loads(
        sorted_sample.select(F.to_json(F.array_compact(boundaries))).first()[0]
    )


def _offsets(
    bucketed_df: DataFrame, boundaries: _RangeBoundaries, parts: Mapping[str, Column]
) -> DataFrame:
    """Return each cell's exclusive and inclusive prefix sums of ``parts`` within its group."""
    subtotals = bucketed_df.groupBy("_cell").agg(
        *(F.sum(parts[name]).alias(name) for name in parts)
    )
    group_window = Window.partitionBy(boundaries.group_of_cell()).orderBy("_cell")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return subtotals.select(
        "_cell",
        *(F.sum(name).over(preceding_window).alias(f"{name}_before") for name in parts),
        *(F.sum(name).over(group_window).alias(f"{name}_through") for name in parts),
    )


def _is_on_boundary() -> Column:
    return F.col("_cell") % _CELLS_PER_BUCKET == _TIE


def _running_total(part: str) -> Column:
    offset = F.col(f"{part}_before")
    bucket_sum = F.col(f"{part}_in_slot")
    running_sum = F.coalesce(offset + bucket_sum, offset, bucket_sum)
    return F.when(_is_on_boundary(), F.col(f"{part}_through")).otherwise(running_sum)
