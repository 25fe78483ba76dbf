"""Helpers to deduplicate, filter and sort rows, and to create small literal DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwheel.functions.columns import ColumnOrName


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Rows are reduced before the shuffle, which avoids skew."""
    return _first_row_per_key(rows, key, map(F.asc, order_by))


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Rows are reduced before the shuffle, which avoids skew."""
    return _first_row_per_key(rows, key, map(F.desc, order_by))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on heavily derived columns without triggering predicate pushdown.

    Spark pushes down a regular filter by inlining each intermediate expression at every reference,
    which for an underwriting decision duplicates the pricing logic dozens of times. A generator
    that emits zero or one row is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(0))))
    ).drop("_kept")


def sort_spreading_ties(rows: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sort by non-unique keys without skew.

    A regular sort sends all rows with equal keys to one task. Using the source partition ID as a
    tiebreaker lets Spark split even a large number of identical rows.
    """
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*keys, "_origin").drop("_origin")


def _first_row_per_key(
    rows: DataFrame, key: Sequence[str], sort_exprs: Iterable[Column]
) -> DataFrame:
    # Spark applies this filter as a per-key limit within each task, before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*sort_exprs))
    return (
        rows.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )
