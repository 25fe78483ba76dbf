"""Filter a large table to one batch of keys, using predicate pushdown to skip data."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lendwheel.relational.joins import (
    HotKeys,
    fits_broadcast,
    skew_join,
    estimate_size_bytes,
)

# IDs that differ only in their last few digits are stored close together in a table sorted by ID.
_BLOCK_DIGITS = 3
_MAX_BLOCKS = 100_000
_MAX_RANGES = 32


class KeyFilter:
    """Filters large tables to the keys of one batch, avoiding a shuffle where possible.

    Nearby keys are grouped into blocks, whose ranges are pushed down to the Parquet scan. If the
    table is sorted by key, all files and pages between the ranges are skipped, however far apart
    old and new keys are. Excess blocks are merged into fewer, wider ranges, which reads more data
    but gives the same result.

    The keys are broadcast if their measured size allows; otherwise the semi-join shuffles.
    ``keys_df`` must contain distinct keys and no other columns, and should be cached because it is
    read once per table.
    """

    def __init__(self, keys_df: DataFrame):
        leading_field = keys_df.schema[0]
        key = F.col(leading_field.name)
        block_stats = (
            keys_df.filter(key.isNotNull())
            .groupBy(_key_block(leading_field))
            .agg(F.min(key), F.max(key), estimate_size_bytes(keys_df))
            .toDF("block", "low", "high", "bytes")
        )
        blocks = block_stats.orderBy("low").limit(_MAX_BLOCKS + 1).collect()
        has_all_blocks = len(blocks) <= _MAX_BLOCKS

        block_groups = batched(blocks, math.ceil(len(blocks) / _MAX_RANGES) or 1)
        range_filters = [
            key.between(group[0].low, max(block.high for block in group))
            for group in block_groups
        ]
        self._in_range = _balanced_or(range_filters) if has_all_blocks else F.lit(True)
        self._few = has_all_blocks and fits_broadcast(
            sum(block.bytes for block in blocks)
        )
        self._keys = keys_df

    def __call__(self, rows: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        pruned_df = rows.filter(self._in_range)
        key = self._keys.columns
        if self._few:
            matched_df = pruned_df.join(F.broadcast(self._keys), key, "left_semi")
        else:
            matched_df = skew_join(pruned_df, self._keys, key, "left_semi", hot_keys)
        return matched_df.selectExpr(*rows.columns)


def _key_block(key: StructField) -> Column:
    if isinstance(key.dataType, StringType):
        return F.left(
            key.name, F.greatest(F.length(key.name) - _BLOCK_DIGITS, F.lit(1))
        )
    return F.floor(F.col(key.name) / 10**_BLOCK_DIGITS)


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree to avoid deep recursion in Spark and Parquet."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
