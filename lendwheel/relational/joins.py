"""Skew-resistant joins that broadcast a table only after measuring its size.

Adaptive query execution (AQE) is not enough for hot keys. It detects skew by compressed size, so it
misses large numbers of identical rows, and it does not split a join whose other side was just
aggregated by the join key. Hot keys are therefore detected by sampling, and all other keys use a
regular join.

Rows with a hot key are salted by their hash. Identical rows are collapsed to a count, which is
split across the salt buckets and expanded again after the join. The salt does not depend on input
partitioning, and filters are still pushed down to the scan. The salted path reads every input
column, so select only the required columns first.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.concurrency import run_concurrently
from lendwheel.session import get_shuffle_partitions
from lendwheel.storage.scratch import materialize

_log = logging.getLogger(__name__)

BROADCAST_MAX_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32

SAMPLE_SHARE = 0.01
ROWS_PER_LANE = 1_000
_MAX_COPIES_PER_CHUNK = 100_000
# Salt buckets are hash-partitioned, so several per partition balance the load. More would not help.
_SALT_BUCKETS_PER_PARTITION = 16
# Any key ranked below this limit has fewer than 1/64 of an average partition's rows.
HOT_KEYS_PER_PARTITION = 64


class HotKeys:
    """Keys with thousands of rows in a table, stored in ``sizes`` with an estimated ``_rows``.

    The sample only affects how work is distributed. Join results are the same whichever keys it
    detects.
    """

    def __init__(self, sizes: DataFrame | None = None):
        self.sizes = sizes

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Detect a table's hot keys with a single scan of its key columns."""
        max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(
            rows.sparkSession
        )
        top_keys_df = (
            rows.select(*key)
            .sample(SAMPLE_SHARE, seed=0)
            .groupBy(*key)
            .agg((F.count("*") / SAMPLE_SHARE).alias("_rows"))
            .filter(F.col("_rows") >= 2 * ROWS_PER_LANE)
            .orderBy(F.desc("_rows"), *key)
            .limit(max_hot_keys + 1)
        )
        top_keys = top_keys_df.toArrow()
        key_name = ", ".join(key)
        if not top_keys:
            return cls()
        if len(top_keys) > max_hot_keys:
            max_unsalted_rows = top_keys["_rows"][max_hot_keys].as_py()
            _log.warning(
                "only %d values of %s are split; the next has %d rows",
                max_hot_keys,
                key_name,
                max_unsalted_rows,
            )
        return cls(
            rows.sparkSession.createDataFrame(
                top_keys[:max_hot_keys], top_keys_df.schema
            )
        )

    def thin(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the rows with hot keys, leaving all other rows unchanged."""
        if self.sizes is None:
            return rows
        hot_keys_df = self.sizes.drop("_rows")
        return _match_hot_keys(rows, hot_keys_df, "left_anti").unionByName(
            reduce_fn(_match_hot_keys(rows, hot_keys_df, "left_semi"))
        )


def skew_join(
    rows: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, where ``right`` has only a few rows per key."""
    sizes = (hot_keys or HotKeys.of(rows, key)).sizes
    if sizes is None:
        return rows.join(right, list(key), how)
    return _salted_join(
        rows, right, sizes.withColumn("_partners", F.lit(1.0)), list(key), how
    )


def skew_join_many_to_many(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames where either or both sides may have hot keys."""
    key = list(key)
    detection_tasks = (
        partial(HotKeys.of, side.dropna(subset=key), key) for side in (left, right)
    )
    detected = zip(
        run_concurrently(left.sparkSession, detection_tasks),
        ("_rows", "_partners"),
        strict=True,
    )
    side_sizes = [
        hot_keys.sizes.withColumnRenamed("_rows", name)
        for hot_keys, name in detected
        if hot_keys.sizes
    ]
    if not side_sizes:
        return left.join(right, key)
    sizes = (
        side_sizes[0].join(side_sizes[1], key, "full").fillna(1.0)
        if len(side_sizes) == 2
        else side_sizes[0]
    )
    default_sizes = {
        name: F.lit(1.0) for name in ("_rows", "_partners") if name not in sizes.columns
    }
    return _salted_join(left, right, sizes.withColumns(default_sizes), key, "inner")


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup``, which has one row per ``key``, using null-safe equality.

    Spark estimates an aggregate's size from its input, so it would shuffle a huge table to join a
    dozen group averages. Instead, the lookup is materialized, measured, and broadcast if small.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup.agg(estimate_size_bytes(lookup)).first()[0]):
        broadcast_lookup = F.broadcast(lookup.withColumnRenamed(key, "_key"))
        return rows.join(broadcast_lookup, F.equal_null(key, "_key"), "left").drop(
            "_key"
        )
    # Wrapping the join key in a struct makes the comparison null-safe.
    rows, lookup = (side.withColumn("_key", F.struct(key)) for side in (rows, lookup))
    return skew_join(rows, lookup.drop(key), ["_key"], "left").drop("_key")


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows`` in bytes."""
    string_cols = (F.col(name).cast("string") for name in rows.columns)
    return F.zeroifnull(
        F.sum(F.octet_length(F.concat_ws("", *string_cols)) + _ROW_OVERHEAD_BYTES)
    )


def fits_broadcast(size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= BROADCAST_MAX_BYTES


def _salted_join(
    rows: DataFrame, right: DataFrame, sizes: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join each hot key on a two-dimensional grid of salt buckets.

    Left records are replicated across one grid row, and right records across one grid column.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salted_key = [*key, "_lane_lines", "_lane_columns"]
    max_buckets = _SALT_BUCKETS_PER_PARTITION * num_partitions
    num_buckets = F.least(
        F.col("_rows") * F.col("_partners") / ROWS_PER_LANE, F.lit(max_buckets)
    )
    grid_rows = F.ceil(
        F.least(F.sqrt(num_buckets * F.col("_rows") / F.col("_partners")), num_buckets)
    )
    salt_grid = sizes.select(
        *key,
        grid_rows.alias("_lines"),
        F.ceil(num_buckets / grid_rows).alias("_columns"),
    )

    def add_salt(
        side: DataFrame, copies_col: str, salt_dim: str, replica_dim: str
    ) -> DataFrame:
        """Salt one side, with a fixed partition count so AQE cannot coalesce before the join."""
        grouped = _match_hot_keys(side, salt_grid, "inner", key).groupBy(
            *side.columns, salt_dim, replica_dim
        )
        split_df = _split_copies(
            grouped.agg(F.count("*").alias("_copies")), F.least("_copies", salt_dim)
        )
        return split_df.select(
            *side.columns,
            F.col("_copies").alias(copies_col),
            F.pmod(F.hash(*side.columns) + F.col("_part"), F.col(salt_dim)).alias(
                f"_lane{salt_dim}"
            ),
            F.explode(F.sequence(F.lit(0), F.col(replica_dim) - 1)).alias(
                f"_lane{replica_dim}"
            ),
        ).repartition(num_partitions, *salted_key)

    unsalted_left, unsalted_right = (
        _match_hot_keys(side, salt_grid, "left_anti", key) for side in (rows, right)
    )
    unsalted_df = unsalted_left.join(unsalted_right, key, how)
    salted_df = add_salt(rows, "_copies", "_lines", "_columns").join(
        add_salt(right, "_partner_copies", "_columns", "_lines"), salted_key, how
    )
    if "_partner_copies" in salted_df.columns:
        salted_df = salted_df.withColumn(
            "_copies", F.col("_copies") * F.coalesce("_partner_copies", F.lit(1))
        )
    chunks = _split_copies(salted_df, F.ceil(F.col("_copies") / _MAX_COPIES_PER_CHUNK))
    return unsalted_df.unionByName(
        _split_copies(chunks, F.col("_copies")).select(*unsalted_df.columns)
    )


def _split_copies(rows: DataFrame, parts: Column) -> DataFrame:
    """Explode each row into one row per ``_part``, dividing ``_copies`` evenly between them."""
    exploded_df = rows.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return exploded_df.withColumn(
        "_copies", F.call_function("div", F.expr("_copies + _part"), parts)
    )


def _match_hot_keys(
    rows: DataFrame, hot_keys_df: DataFrame, how: str, key: Sequence[str] = ()
) -> DataFrame:
    """Broadcast join against the bounded table of hot keys. Null-safe, as null can be a hot key."""
    aliases = {name: f"_hot_{name}" for name in key or hot_keys_df.columns}
    join_conditions = [F.equal_null(*pair) for pair in aliases.items()]
    return rows.join(
        F.broadcast(hot_keys_df.withColumnsRenamed(aliases)), join_conditions, how
    )
