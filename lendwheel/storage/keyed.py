"""Upsert rows by key without rewriting the table (merge-on-read)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwheel.relational.joins import HotKeys, skew_join
from lendwheel.relational.key_filter import KeyFilter
from lendwheel.relational.rows import (
    first_per_key,
    last_per_key,
    create_literal_df,
    sort_spreading_ties,
)
from lendwheel.storage.scratch import cached
from lendwheel.storage.stored import StoredTable

# Beyond this many commits, the deltas are compacted into one. The whole table is rewritten only
# once the deltas reach this fraction of its size, so small merges never trigger a full rewrite.
COMPACT_AFTER_WRITES = 64
REWRITE_FROM_SHARE = 0.1

_INITIAL_WRITE_LABEL = "opening"


class ChangeSet(NamedTuple):
    """The changes made by a merge: the upserted rows and the existing rows they replace."""

    added: DataFrame
    replaced: DataFrame


class KeyedTable:
    """A stored table with upsert semantics, where one row supersedes all others with the same key.

    The last row by ``order_by`` takes precedence, or the first with ``keep_first``. A merge appends
    only new keys and rows that supersede existing ones, in a single commit. It is therefore atomic,
    idempotent and independent of input order or batching, and its cost scales with the change.

    Files are sorted by key, so looking up a batch's keys skips most of their pages. Reads apply the
    appended deltas on top of the base commit. With ``repeated_keys``, the base may contain
    duplicate keys. A row whose ``removal_mark`` column is true acts as a tombstone for its key.
    """

    def __init__(
        self,
        table: StoredTable,
        key: Sequence[str],
        order_by: Sequence[str],
        *,
        keep_first: bool = False,
        repeated_keys: bool = False,
        removal_mark: str | None = None,
    ):
        self.table = table
        self._key = list(key)
        self._order_by = list(order_by)
        self._keep_first = keep_first
        self._repeated_keys = repeated_keys
        self._removal_mark = removal_mark

    def start_from(self, rows: DataFrame, feed_schema: StructType) -> None:
        """Load the initial rows with null ordering columns, so any merged row supersedes them."""
        null_order_cols = {
            name: F.lit(None).cast(feed_schema[name].dataType)
            for name in self._order_by
        }
        sorted_df = sort_spreading_ties(rows, *self._key)
        self.table.replace(sorted_df.withColumns(null_order_cols), _INITIAL_WRITE_LABEL)

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by key."""
        df = self._resolved(key_filter)
        tombstone_col = self._removal_mark
        return (
            df.filter(~F.col(tombstone_col)).drop(tombstone_col)
            if tombstone_col
            else df
        )

    def merge(self, rows: DataFrame, label: str | None = None) -> None:
        """Deduplicate the rows by key and upsert those that are new or supersede existing rows."""
        source_df = self._winners(rows)
        if self._is_untouched():
            self.put(source_df, label)
            return
        with cached(source_df):
            self.put(self._beating(source_df, self._stored_for(source_df)), label)

    @contextmanager
    def merging(self, rows: DataFrame, label: str | None = None) -> Iterator[ChangeSet]:
        """Yield the pending changes, then commit the merge when the block exits.

        This lets callers write results derived from the changes first. If the job fails in between,
        the table is unchanged and a restart computes the same changes.
        """
        with cached(self._winners(rows)) as source_df, cached(
            self._stored_for(source_df)
        ) as target_df:
            upserts_df = (
                source_df
                if self._is_untouched()
                else self._beating(source_df, target_df)
            )
            yield ChangeSet(upserts_df, self._match(target_df, upserts_df, "left_semi"))
            self.put(upserts_df, label)

    def put(self, upserts_df: DataFrame, label: str | None = None) -> None:
        """Append rows that are unique by key and already known to supersede the existing rows."""
        self.table.append(upserts_df.sortWithinPartitions(*self._key), label)
        if len(self.table.labels()) <= COMPACT_AFTER_WRITES:
            return
        if self.table.appended_share() >= REWRITE_FROM_SHARE:
            self.compact()
        else:
            self.table.replace_appended(self._winners(self.table.read_layers().added))

    def compact(self) -> None:
        """Rewrite the table as a single commit sorted by key, so key lookups can skip files."""
        self.table.replace(sort_spreading_ties(self._resolved(), *self._key))

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return (
            HotKeys.of(self.table.read(), self._key)
            if self._repeated_keys
            else HotKeys()
        )

    def _is_untouched(self) -> bool:
        """Return whether nothing has been merged yet, in which case every source row is upserted."""
        return self.table.labels() in ([], [_INITIAL_WRITE_LABEL])

    def _match(
        self, target_df: DataFrame, upserts_df: DataFrame, how: str
    ) -> DataFrame:
        return skew_join(
            target_df, upserts_df.select(*self._key), self._key, how, self._hot_keys
        )

    def _resolved(self, key_filter: KeyFilter | None = None) -> DataFrame:
        def apply_key_filter(df: DataFrame) -> DataFrame:
            return key_filter(df, self._hot_keys) if key_filter else df

        base_df, delta_df, num_deltas = self.table.read_layers()
        if not num_deltas:
            return apply_key_filter(base_df)
        upserts_df = apply_key_filter(delta_df)
        unchanged_df = self._match(apply_key_filter(base_df), upserts_df, "left_anti")
        # A single delta is already unique by key, so it needs no deduplication.
        return (
            upserts_df if num_deltas == 1 else self._winners(upserts_df)
        ).unionByName(unchanged_df)

    def _stored_for(self, source_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return create_literal_df(source_df.sparkSession, [], source_df.schema)
        return self._resolved(KeyFilter(source_df.select(*self._key)))

    def _winners(self, rows: DataFrame) -> DataFrame:
        deduplicate = first_per_key if self._keep_first else last_per_key
        return deduplicate(rows, self._key, self._order_by)

    def _beating(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        source_order = F.struct(*self._order_by)
        target_order = F.col("_stored_position")
        target_order_df = target_df.filter(F.isnotnull(self._order_by[0])).select(
            *self._key, source_order.alias("_stored_position")
        )
        supersedes = (
            source_order < target_order
            if self._keep_first
            else source_order > target_order
        )
        joined_df = source_df.join(target_order_df, self._key, "left")
        return joined_df.filter(target_order.isNull() | supersedes).selectExpr(
            *source_df.columns
        )
