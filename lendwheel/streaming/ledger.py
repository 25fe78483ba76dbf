"""Persisted running totals that support retractions, unlike built-in streaming aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.storage.keyed import ChangeSet
from lendwheel.storage.stored import StoredTable

# Amounts are summed as decimals so that retractions cancel exactly. Extremely large amounts are
# scaled down by a multiple of this many digits and aggregated in a separate row per exponent.
_AMOUNT_PRECISION = 14
_AMOUNT_TYPE = "decimal(28, 13)"


class RunningTotals:
    """Incrementally maintained row counts and sums of ``amounts``, grouped by ``groups``."""

    def __init__(
        self, table: StoredTable, groups: Mapping[str, Column], amounts: Sequence[str]
    ):
        self._table = table
        self._groups = dict(groups)
        self._amounts = amounts

    def post(self, changes: ChangeSet, label: str) -> DataFrame:
        """Add the new rows, retract the replaced rows, and return the updated totals.

        Each non-empty group has its ``rows`` count, each amount's sum (null if it has no values),
        and its non-null count as ``<amount>_values``. Each label is applied only once.
        """
        entries_df = self._entries(changes.added, 1).union(
            self._entries(changes.replaced, -1)
        )
        if self._table.exists():
            entries_df = entries_df.unionByName(self._table.read())
        group_cols = [*self._groups, *(f"{name}_exponent" for name in self._amounts)]
        sum_exprs = (
            F.sum(name).alias(name)
            for name in entries_df.columns
            if name not in group_cols
        )
        state_df = (
            entries_df.groupBy(*group_cols).agg(*sum_exprs).filter(F.col("rows") != 0)
        )
        return self._totals(self._table.replace(state_df, label))

    def _entries(self, df: DataFrame, sign: int) -> DataFrame:
        columns = {**self._groups, "rows": F.lit(sign)}
        for name in self._amounts:
            amount = F.col(name).cast("double")
            excess_digits = (
                F.floor(F.log10(F.abs(amount)) / _AMOUNT_PRECISION) * _AMOUNT_PRECISION
            )
            exponent = F.when(
                F.abs(amount) >= 10.0**_AMOUNT_PRECISION, excess_digits
            ).otherwise(0)
            columns |= {
                f"{name}_exponent": exponent,
                f"{name}_sum": (amount * sign / F.pow(F.lit(10), exponent)).cast(
                    _AMOUNT_TYPE
                ),
                f"{name}_values": F.when(amount.isNull(), 0).otherwise(sign),
            }
        return df.select(*(column.alias(name) for name, column in columns.items()))

    def _totals(self, state_df: DataFrame) -> DataFrame:
        agg_exprs = [F.sum("rows").alias("rows")]
        for name in self._amounts:
            non_null_count = F.sum(f"{name}_values")
            rescaled = F.col(f"{name}_sum").cast("double") * F.pow(
                F.lit(10), f"{name}_exponent"
            )
            total = F.when(non_null_count > 0, F.sum(rescaled))
            agg_exprs += [total.alias(name), non_null_count.alias(f"{name}_values")]
        return state_df.groupBy(*self._groups).agg(*agg_exprs)
