"""Pre-aggregation for computing multiple aggregate reports from a single table scan.

``preaggregate`` reduces the table to partial aggregates, grouped by all the reports' dimensions. A
report built with ``AggregateBuilder`` returns the same result for raw and pre-aggregated input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import total
from lendwheel.sources.schemas import DOUBLE


def preaggregate(
    rows: DataFrame,
    dimensions: Mapping[str, Column],
    summed: Sequence[str],
    ranged: Sequence[str],
) -> DataFrame:
    """Compute per-group partial aggregates for sum/mean of ``summed`` and min/max of ``ranged``."""
    builder, agg_exprs = AggregateBuilder(rows), {"_rows": F.count("*")}
    for name in summed:
        agg_exprs |= {
            f"_sum_{name}": builder.sum(name),
            f"_count_{name}": F.count(name),
        }
    for name in ranged:
        agg_exprs |= {f"_min_{name}": F.min(name), f"_max_{name}": F.max(name)}
    group_cols = (dimension.alias(name) for name, dimension in dimensions.items())
    return rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


class AggregateBuilder:
    """Builds aggregate expressions that work on either raw rows or ``preaggregate`` output."""

    def __init__(self, rows: DataFrame):
        self._schema = rows.schema
        self._condensed = "_rows" in rows.columns

    def count(self, condition: Column | None = None) -> Column:
        """Count the raw rows, optionally only those matching a condition on the dimensions."""
        condition = F.lit(True) if condition is None else condition
        if self._condensed:
            return F.zeroifnull(F.sum(F.when(condition, F.col("_rows"))))
        return F.count_if(condition)

    def amount(self, col_name: str) -> Column:
        """Return the column to sum for ``col_name``: the raw column or its partial sum."""
        return F.col(self._source("sum", col_name))

    def sum(self, col_name: str) -> Column:
        """Return the column's sum. Sums of doubles are exact to the cent."""
        is_double = self._schema[self._source("sum", col_name)].dataType == DOUBLE
        return (
            total(self.amount(col_name)) if is_double else F.sum(self.amount(col_name))
        )

    def mean(self, col_name: str) -> Column:
        if self._condensed:
            return F.try_divide(self.sum(col_name), F.sum(f"_count_{col_name}"))
        return F.avg(col_name)

    def min(self, col_name: str) -> Column:
        return F.min(self._source("min", col_name))

    def max(self, col_name: str) -> Column:
        return F.max(self._source("max", col_name))

    def _source(self, agg_name: str, col_name: str) -> str:
        return f"_{agg_name}_{col_name}" if self._condensed else col_name
