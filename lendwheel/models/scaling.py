"""Feature standardisation helpers for model fitting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnStats(NamedTuple):
    """Count, mean and population standard deviation of a column's non-null values."""

    count: int
    mean: float
    deviation: float

    def standardise(self, feature: Column) -> Column:
        """Return the feature's z-score. A constant feature maps to zero."""
        return (feature - self.mean) * (1 / self.deviation if self.deviation else 0.0)


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the count, mean and standard deviation of each column in a single pass."""
    stats_row = df.agg(
        *(F.struct(F.count(name), F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    return {
        name: ColumnStats(count, mean or 0.0, stddev or 0.0)
        for name, (count, mean, stddev) in zip(columns, stats_row)
    }


def linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    """Return the intercept plus the weighted sum of the features."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, start=F.lit(float(intercept)))
