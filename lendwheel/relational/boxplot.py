"""Exact box plot statistics for groups with any number of distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.relational.ordered import add_running_totals
from lendwheel.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def compute_boxplot_stats(
    df: DataFrame, group_col: str, group_names: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``count``, quartiles, whiskers and the number of ``outliers`` for each listed group.

    Quartiles use linear interpolation. A whisker ends at the furthest value within 1.5 * IQR of the
    box, and never inside the box. Spark's exact ``percentile`` collects a group's distinct values
    in one task, so the quartiles are located with a distributed running count instead.
    """
    frequencies = materialize(
        df.filter(F.col(group_col).isin(*group_names) & F.isnotnull(value_col))
        .groupBy(group_col, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )
    # Both broadcast tables have at most one row per listed group.
    group_counts = frequencies.groupBy(group_col).agg(
        F.sum("occurrences").alias("count")
    )
    quartiles = (
        add_running_totals(
            frequencies, ["value"], within=group_col, sums={"seen": "occurrences"}
        )
        .join(F.broadcast(group_counts), group_col)
        .groupBy(group_col, "count")
        .agg(
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            )
        )
    )

    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        frequencies.join(F.broadcast(quartiles), group_col)
        .groupBy(group_col, "count", *QUARTILES)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high_outlier, value)), q3).alias(
                "whisker_high"
            ),
            F.sum(
                F.when(
                    is_low_outlier | is_high_outlier, F.col("occurrences")
                ).otherwise(0)
            ).alias("outliers"),
        )
    )


def _interpolate_quantile(quantile: float) -> Column:
    position = (F.col("count") - 1) * quantile
    lower, upper = (
        F.min(F.when(F.col("seen") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))
