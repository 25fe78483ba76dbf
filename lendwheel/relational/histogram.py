"""Equal-width histograms for multiple series in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.storage.scratch import materialize


def compute_histograms(
    df: DataFrame,
    label_cols: Sequence[str],
    series: Mapping[tuple[str, ...], Column],
    bins: int,
) -> DataFrame:
    """Count each series' non-null values in ``bins`` bins between that series' min and max.

    ``series`` maps values of ``label_cols`` to an expression that is null for rows outside the
    series. Returns the labels, ``bin``, ``bin_low``, ``bin_high`` and ``count``, including empty
    bins. Each bin includes its lower edge, and the last also includes its upper edge. A constant
    series is padded by 0.5 on each side, and a series with no values produces no rows.

    The input is scanned once to count each distinct value. Bounds and bins are derived from those
    counts, and only the bounds, one row per series, are broadcast.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    series_values = F.posexplode(F.array(*series.values()).cast("array<double>")).alias(
        "series", "value"
    )
    value_counts = materialize(
        df.select(series_values)
        .filter(F.isnotnull("value"))
        .groupBy("series", "value")
        .count()
    )

    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = value_counts.groupBy("series").agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )
    non_empty_bins = (
        value_counts.join(F.broadcast(bounds), "series")
        .transform(_assign_bins, bins)
        .groupBy("series", "low", "high", "bin")
        .agg(F.sum("count").alias("count"))
    )
    all_bins = (
        non_empty_bins.groupBy("series", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    bin_index = F.col("bin")
    return all_bins.orderBy("series", "bin").select(
        *(
            F.get(F.lit([labels[i] for labels in series]), "series").alias(label_col)
            for i, label_col in enumerate(label_cols)
        ),
        bin_index,
        _bin_edge(bin_index, bins).alias("bin_low"),
        _bin_edge(bin_index + 1, bins).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", bin_index), F.lit(0)).alias("count"),
    )


def _bin_edge(bin_index: Column, bins: int) -> Column:
    low, high = F.col("low"), F.col("high")
    return F.when(bin_index == bins, high).otherwise(
        low + bin_index * ((high - low) / bins)
    )


def _assign_bins(values: DataFrame, bins: int) -> DataFrame:
    """Estimate the bin by division, then correct for rounding, as values often lie on an edge."""
    value = F.col("value")
    low = F.col("low")
    estimated_bin = F.col("guess")
    position = F.try_divide(value - low, F.col("high") - low) * bins
    corrected_bin = (
        F.when(value < _bin_edge(estimated_bin, bins), estimated_bin - 1)
        .when(
            (value >= _bin_edge(estimated_bin + 1, bins)) & (estimated_bin < bins - 1),
            estimated_bin + 1,
        )
        .otherwise(estimated_bin)
    )
    estimated_df = values.withColumn(
        "guess", F.least(position.try_cast("int"), F.lit(bins - 1))
    )
    return estimated_df.withColumn("bin", corrected_bin)
