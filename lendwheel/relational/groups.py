"""Post-aggregation helpers for DataFrames with one row per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import total
from lendwheel.relational.rows import filter_without_pushdown, create_literal_df
from lendwheel.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema


def grand_totals(grouped_df: DataFrame) -> Column:
    """Return a struct with each count and amount summed over all groups, for computing shares.

    A scalar subquery is used because a window would move all groups to one task. Summing every
    metric keeps the subquery's plan identical to that of ``grouped_df``, so Spark reuses the
    shuffle and scans the source table once.
    """
    sum_funcs = {LONG: F.sum, DOUBLE: total}
    agg_exprs = [
        sum_funcs[field.dataType](field.name).alias(field.name)
        for field in grouped_df.schema
        if field.dataType in sum_funcs
    ]
    return grouped_df.agg(F.struct(*agg_exprs)).scalar()


def reindex_by_tier(
    grouped_df: DataFrame, tier_col: str, tiers: Sequence[str]
) -> DataFrame:
    """Return exactly one row per listed tier, in the given order and numbered by ``tier_order``.

    Unlisted groups are dropped, and a tier with no matching group has null metrics.
    """
    tiers_df = create_literal_df(
        grouped_df.sparkSession,
        [(tier, order) for order, tier in enumerate(tiers, start=1)],
        build_schema(**{tier_col: TEXT, "tier_order": INT}),
    )
    at_most_one_per_tier = filter_without_pushdown(
        grouped_df, F.col(tier_col).isin(*tiers)
    )
    return tiers_df.join(F.broadcast(at_most_one_per_tier), tier_col, "left").orderBy(
        "tier_order"
    )
