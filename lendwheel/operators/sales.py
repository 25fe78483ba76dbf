"""Revenue, margin and shipping reports over the order table.

Returns are included as negative amounts. ``order_date`` is compared as a string, so orders with
malformed dates are still included in every total.

The overview and the country, model and month reports also accept ``preaggregate_orders(orders)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import mean_threshold, percent, total
from lendwheel.functions.dates import month_prefix
from lendwheel.functions.rounding import round_half_away
from lendwheel.relational.groups import grand_totals
from lendwheel.relational.joins import join_lookup
from lendwheel.relational.ordered import descending, add_running_totals
from lendwheel.relational.tallies import AggregateBuilder, preaggregate
from lendwheel.storage.scratch import materialize

FAST_SHIPMENT_DAYS = 3
TOP_CUSTOMERS = 10
# Compare totals at this many decimal places to ignore floating-point noise.
_COMPARISON_DECIMALS = 8


def preaggregate_orders(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders to one row per country, model and month for reuse across reports."""
    group_keys = {name: F.col(name) for name in ("country", "model")}
    return preaggregate(
        orders,
        group_keys | {"order_date": month_prefix("order_date")},
        summed=("order_qty", "revenue", "net_revenue", "days_to_ship", "margin_pct"),
        ranged=("order_date", "days_to_ship", "margin_pct"),
    )


def sales_overview(orders: DataFrame) -> DataFrame:
    """Summarize order count, date range, shipping times and margins in a single row."""
    agg_builder = AggregateBuilder(orders)
    return orders.agg(
        agg_builder.count().alias("total_orders"),
        agg_builder.min("order_date").alias("earliest_order"),
        agg_builder.max("order_date").alias("latest_order"),
        round_half_away(agg_builder.mean("days_to_ship"), 1).alias("avg_days_to_ship"),
        agg_builder.min("days_to_ship").alias("fastest_shipment"),
        agg_builder.max("days_to_ship").alias("slowest_shipment"),
        _margin_percent(agg_builder.mean("margin_pct")).alias("avg_margin_pct"),
        _margin_percent(agg_builder.min("margin_pct")).alias("min_margin_pct"),
        _margin_percent(agg_builder.max("margin_pct")).alias("max_margin_pct"),
    )


def order_count(orders: DataFrame) -> DataFrame:
    """Return the number of orders."""
    return sales_overview(orders).select("total_orders")


def order_date_range(orders: DataFrame) -> DataFrame:
    """Return the earliest and latest order dates."""
    return sales_overview(orders).select("earliest_order", "latest_order")


def shipping_summary(orders: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum days to ship."""
    return sales_overview(orders).select(
        "avg_days_to_ship", "fastest_shipment", "slowest_shipment"
    )


def margin_summary(orders: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum margin as percentages."""
    return sales_overview(orders).select(
        "avg_margin_pct", "min_margin_pct", "max_margin_pct"
    )


def aggregate_by_country(orders: DataFrame) -> DataFrame:
    """Compute the unrounded metrics shared by the country reports. Spark prunes unused columns."""
    agg_builder = AggregateBuilder(orders)
    return orders.groupBy("country").agg(
        *_volume_aggregates(agg_builder),
        agg_builder.mean("revenue").alias("order_value"),
        agg_builder.mean("days_to_ship").alias("days_to_ship"),
        agg_builder.min("days_to_ship").alias("fastest"),
        agg_builder.max("days_to_ship").alias("slowest"),
    )


def order_countries(orders: DataFrame) -> DataFrame:
    """Return the distinct countries with orders, sorted ascending."""
    return aggregate_by_country(orders).select("country").orderBy("country")


def revenue_by_country(orders: DataFrame) -> DataFrame:
    """Return orders, units, revenue, profit and revenue share by country, highest revenue first."""
    country_metrics = aggregate_by_country(orders).drop(
        "days_to_ship", "fastest", "slowest"
    )
    revenue_share = percent("revenue", grand_totals(country_metrics)["revenue"])
    return (
        country_metrics.withColumn("share", revenue_share)
        .select(
            "country",
            *_rounded_volume_columns(profit_as="total_net_revenue"),
            round_half_away("order_value", 2).alias("avg_order_value"),
            round_half_away("share", 2).alias("revenue_share_pct"),
        )
        .orderBy(F.desc("total_revenue"), "country")
    )


def revenue_by_model(orders: DataFrame) -> DataFrame:
    """Return sales totals and the unweighted mean margin per model, highest revenue first."""
    return _aggregate_by_model(orders).orderBy(F.desc("total_revenue"), "model")


def margin_by_model(orders: DataFrame) -> DataFrame:
    """Return the unweighted mean margin and total profit per model, highest margin first."""
    return (
        _aggregate_by_model(orders)
        .select(
            "model", "avg_margin_pct", F.col("total_net_revenue").alias("total_profit")
        )
        .orderBy(F.desc("avg_margin_pct"), "model")
    )


def shipping_by_country(orders: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum stored ``days_to_ship`` per country, fastest first."""
    return (
        aggregate_by_country(orders)
        .withColumn("avg_days_to_ship", round_half_away("days_to_ship", 1))
        .select("country", "avg_days_to_ship", "fastest", "slowest")
        .orderBy("avg_days_to_ship", "country")
    )


def fast_shipments(orders: DataFrame, max_days: int = FAST_SHIPMENT_DAYS) -> DataFrame:
    """Return orders that shipped within ``max_days``, fastest first."""
    return (
        orders.filter(F.col("days_to_ship") <= max_days)
        .select(
            "order_id",
            "customer_name",
            "country",
            "order_date",
            "ship_date",
            "days_to_ship",
        )
        .orderBy("days_to_ship", "order_id")
    )


def top_customers(orders: DataFrame, count: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``count`` customers by revenue. Customers are keyed by name and country."""
    return (
        orders.groupBy("customer_name", "country")
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_qty").alias("total_units"),
            round_half_away(total("revenue"), 2).alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "customer_name", "country")
        .limit(count)
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Return orders, units, revenue and profit for each month with orders, sorted by month."""
    return (
        orders.groupBy(month_prefix("order_date").alias("year_month"))
        .agg(*_volume_aggregates(AggregateBuilder(orders)))
        .select("year_month", *_rounded_volume_columns(profit_as="total_profit"))
        .orderBy("year_month")
    )


def running_revenue(orders: DataFrame) -> DataFrame:
    """Return each order with the global running revenue total, accumulated by date and order ID."""
    return add_running_totals(
        orders.select("order_date", "order_id", "revenue"),
        ["order_date", "order_id"],
        sums={"running_total_revenue": "revenue"},
    ).withColumn("running_total_revenue", round_half_away("running_total_revenue", 2))


def country_revenue_rank(orders: DataFrame) -> DataFrame:
    """Rank countries by revenue before rounding to cents. Ties share a rank and leave a gap."""
    revenue_desc = descending(round_half_away("revenue", _COMPARISON_DECIMALS))
    country_revenue = materialize(
        aggregate_by_country(orders).select("country", "revenue")
    )
    return add_running_totals(
        country_revenue, revenue_desc, rank="revenue_rank"
    ).select(
        "country", round_half_away("revenue", 2).alias("total_revenue"), "revenue_rank"
    )


def order_vs_country_average(
    orders: DataFrame, condensed: DataFrame | None = None
) -> DataFrame:
    """Compare each order's revenue with its country's mean.

    Results are sorted by country, then by descending difference from the mean.
    """
    country_metrics = aggregate_by_country(orders if condensed is None else condensed)
    country_means = country_metrics.select(
        "country", F.col("order_value").alias("mean")
    )
    return (
        join_lookup(orders, country_means, "country")
        .select(
            "order_id",
            "customer_name",
            "country",
            "revenue",
            round_half_away("mean", 2).alias("country_avg_revenue"),
            round_half_away(F.col("revenue") - F.col("mean"), 2).alias(
                "diff_from_country_avg"
            ),
        )
        .orderBy("country", F.desc("diff_from_country_avg"), "order_id")
    )


def above_average_countries(orders: DataFrame) -> DataFrame:
    """Return countries whose revenue is strictly above the mean across countries, highest first."""
    country_metrics = aggregate_by_country(orders)
    return (
        country_metrics.filter(
            F.col("revenue") > country_metrics.agg(mean_threshold("revenue")).scalar()
        )
        .select("country", round_half_away("revenue", 2).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "country")
    )


def _volume_aggregates(agg_builder: AggregateBuilder) -> list[Column]:
    return [
        agg_builder.count().alias("total_orders"),
        agg_builder.sum("order_qty").alias("total_units"),
        agg_builder.sum("revenue").alias("revenue"),
        agg_builder.sum("net_revenue").alias("profit"),
    ]


def _rounded_volume_columns(profit_as: str) -> list[Column]:
    return [
        F.col("total_orders"),
        F.col("total_units"),
        round_half_away("revenue", 2).alias("total_revenue"),
        round_half_away("profit", 2).alias(profit_as),
    ]


def _margin_percent(fraction: Column) -> Column:
    return round_half_away(fraction * 100, 2)


def _aggregate_by_model(orders: DataFrame) -> DataFrame:
    agg_builder = AggregateBuilder(orders)
    avg_margin = _margin_percent(agg_builder.mean("margin_pct")).alias("avg_margin_pct")
    return (
        orders.groupBy("model")
        .agg(*_volume_aggregates(agg_builder), avg_margin)
        .select(
            "model",
            *_rounded_volume_columns(profit_as="total_net_revenue"),
            "avg_margin_pct",
        )
    )
