"""Sales trends, customer revenue concentration, cohort retention and active customer counts.

Customers are identified by the composite key (``customer_name``, ``country``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import percent, total, sum_or_zero
from lendwheel.functions.dates import (
    format_month_index,
    to_month_index,
    month_prefix,
    parse_strict_date,
)
from lendwheel.functions.rounding import round_half_away
from lendwheel.relational.ordered import descending, add_running_totals
from lendwheel.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8% in about 16 kB per sketch.
_SKETCH_PRECISION = 14
# Level labels for the cube over (country, year_month), indexed by grouping ID.
_CUSTOMER_LEVELS = ["country_month", "country", "month", "all"]


def aggregate_by_country_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders with a valid date and non-null revenue by country and ``month`` index."""
    return (
        orders.filter(F.isnotnull("revenue"))
        .withColumn("day", parse_strict_date("order_date"))
        .groupBy("country", to_month_index("day").alias("month"))
        .agg(F.count("day").alias("orders"), total("revenue").alias("revenue"))
        .filter(F.col("orders") > 0)
    )


def country_sales_trend(orders: DataFrame) -> DataFrame:
    """Compare each country's monthly revenue with the prior month and the same month a year ago.

    Also returns year-to-date revenue and the country's rank within the month. A comparison value
    is null if the earlier calendar month has no orders.
    """
    country_window = Window.partitionBy("country").orderBy("month")
    ytd_window = Window.partitionBy("country", F.floor(F.col("month") / 12)).orderBy(
        "month"
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("revenue"))
    return (
        aggregate_by_country_month(orders)
        .withColumn("revenue", round_half_away("revenue", 2))
        .withColumns(
            {
                "previous_month_revenue": F.max("revenue").over(
                    country_window.rangeBetween(-1, -1)
                ),
                "previous_year_revenue": F.max("revenue").over(
                    country_window.rangeBetween(-12, -12)
                ),
                "year_to_date": F.sum("revenue").over(ytd_window),
            }
        )
        .select(
            "country",
            format_month_index("month").alias("year_month"),
            "revenue",
            "previous_month_revenue",
            "previous_year_revenue",
            round_half_away("year_to_date", 2).alias("year_to_date"),
            F.rank().over(rank_window).cast("long").alias("rank_in_month"),
        )
    )


def customer_revenue_concentration(orders: DataFrame) -> DataFrame:
    """Return each customer's overall and per-country revenue rank and cumulative revenue share.

    The share includes all customers with equal or higher revenue, so ties have the same value.
    """
    customer_revenue = materialize(
        orders.groupBy("customer_name", "country").agg(
            round_half_away(sum_or_zero("revenue"), 2).alias("total_revenue")
        )
    )
    revenue_desc = descending("total_revenue")
    ranked_by_country = materialize(
        add_running_totals(
            customer_revenue, revenue_desc, within="country", rank="country_rank"
        )
    )
    ranked_overall = add_running_totals(
        ranked_by_country,
        revenue_desc,
        sums={"cumulative": "total_revenue"},
        rank="overall_rank",
    )
    grand_total = customer_revenue.agg(total("total_revenue")).scalar()
    return ranked_overall.select(
        "customer_name",
        "country",
        "total_revenue",
        "overall_rank",
        "country_rank",
        percent("cumulative", grand_total).alias("cumulative_share_pct"),
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Return monthly active customers and revenue for each cohort, defined by first order month.

    ``retention_pct`` is the share of the ``cohort`` that ordered in the month. Only orders with a
    customer name and a valid date are included. They are pre-aggregated to one row per customer
    and month, so high-volume customers do not skew the window partitions.
    """
    month = F.col("month")
    first_month = F.col("first_month")
    customer_key = ["customer_name", "country"]
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return (
        orders.select(
            *customer_key, "revenue", parse_strict_date("order_date").alias("day")
        )
        .dropna(subset=["customer_name", "day"])
        .groupBy(*customer_key, to_month_index("day").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn("first_month", F.min(month).over(Window.partitionBy(*customer_key)))
        .groupBy(first_month, month)
        .agg(F.count("*").alias("customers"), sum_or_zero("revenue").alias("revenue"))
        .withColumn("retention_pct", percent("customers", cohort_size))
        .select(
            format_month_index(first_month).alias("cohort"),
            (month - first_month).alias("months_since"),
            "customers",
            round_half_away("revenue", 2).alias("revenue"),
            "retention_pct",
        )
    )


def approx_active_customers(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per country and month, with all subtotals.

    One HyperLogLog sketch is built per country and month, then merged for the subtotals, which
    avoids shuffling or double-counting customers. Orders with a null customer name contribute only
    to the order count, which is exact.
    """
    customer_hash = F.when(
        F.isnotnull("customer_name"), F.xxhash64("customer_name", "country")
    )
    monthly_sketches = orders.groupBy(
        "country", month_prefix("order_date").alias("year_month")
    ).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(customer_hash, _SKETCH_PRECISION).alias("sketch"),
    )
    return (
        monthly_sketches.cube("country", "year_month")
        .agg(
            F.get(F.lit(_CUSTOMER_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "country", "year_month", "orders", "customers")
    )
