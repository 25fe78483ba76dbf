"""Sales queries over the ``bike_orders`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendwheel.models import forecast
from lendwheel.operators import audits, sales, sales_movements, sales_trends
from lendwheel.sources.tables import read_table


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the order count, date range, shipping times and margins."""
    return sales.sales_overview(_read_orders(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders."""
    return sales.order_count(_read_orders(spark, data_dir))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return sales.order_date_range(_read_orders(spark, data_dir))


def shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum days to ship."""
    return sales.shipping_summary(_read_orders(spark, data_dir))


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum margin."""
    return sales.margin_summary(_read_orders(spark, data_dir))


def order_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries that have orders."""
    return sales.order_countries(_read_orders(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, profit and revenue share by country."""
    return sales.revenue_by_country(_read_orders(spark, data_dir))


def revenue_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, profit and mean margin by product model."""
    return sales.revenue_by_model(_read_orders(spark, data_dir))


def margin_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean margin and profit per product model, sorted by margin descending."""
    return sales.margin_by_model(_read_orders(spark, data_dir))


def shipping_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping times by country."""
    return sales.shipping_by_country(_read_orders(spark, data_dir))


def fast_shipments(
    spark: SparkSession, data_dir: str, max_days: int = sales.FAST_SHIPMENT_DAYS
) -> DataFrame:
    """Return orders that shipped within ``max_days`` days."""
    return sales.fast_shipments(_read_orders(spark, data_dir), max_days)


def top_customers(
    spark: SparkSession, data_dir: str, count: int = sales.TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``count`` customers by revenue."""
    return sales.top_customers(_read_orders(spark, data_dir), count)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue and profit by month."""
    return sales.monthly_sales(_read_orders(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the running total of revenue."""
    return sales.running_revenue(_read_orders(spark, data_dir))


def country_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue."""
    return sales.country_revenue_rank(_read_orders(spark, data_dir))


def order_vs_country_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's revenue with the mean for its country."""
    return sales.order_vs_country_average(_read_orders(spark, data_dir))


def above_average_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries whose revenue exceeds the mean revenue per country."""
    return sales.above_average_countries(_read_orders(spark, data_dir))


def country_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country with month-over-month and year-over-year comparisons."""
    return sales_trends.country_sales_trend(_read_orders(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ranks and cumulative revenue share (largest first, including ties)."""
    return sales_trends.customer_revenue_concentration(_read_orders(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-order month cohort."""
    return sales_trends.customer_cohorts(_read_orders(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by country and month, with subtotals."""
    return sales_trends.approx_active_customers(_read_orders(spark, data_dir))


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's revenue from earlier months, holding out the latest three."""
    return forecast.country_revenue_forecast(_read_orders(spark, data_dir))


def order_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored order values that are inconsistent with the order's dates, prices and units."""
    return audits.order_discrepancies(_read_orders(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's year-over-year profit change into volume, mix and margin effects."""
    return sales_movements.profit_bridge(_read_orders(spark, data_dir))


def shipping_backlog(
    spark: SparkSession, data_dir: str, overdue_days: int = sales.FAST_SHIPMENT_DAYS
) -> DataFrame:
    """Return the daily backlog of placed but unshipped orders per country."""
    return sales_movements.shipping_backlog(_read_orders(spark, data_dir), overdue_days)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_orders")
