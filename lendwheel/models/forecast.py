"""Seasonal forecast of monthly revenue by country, backtested on the latest months.

The seasonal naive baseline (the same month last year) is noisy, especially for small countries, and
ignores growth. This model instead applies each country's annual market share to total revenue for
that month last year. Country-specific residuals from the market seasonality are added only to the
extent that they persisted from the prior year. Growth is the median of the market's monthly
year-over-year ratios, which is robust to a single outlier month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.columns import clamp
from lendwheel.functions.dates import format_month_index
from lendwheel.operators.sales_trends import aggregate_by_country_month
from lendwheel.storage.scratch import materialize

_MONTHS_PER_YEAR = 12
_GROWTH_BOUNDS = (0.5, 2.0)


def country_revenue_forecast(
    orders: DataFrame, test_months: int = 3, min_history: int = 24
) -> DataFrame:
    """Return actual, prior-year and forecast revenue by country for the last ``test_months`` months.

    The forecast uses only earlier months. Countries must have orders in at least ``min_history``
    of those months to be included.
    """
    if not 1 <= test_months <= _MONTHS_PER_YEAR:
        raise ValueError("the forecast reaches from one to twelve months ahead")
    monthly_revenue = materialize(
        aggregate_by_country_month(orders.filter(F.isnotnull("country")))
    )
    latest_month = monthly_revenue.agg(F.max("month")).first()[0] or 0
    first_test_month = latest_month - test_months + 1

    calendar = _build_forecast_calendar(monthly_revenue, first_test_month, min_history)
    # One row per calendar month, so this is small enough to broadcast.
    market_totals = calendar.groupBy("ahead").agg(
        F.sum("last_year").alias("market_last_year"),
        F.sum("year_before").alias("market_year_before"),
    )
    return (
        calendar.join(F.broadcast(market_totals), "ahead")
        .transform(_add_forecast)
        .filter(F.col("ahead") < test_months)
        .select(
            "country",
            format_month_index(F.col("ahead") + first_test_month).alias("year_month"),
            F.col("actual").alias("actual_revenue"),
            F.col("last_year").alias("baseline_revenue"),
            F.col("forecast").alias("forecast_revenue"),
        )
    )


def _build_forecast_calendar(
    monthly_revenue: DataFrame, first_test_month: int, min_history: int
) -> DataFrame:
    """Build twelve rows per country, one per month ``ahead``, with actual and lagged revenue."""
    offset = F.col("month") - first_test_month
    map_entry = F.when(offset >= -2 * _MONTHS_PER_YEAR, F.struct(offset, "revenue"))

    def lagged_revenue(lag_years: int) -> Column:
        return F.zeroifnull(
            F.try_element_at("revenues", F.col("ahead") - lag_years * _MONTHS_PER_YEAR)
        )

    return (
        monthly_revenue.groupBy("country")
        .agg(
            F.count_if(offset < 0).alias("history"),
            F.map_from_entries(F.collect_list(map_entry)).alias("revenues"),
        )
        .filter(F.col("history") >= min_history)
        .withColumn("ahead", F.explode(F.lit(list(range(_MONTHS_PER_YEAR)))))
        .withColumns(
            {
                "actual": lagged_revenue(0),
                "last_year": lagged_revenue(1),
                "year_before": lagged_revenue(2),
            }
        )
        .drop("history", "revenues")
    )


def _add_forecast(calendar: DataFrame) -> DataFrame:
    country_window = Window.partitionBy("country")

    def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
        sums = F.sum(numerator).over(country_window), F.sum(denominator).over(
            country_window
        )
        return F.zeroifnull(F.try_divide(*sums))

    def seasonal_residual(year_column: str) -> Column:
        country_revenue = F.col(year_column)
        market_revenue = F.col(f"market_{year_column}")
        return country_revenue - market_revenue * ratio_of_sums(
            country_revenue, market_revenue
        )

    yoy_growth = F.try_divide("market_last_year", "market_year_before")
    growth = clamp(F.coalesce("growth", F.lit(1.0)), *_GROWTH_BOUNDS)
    residual = F.col("departure")
    predicted_residual = F.col("earlier_departure") * growth
    noise = (1 - clamp(F.col("repeating"), 0, 1)) * residual
    return (
        calendar.withColumns(
            {
                "growth": F.median(yoy_growth).over(country_window),
                "departure": seasonal_residual("last_year"),
                "earlier_departure": seasonal_residual("year_before"),
            }
        )
        .withColumn(
            "repeating",
            ratio_of_sums(residual * predicted_residual, predicted_residual**2),
        )
        .withColumn("forecast", (F.col("last_year") - noise) * growth)
    )
