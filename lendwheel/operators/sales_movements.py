"""Year-over-year profit bridge and daily shipping backlog per country.

Only orders with a valid date are included. Windows run over yearly or daily aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import combine_cents, split_cents, total
from lendwheel.functions.columns import is_true
from lendwheel.functions.dates import parse_strict_date
from lendwheel.functions.rounding import round_half_away
from lendwheel.operators.sales import FAST_SHIPMENT_DAYS


def profit_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each country's year-over-year profit change into volume, mix and margin effects.

    Volume is the change in units, valued at the prior year's unit profit. Margin comes from the
    change in unit profit of models sold in both years. Mix is the residual, so it includes new and
    discontinued models.
    """
    units, profit = F.col("units"), F.col("profit")
    prior_units = F.col("prior_units")
    prior_profit = F.col("prior_profit")
    sold_in_both_years = (units > 0) & (prior_units > 0)
    margin_effect = F.when(
        sold_in_both_years, profit - units * prior_profit / prior_units
    )
    model_totals = (
        orders.withColumn("order_year", F.year(parse_strict_date("order_date")))
        .dropna(subset=["order_year", "order_qty", "net_revenue"])
        .groupBy("country", "model", "order_year")
        .agg(F.sum("order_qty").alias("units"), total("net_revenue").alias("profit"))
    )
    country_totals = (
        _add_prior_year(model_totals, "country", "model")
        .groupBy("country", "order_year")
        .agg(
            F.sum(units).alias("units"),
            total(profit).alias("profit"),
            F.zeroifnull(F.sum(margin_effect)).alias("margin"),
        )
    )
    volume_effect = prior_profit * (units - prior_units) / prior_units
    metrics = {
        "prior_profit": prior_profit,
        "volume_effect": volume_effect,
        "mix_effect": profit - prior_profit - volume_effect - F.col("margin"),
        "margin_effect": F.col("margin"),
        "profit": profit,
    }
    rounded_metrics = (
        round_half_away(metric, 2).alias(name) for name, metric in metrics.items()
    )
    year_over_year = _add_prior_year(country_totals, "country").filter(
        sold_in_both_years
    )
    return year_over_year.select("country", "order_year", *rounded_metrics)


def shipping_backlog(
    orders: DataFrame, overdue_days: int = FAST_SHIPMENT_DAYS
) -> DataFrame:
    """Return open and overdue orders per country for each day an order was placed or shipped.

    An order is open from its order date until it ships, if ever. Each order is exploded into at
    most three events whose running sums give the backlog, so the cost does not depend on how long
    it stays open. Orders whose ship date is malformed or precedes the order date are excluded.
    """
    placed_on = F.col("placed_on")
    shipped_on = F.col("shipped_on")
    deadline = F.date_add(placed_on, overdue_days)
    is_late = ~is_true(shipped_on <= deadline)

    def build_event(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("opened"),
            overdue_delta.alias("overdue"),
        )

    events = F.array(
        build_event(placed_on, 1, F.lit(0)),
        build_event(F.when(is_late, deadline), 0, F.lit(1)),
        build_event(shipped_on, -1, -is_late.cast("int")),
    )
    cents, remainder = split_cents(F.zeroifnull("revenue") * F.col("opened"))
    deltas = {
        "opened": "opened",
        "overdue": "overdue",
        "cents": cents,
        "remainder": remainder,
    }
    open_revenue = combine_cents(F.col("cents"), F.col("remainder"))
    cumulative_window = Window.partitionBy("country").orderBy("day")
    return (
        orders.withColumn("placed_on", parse_strict_date("order_date"))
        .withColumn("shipped_on", parse_strict_date("ship_date"))
        .filter(
            placed_on.isNotNull() & (F.isnull("ship_date") | (shipped_on >= placed_on))
        )
        .select("country", "revenue", F.inline(events))
        .filter(F.isnotnull("day"))
        .groupBy("country", "day")
        .agg(
            F.count_if(F.col("opened") > 0).alias("placed"),
            F.count_if(F.col("opened") < 0).alias("shipped"),
            *(F.sum(delta).alias(name) for name, delta in deltas.items()),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in deltas})
        .filter(F.col("placed") + F.col("shipped") > 0)
        .select(
            "country",
            "day",
            "placed",
            "shipped",
            F.col("opened").alias("open_orders"),
            F.col("overdue").alias("overdue_orders"),
            round_half_away(open_revenue, 2).alias("open_revenue"),
        )
    )


def _add_prior_year(yearly_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Add each group's units and profit for the prior calendar year, or null if it had no orders."""
    prior_year_window = (
        Window.partitionBy(*group_cols).orderBy("order_year").rangeBetween(-1, -1)
    )
    prior_cols = {
        f"prior_{name}": F.first(name).over(prior_year_window)
        for name in ("units", "profit")
    }
    return yearly_totals.withColumns(prior_cols)
