"""Survival analysis of default and payoff by loan age, using censored and truncated histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.columns import is_true
from lendwheel.functions.dates import to_month_index, parse_strict_date
from lendwheel.operators.loan_book import (
    PAID_OFF,
    is_closed,
    is_default,
    add_credit_tiers,
)
from lendwheel.operators.servicing import get_monthly_reports
from lendwheel.storage.scratch import materialize


def loan_survival_curves(updates: DataFrame, applications: DataFrame) -> DataFrame:
    """Estimate survival and cumulative default and payoff rates by tier and loan age in months.

    A loan is at risk at each age for which it has a report, up to and including the report that
    closes it. Default and payoff are competing risks (Aalen-Johansen estimator), so the three rates
    sum to one.
    """
    closed_month = F.min(F.when(is_closed(), F.col("month"))).over(
        Window.partitionBy("loan_id")
    )
    funded_date = parse_strict_date("funded_date")
    observations = materialize(
        get_monthly_reports(updates, "application_id", "funded_date", "status")
        .withColumn("over", is_true(F.col("month") > closed_month))
        .filter(~F.col("over") & (funded_date <= F.col("report_date")))
        .withColumn("age_months", F.col("month") - to_month_index(funded_date))
        .select("application_id", "status", "age_months")
    )
    by_tier_and_age = add_credit_tiers(observations, applications).groupBy(
        "credit_tier", "age_months"
    )
    event_counts = by_tier_and_age.agg(
        F.count("*").alias("at_risk"),
        F.count_if(is_default()).alias("defaults"),
        F.count_if(F.col("status") == PAID_OFF).alias("payoffs"),
    )

    cumulative_window = Window.partitionBy("credit_tier").orderBy("age_months")
    default_hazard, payoff_hazard = (
        F.col(name) / F.col("at_risk") for name in ("defaults", "payoffs")
    )
    conditional_survival = 1 - (F.col("defaults") + F.col("payoffs")) / F.col("at_risk")
    return (
        event_counts.withColumn(
            "survival", F.product(conditional_survival).over(cumulative_window)
        )
        .withColumn("entering", F.lag("survival", default=1.0).over(cumulative_window))
        .withColumn(
            "cumulative_default",
            F.sum(F.col("entering") * default_hazard).over(cumulative_window),
        )
        .withColumn(
            "cumulative_payoff",
            F.sum(F.col("entering") * payoff_hazard).over(cumulative_window),
        )
        .drop("entering")
    )
