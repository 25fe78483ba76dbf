"""Loan status history and portfolio delinquency metrics from the servicer's monthly reports.

Reports can be late, duplicated or corrected, so they are deduplicated to one per loan and day or
month. They are shuffled and sorted once, by loan. Hot keys (loans with thousands of reports) are
deduplicated before that shuffle, which limits each to one row per period and avoids task skew.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import percent, sum_or_zero
from lendwheel.functions.columns import ColumnOrName, first_match, is_true
from lendwheel.functions.dates import format_month_index, to_month_index
from lendwheel.functions.rounding import round_half_away
from lendwheel.operators.loan_book import PAID_OFF, is_default, is_delinquent
from lendwheel.relational.joins import HotKeys
from lendwheel.relational.rows import last_per_key
from lendwheel.storage.scratch import materialize

# Updates are ordered by report date, with send time and then update ID as tiebreakers.
UPDATE_ORDER_COLUMNS = ("report_date", "sent_at", "update_id")
REPORT_KEY = ("loan_id", "report_date")

STAGES = ("UNDER_30", "LATE_30", "LATE_60", "LATE_90", "DEFAULT", "PAID_OFF", "UNKNOWN")
TERMINAL_STAGES = ("DEFAULT", "PAID_OFF")


def get_latest_reports(
    updates: DataFrame, period_col: str = "report_date"
) -> DataFrame:
    """Return the latest update per loan and period.

    ``period_col`` must be non-decreasing with respect to ``report_date``.
    """
    deduplicate = partial(
        last_per_key, key=["loan_id", period_col], order_by=UPDATE_ORDER_COLUMNS
    )
    return (
        HotKeys.of(updates, ["loan_id"])
        .thin(updates, deduplicate)
        .withColumn("next_period", F.lead(period_col).over(_loan_history_window()))
        .filter(~F.equal_null("next_period", period_col))
        .drop("next_period")
    )


def get_monthly_reports(updates: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the latest update per loan and ``month`` index, including the given ``columns``."""
    month = to_month_index("report_date").alias("month")
    return get_latest_reports(
        updates.select("loan_id", month, *UPDATE_ORDER_COLUMNS, *columns), "month"
    )


def loan_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse each loan's consecutive reports with the same status into SCD Type 2 periods.

    A period is valid from its first report until the next period starts. A loan's current period
    has a null ``valid_to``. A missing month does not end a period.
    """
    reports = get_latest_reports(
        updates.select("loan_id", *UPDATE_ORDER_COLUMNS, "status", "days_past_due")
    )
    window_cols = {
        "changed": ~F.lag("status")
        .over(_loan_history_window())
        .eqNullSafe(F.col("status")),
        "next_report": F.lead("report_date").over(_loan_history_window()),
    }
    has_ended = F.every(F.isnotnull("next_report"))
    return (
        reports.withColumns(window_cols)
        .withColumn("period", F.count_if("changed").over(_loan_history_window()))
        .groupBy("loan_id", "period", "status")
        .agg(
            F.min("report_date").alias("valid_from"),
            F.when(has_ended, F.max("next_report")).alias("valid_to"),
            F.count("*").alias("reports"),
            F.max("days_past_due").alias("max_days_past_due"),
        )
        .select(
            "loan_id",
            "valid_from",
            "valid_to",
            "status",
            "reports",
            "max_days_past_due",
        )
    )


def get_statuses_as_of(periods: DataFrame, as_of_date: date) -> DataFrame:
    """Filter the output of ``loan_status_periods`` to the periods in effect on ``as_of_date``."""
    return periods.filter(
        (F.col("valid_from") <= as_of_date) & ~is_true(F.col("valid_to") <= as_of_date)
    )


def get_current_delinquencies(reports: DataFrame) -> DataFrame:
    """Return each loan's latest report if it is delinquent.

    ``reports`` is the output of ``get_latest_reports``. ``delinquent_since`` is the date of the
    first report in the loan's current run of consecutive delinquent reports.
    """
    report_date = F.col("report_date")
    delinquent = is_true(is_delinquent())
    loan_window = Window.partitionBy("loan_id")
    last_non_delinquent_date = F.max(F.when(~delinquent, report_date)).over(loan_window)
    return (
        reports.withColumn(
            "in_last_run",
            F.coalesce(report_date > last_non_delinquent_date, F.lit(True)),
        )
        .filter("in_last_run")
        .withColumns(
            {
                "delinquent_since": F.min(report_date).over(loan_window),
                "newest": F.max(report_date).over(loan_window),
            }
        )
        .filter(report_date == F.col("newest"))
        .drop("in_last_run", "newest")
    )


def build_stage_transitions(updates: DataFrame) -> DataFrame:
    """Return each loan's ``from_stage`` and balance for every reported ``month`` index.

    ``next_month`` is the month of the loan's next report. ``to_stage`` is the stage in that report,
    or null if the two months are not consecutive.
    """
    reports = get_monthly_reports(
        updates, _delinquency_stage().alias("from_stage"), "remaining_balance"
    )
    next_month, next_stage = (
        F.lead(name).over(_loan_history_window()) for name in ("month", "from_stage")
    )
    return reports.withColumns(
        {
            "next_month": next_month,
            "to_stage": F.when(next_month == F.col("month") + 1, next_stage),
        }
    )


def delinquency_roll_rates(updates: DataFrame) -> DataFrame:
    """Compute transition rates between delinquency stages over consecutive calendar months."""
    total_transitions = F.sum("moves").over(Window.partitionBy("from_stage"))
    return (
        build_stage_transitions(updates)
        .filter(F.isnotnull("to_stage"))
        .groupBy("from_stage", "to_stage")
        .agg(
            F.count("*").alias("moves"),
            sum_or_zero("remaining_balance").alias("balance"),
        )
        .withColumn("roll_rate", F.col("moves") / total_transitions)
    )


def monthly_delinquency(updates: DataFrame) -> DataFrame:
    """Return the loan count, balance and share of loans per stage for each month with reports.

    Missing months are forward-filled from the loan's previous report, so a reporting gap does not
    look like a cure. The fill runs on loans pre-aggregated by stage and month interval.
    """
    stage_intervals = materialize(
        build_stage_transitions(updates)
        .groupBy(
            F.col("from_stage").alias("stage"),
            F.col("month").alias("start"),
            "next_month",
        )
        .agg(
            F.count("*").alias("loans"),
            sum_or_zero("remaining_balance").alias("balance"),
        )
    )
    # The array stays small: one entry per month, regardless of portfolio size.
    reported_months = stage_intervals.agg(F.collect_set("start")).scalar()
    covered_months = F.filter(
        "calendar",
        lambda month: (month >= F.col("start"))
        & ~is_true(month >= F.col("next_month")),
    )
    total_loans = F.sum("loans").over(Window.partitionBy("year_month"))
    return (
        stage_intervals.withColumn("calendar", reported_months)
        .withColumn("month", F.explode(covered_months))
        .groupBy(format_month_index("month").alias("year_month"), "stage")
        .agg(
            F.sum("loans").alias("loans"),
            round_half_away(sum_or_zero("balance"), 2).alias("balance"),
        )
        .withColumn("share_pct", percent("loans", total_loans))
    )


def _loan_history_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy(*UPDATE_ORDER_COLUMNS)


def _delinquency_stage() -> Column:
    days_past_due = F.col("days_past_due")
    return first_match(
        [
            (is_default(), "DEFAULT"),
            (F.col("status") == PAID_OFF, "PAID_OFF"),
            (days_past_due.isNull(), "UNKNOWN"),
            (days_past_due < 30, "UNDER_30"),
            (days_past_due < 60, "LATE_30"),
            (days_past_due < 90, "LATE_60"),
        ],
        "LATE_90",
    )
