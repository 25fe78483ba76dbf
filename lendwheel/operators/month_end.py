"""Month-end roll-forward and reconciliation of the loan book."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.functions.columns import is_true
from lendwheel.functions.dates import format_month_index
from lendwheel.operators.loan_book import PAID_OFF, is_closed, is_default
from lendwheel.operators.servicing import get_monthly_reports

_INFLOWS = ("opening_balance", "added")
_OUTFLOWS = ("repaid", "paid_off", "defaulted")
_HALF_A_CENT, _NOISE = 0.005, 1e-12


def build_loan_states(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each loan's state history: an initial row (null ``month``) and one per reported month.

    Each row has the loan's ``balance`` and ``open`` flag, their previous values, and the
    ``next_month`` in which the row is superseded. Null balances are forward-filled.
    """
    reports = get_monthly_reports(updates, "status", "remaining_balance").select(
        "loan_id", "month", "status", F.col("remaining_balance").alias("balance")
    )
    states = reports.withColumn("open", ~is_closed()).unionByName(
        positions.select("loan_id", "balance", "open"), allowMissingColumns=True
    )
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    balance = F.zeroifnull(F.last("balance", ignorenulls=True).over(loan_window))
    return states.withColumn("balance", balance).withColumns(
        {
            "old_balance": F.lag("balance").over(loan_window),
            "was_open": is_true(F.lag("open").over(loan_window)),
            "next_month": F.lead("month").over(loan_window),
        }
    )


def closing_books(states: DataFrame) -> DataFrame:
    """Return a month-end snapshot, with one row per open loan, for every month that has reports."""
    # The calendar has one entry per month, so it stays small regardless of the number of loans.
    calendar = states.agg(F.collect_set("month")).scalar()

    def is_effective_in(month: Column) -> Column:
        return ~is_true((month < F.col("month")) | (month >= F.col("next_month")))

    return (
        states.filter("open")
        .withColumn("calendar", calendar)
        .withColumn("closed_month", F.explode(F.filter("calendar", is_effective_in)))
        .select(
            format_month_index("closed_month").alias("year_month"), "loan_id", "balance"
        )
    )


def monthly_movements(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate reported flows by month, with opening and closing balances from ``closing_books``."""
    is_open = F.col("open")
    was_open = F.col("was_open")
    balance = F.col("balance")
    old_balance = F.col("old_balance")
    flows = {
        "added": F.when(is_open & ~was_open, balance),
        "repaid": F.when(is_open & was_open, old_balance - balance),
        "paid_off": F.when(was_open & (F.col("status") == PAID_OFF), old_balance),
        "defaulted": F.when(was_open & is_default(), old_balance),
    }
    closing_totals = snapshots.groupBy("year_month").agg(
        sum_or_zero("balance").alias("closing_balance"),
        F.count("*").alias("open_loans"),
    )
    # Initial balances count as "added" in the null month, which sorts first.
    carried_balance = F.when(F.isnull("month"), F.col("added")).otherwise(
        F.col("closing_balance")
    )
    return (
        states.groupBy("month")
        .agg(*(sum_or_zero(flow).alias(name) for name, flow in flows.items()))
        .withColumn("year_month", format_month_index("month"))
        .join(closing_totals, "year_month", "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("closing_balance", "open_loans")}
        )
        .withColumn(
            "opening_balance",
            F.lag(carried_balance, default=0.0).over(Window.orderBy("month")),
        )
        .filter(F.isnotnull("month"))
        .select("year_month", *_INFLOWS, *_OUTFLOWS, "closing_balance", "open_loans")
    )


def find_unreconciled_months(movements: DataFrame) -> DataFrame:
    """Return months whose opening balance, flows and closing balance do not reconcile to the cent."""
    signed_amounts = [
        *map(F.col, _INFLOWS),
        *(-F.col(name) for name in (*_OUTFLOWS, "closing_balance")),
    ]
    discrepancy = F.abs(sum(signed_amounts)) - _NOISE * sum(map(F.abs, signed_amounts))
    return movements.filter(F.nanvl(discrepancy, F.lit(0.0)) > _HALF_A_CENT)
