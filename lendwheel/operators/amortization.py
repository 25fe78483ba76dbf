"""Payments, borrowing capacity, implied rates and repayment schedules of level-payment loans.

Rates in this module are annual percentages, as in the applications table.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.annuity import discount_fraction, level_payment, present_value
from lendwheel.functions.columns import ColumnOrName, as_column, first_match
from lendwheel.functions.dates import (
    format_month_index,
    to_month_index,
    parse_strict_date,
)
from lendwheel.functions.rounding import round_half_away
from lendwheel.operators import instalments
from lendwheel.operators.loan_book import APPLICATION_JOIN_KEY, funded_loans
from lendwheel.policy import STANDARD_POLICY, Policy
from lendwheel.relational.joins import skew_join

MAX_TERM_MONTHS = 480
MAX_RATE_PCT = 100
_PAYMENT_COLUMNS = ("loan_amount", "monthly_payment", "term_months")
_HALF_CENT = 0.005 + 1e-9
# Starting from the rate's upper bound, Newton's method reaches full precision in five iterations.
_NEWTON_STEPS = 5
_SOLVER_TOLERANCE = 1e-9

# Pickle by value so executors need only NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(instalments)


def add_payments(
    loans: DataFrame,
    principal: ColumnOrName = "loan_amount",
    rate: ColumnOrName = "interest_rate",
    term: ColumnOrName = "term_months",
) -> DataFrame:
    """Add the unrounded ``monthly_payment``; null for a negative rate or a term under a month."""
    payment = level_payment(as_column(principal), *_loan_terms(rate, term))
    return loans.withColumn("monthly_payment", payment)


def add_borrowing_capacity(
    applications: DataFrame,
    policy: Policy = STANDARD_POLICY,
    income: ColumnOrName = "annual_income",
    rate: ColumnOrName = "interest_rate",
    term: ColumnOrName = "term_months",
) -> DataFrame:
    """Add the policy's ``max_payment`` for each income and the corresponding ``max_loan``."""
    max_payment = as_column(income) / 12 * policy.payment_cap
    max_loan = present_value(max_payment, *_loan_terms(rate, term))
    return applications.withColumns({"max_payment": max_payment, "max_loan": max_loan})


def implied_loan_rate(
    applications: DataFrame, loans: DataFrame, margin: float = 2.0
) -> DataFrame:
    """Solve for the annual rate implied by each loan's actual payment, including financed fees.

    ``above_stated`` flags loans more than ``margin`` percentage points above their stated rate.
    The implied rate is zero if total payments equal the principal, and null if they are lower.
    """
    amount, payment, term = map(F.col, _PAYMENT_COLUMNS)
    interest = F.col("interest")
    payment_ratio = F.col("payment_ratio")
    is_valid = (amount > 0) & (payment > 0) & (term > 0)
    # The payment per dollar is convex in the rate and lies above both the rate itself and its
    # tangent at zero. This gives an upper bound from which Newton's method cannot overshoot.
    upper_bound = F.least(payment_ratio, (payment_ratio * term - 1) * 2 / (term + 1.0))
    solver_df = (
        funded_loans(applications, loans, "loan_id", "interest_rate", *_PAYMENT_COLUMNS)
        .withColumn("interest", F.when(is_valid, payment * term - amount))
        .withColumn("payment_ratio", F.when(interest > _HALF_CENT, payment / amount))
        .withColumn("guess", upper_bound)
    )
    discount, next_guess = _newton_step(
        F.col("guess"), term.cast("double"), payment_ratio
    )
    for _ in range(_NEWTON_STEPS):
        solver_df = solver_df.withColumn("share", discount).withColumn(
            "guess", next_guess
        )

    residual = F.try_divide(F.try_divide("guess", discount), payment_ratio) - 1
    not_converged = F.nanvl(F.abs(residual), F.lit(0.0)) > _SOLVER_TOLERANCE
    error = F.raise_error(
        F.format_string("the rate of loan %d has not converged", "loan_id")
    )
    cases = [(F.abs(interest) <= _HALF_CENT, 0.0), (not_converged, error)]
    implied_rate = first_match(cases, F.col("guess") * 1200)
    return solver_df.select(
        "loan_id",
        "application_id",
        "interest_rate",
        implied_rate.alias("implied_rate_pct"),
    ).withColumn(
        "above_stated", F.col("implied_rate_pct") - F.col("interest_rate") > margin
    )


def scheduled_cash_flows(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate scheduled instalments, interest, principal and closing balance by calendar month.

    Each loan is amortised in whole cents at its stated rate, starting the month after funding.
    Interest is rounded every month, so the balance has no closed form. Tasks iterate over the months
    for each batch of loans and emit monthly totals, which avoids materialising a row per instalment.
    """
    amount = F.col("loan_amount")
    rate = F.col("interest_rate")
    term = F.col("term_months")
    funding_counts = (
        loans.withColumn("day", parse_strict_date("funded_date"))
        .groupBy(*APPLICATION_JOIN_KEY, to_month_index("day").alias("funded_month"))
        .agg(F.count("day").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    is_valid = (
        (amount > 0) & rate.between(0, MAX_RATE_PCT) & term.between(1, MAX_TERM_MONTHS)
    )
    loans_in_cents = (
        skew_join(applications.filter(is_valid), funding_counts, APPLICATION_JOIN_KEY)
        .withColumn("balance", round_half_away(amount * 100, 0))
        .transform(add_payments, "balance")
        .withColumn("payment", round_half_away("monthly_payment", 0))
        .select("funded_month", "copies", "balance", "payment", amount, rate, term)
    )
    return (
        loans_in_cents.mapInArrow(instalments.monthly_totals, instalments.SCHEMA)
        .groupBy("month")
        .agg(
            F.sum("instalments").cast("long").alias("instalments"),
            *(
                (F.sum(name) / instalments.UNITS_PER_DOLLAR).alias(name)
                for name in instalments.AMOUNT_COLUMNS
            ),
        )
        .orderBy("month")
        .select(
            format_month_index("month").alias("due_month"),
            "instalments",
            *instalments.AMOUNT_COLUMNS,
        )
    )


def _loan_terms(
    rate: ColumnOrName, term: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return the monthly rate, term and discount fraction (null if either input is invalid)."""
    rate, term = as_column(rate), as_column(term)
    monthly_rate = rate / 1200
    return (
        monthly_rate,
        term,
        F.when((rate >= 0) & (term > 0), discount_fraction(monthly_rate, term)),
    )


def _newton_step(
    rate: Column, term: Column, payment_ratio: Column
) -> tuple[Column, Column]:
    """Return the discount fraction at ``rate`` and the next rate estimate.

    The caller must store the fraction in the ``share`` column before evaluating the estimate.
    """
    discount = F.col("share")
    payment_factor = F.try_divide(rate, discount)
    slope = F.try_divide(
        1 - payment_factor * term * (1 - discount) / (1 + rate), discount
    )
    # The true slope is between 0.5 and 1; clamping guards against numerical cancellation near zero.
    next_rate = rate - (payment_factor - payment_ratio) / F.least(
        F.greatest(slope, F.lit(0.5)), F.lit(1.0)
    )
    return -F.expm1(-term * F.log1p(rate)), next_rate
