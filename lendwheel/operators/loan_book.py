"""Shared loan book constants and predicates, and joins between applications and loans.

Neither table enforces a unique key, and a loan joins to its application regardless of the recorded
decision. The join key can therefore be duplicated on both sides. Only ``funded_loans`` performs a
many-to-many join, pairing each loan with every matching application row. The other joins first
aggregate one side to one row per application.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import total
from lendwheel.functions.columns import is_true
from lendwheel.relational.joins import skew_join_many_to_many, skew_join

# Decision and loan status values, as they appear in the source systems.
APPROVED, DECLINED = "Approved", "Declined"
CURRENT = "Current"
PAID_OFF = "Paid Off"
DEFAULT = "Default"

APPLICATION_JOIN_KEY = ("application_id",)
DELINQUENT_DAYS = 30
LOWEST_SCORE, HIGHEST_SCORE = 300, 850
MAX_PLAUSIBLE_RATIO = 3.0
RISK_PROFILE_COLUMNS = ("credit_score", "ltv_ratio", "dti_ratio")


def is_approved() -> Column:
    return F.col("decision") == APPROVED


def is_declined() -> Column:
    return F.col("decision") == DECLINED


def is_default() -> Column:
    return F.col("status") == DEFAULT


def is_closed() -> Column:
    """Match defaulted or paid-off loans. A null status counts as open."""
    return is_true(F.col("status").isin(DEFAULT, PAID_OFF))


def is_delinquent(min_days: int = DELINQUENT_DAYS) -> Column:
    """Match loans at least ``min_days`` past due, and defaults, which may show no days past due."""
    return (F.col("days_past_due") >= min_days) | is_default()


def has_plausible_score() -> Column:
    """Check that the credit score is in range, excluding placeholders such as 0 and 999."""
    return F.col("credit_score").between(LOWEST_SCORE, HIGHEST_SCORE)


def has_plausible_ratio(ratio_column: str) -> Column:
    """Check that a ratio is in range, excluding zero and values entered as percentages."""
    return (F.col(ratio_column) > 0) & (F.col(ratio_column) <= MAX_PLAUSIBLE_RATIO)


def has_plausible_profile() -> Column:
    """Check that all ``RISK_PROFILE_COLUMNS`` hold plausible values."""
    ratios_plausible = has_plausible_ratio("ltv_ratio") & has_plausible_ratio(
        "dti_ratio"
    )
    return has_plausible_score() & ratios_plausible


def build_loan_positions(loans: DataFrame) -> DataFrame:
    """Aggregate to one row per ``loan_id``, with its maximum ``balance`` and minimum application id.

    ``defaulted`` is true if any of the loan's rows is in default, and ``open`` if none is closed.
    """
    return loans.groupBy("loan_id").agg(
        F.min("application_id").alias("application_id"),
        F.max("remaining_balance").alias("balance"),
        F.max(is_true(is_default())).alias("defaulted"),
        F.min(~is_closed()).alias("open"),
    )


def add_credit_tiers(
    loans: DataFrame, applications: DataFrame, *figures: Column
) -> DataFrame:
    """Left join each loan to its application's minimum ``credit_tier`` and any extra aggregates."""
    tier = F.min("credit_tier").alias("credit_tier")
    return skew_join(
        loans,
        applications.groupBy(*APPLICATION_JOIN_KEY).agg(tier, *figures),
        APPLICATION_JOIN_KEY,
        "left",
    )


def funded_loans(applications: DataFrame, loans: DataFrame, *columns: str) -> DataFrame:
    """Join loans to applications many-to-many, keeping only the join key and ``columns`` if given."""
    if columns:
        applications, loans = (
            df.select(
                *APPLICATION_JOIN_KEY, *(name for name in df.columns if name in columns)
            )
            for df in (applications, loans)
        )
    return skew_join_many_to_many(loans, applications, APPLICATION_JOIN_KEY)


def funded_applications(
    applications: DataFrame, loans: DataFrame, *figures: Column
) -> DataFrame:
    """Return application rows that have loans, with the loan count and any extra loan aggregates.

    Weighting by ``loans`` gives the same totals as aggregating ``funded_loans``. ``defaults``
    counts defaulted loans. ``payments`` sums the non-null monthly payments; ``paying`` counts them.
    """
    per_application = loans.groupBy(*APPLICATION_JOIN_KEY).agg(
        F.count("*").alias("loans"),
        F.count_if(is_default()).alias("defaults"),
        total("monthly_payment").alias("payments"),
        F.count("monthly_payment").alias("paying"),
        *figures,
    )
    return skew_join(applications, per_application, APPLICATION_JOIN_KEY)


def mean_per_loan(column: str) -> Column:
    """Return the mean of a ``funded_applications`` column, weighted by loan count."""
    weight = F.col("loans").cast("double")
    return F.try_divide(
        F.sum(F.col(column) * weight), F.sum(F.when(F.isnotnull(column), weight))
    )


def with_outcomes(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Flag each application row with whether it was ``funded`` and whether any loan ``defaulted``."""
    outcomes = loans.groupBy(*APPLICATION_JOIN_KEY).agg(
        F.max(is_true(is_default())).alias("defaulted")
    )
    return skew_join(applications, outcomes, APPLICATION_JOIN_KEY, "left").withColumns(
        {"funded": F.isnotnull("defaulted"), "defaulted": is_true(F.col("defaulted"))}
    )


def outcome_targets() -> dict[str, Column]:
    """Return the prediction targets for ``with_outcomes`` rows; null where the outcome is unknown."""
    return {
        "approval": F.when(is_approved(), True).when(is_declined(), False),
        "default": F.when(F.col("funded"), F.col("defaulted")),
    }
