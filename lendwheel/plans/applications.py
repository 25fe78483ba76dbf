"""Queries over the historical ``applications`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.operators import amortization, approvals, audits, distributions
from lendwheel.sources.tables import read_table


def approval_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval and decline counts and the overall approval rate."""
    return approvals.approval_overview(_read_applications(spark, data_dir))


def approval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approved and non-approved applications, with each group's share of the total."""
    return approvals.approval_split(_read_applications(spark, data_dir))


def approved_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean applicant and loan metrics for approved applications."""
    return approvals.approved_profile(_read_applications(spark, data_dir))


def approval_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals, mean credit score and mean interest rate per stored tier."""
    return approvals.approval_by_tier(_read_applications(spark, data_dir))


def tier_approval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval metrics for the five standard tiers."""
    return approvals.tier_approval_report(_read_applications(spark, data_dir))


def approval_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval rate and mean interest rate per credit score band."""
    return approvals.approval_by_score_band(_read_applications(spark, data_dir))


def risk_exposure_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum LTV and DTI of approved applications per tier."""
    return approvals.risk_exposure_by_tier(_read_applications(spark, data_dir))


def high_risk_applications(
    spark: SparkSession,
    data_dir: str,
    max_ltv: float = approvals.HIGH_RISK_LTV,
    max_dti: float = approvals.HIGH_RISK_DTI,
) -> DataFrame:
    """Return applications with both a high LTV and a high DTI."""
    return approvals.high_risk_applications(
        _read_applications(spark, data_dir), max_ltv, max_dti
    )


def applications_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application and approval counts, mean score and approved principal per state."""
    return approvals.applications_by_state(_read_applications(spark, data_dir))


def funded_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval count and principal for each state with at least one approval."""
    return approvals.funded_by_state(_read_applications(spark, data_dir))


def loan_rank_in_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank approved loans by amount within each tier."""
    return approvals.loan_rank_in_tier(_read_applications(spark, data_dir))


def monthly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by month and decision."""
    return approvals.monthly_decisions(_read_applications(spark, data_dir))


def tier_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the stored tier and the tier implied by the credit score."""
    return audits.tier_mismatches(_read_applications(spark, data_dir))


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = distributions.SCORE_BINS
) -> DataFrame:
    """Compute credit score histograms for approved and declined applications."""
    return distributions.score_histogram(_read_applications(spark, data_dir), bins)


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the application metrics per tier."""
    return distributions.approx_risk_quantiles(_read_applications(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved applications whose rate is outside their tier's box plot whiskers."""
    applications = _read_applications(spark, data_dir)
    return distributions.rate_outliers(
        applications, distributions.rate_box_stats(applications)
    )


def level_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level monthly payment for each application."""
    return amortization.add_payments(_read_applications(spark, data_dir)).select(
        "application_id",
        "loan_amount",
        "interest_rate",
        "term_months",
        "monthly_payment",
    )


def borrowing_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum loan each applicant's income supports, and flag loans that exceed it."""
    over_capacity = (F.col("loan_amount") > F.col("max_loan")).alias("over_capacity")
    return amortization.add_borrowing_capacity(
        _read_applications(spark, data_dir)
    ).select("application_id", "loan_amount", "max_payment", "max_loan", over_capacity)


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")
