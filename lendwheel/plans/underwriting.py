"""Queries over ``credit_requests`` in a data directory, for a given policy and as-of date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.operators import (
    audits,
    decisions,
    drift,
    pricing,
    review,
    underwriting,
    what_if,
)
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.sources.tables import read_table


def assign_credit_tiers(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each request's credit tier, with the tier's premium and limits."""
    return pricing.assign_tiers(_read_requests(spark, data_dir), policy).select(
        "request_id",
        "credit_score",
        "credit_tier",
        "tier_premium",
        "max_dti",
        "max_ltv",
    )


def price_requests(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return each request's interest rate and its component premiums."""
    priced_df = pricing.price_requests(_read_requests(spark, data_dir), policy, as_of)
    return priced_df.select("request_id", *pricing.PREMIUM_COLUMNS, "rate")


def rate_sheet(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    terms: Sequence[int] = pricing.RATE_SHEET_TERMS,
) -> DataFrame:
    """Return rates by tier and term for the standard base rate and each scenario's base rate."""
    return pricing.rate_sheet(
        read_table(spark, data_dir, "policy_scenarios"), policy, terms
    )


def screen_requests(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return each request's gate result, affordability metrics and breach flags."""
    metric_cols = (
        "rate",
        "ltv",
        "proposed_payment",
        "back_end_dti",
        "max_loan_by_income",
    )
    screened_df = underwriting.screen_requests(
        _read_requests(spark, data_dir), policy, as_of
    )
    return screened_df.select(
        "request_id", "gate", *metric_cols, F.col("flag_codes").alias("flags")
    )


def counter_offers(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return the counter-offer for each request that breaches only the LTV limit."""
    screened_df = underwriting.screen_requests(
        _read_requests(spark, data_dir), policy, as_of
    )
    return underwriting.counter_offers(screened_df, policy)


def review_factors(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return the strengths and concerns for each request in the review queue."""
    return review.review_factors(_build_review_queue(spark, data_dir, policy, as_of))


def review_checklist(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return the analyst's six verification items for each request in the review queue."""
    return review.review_checklist(_build_review_queue(spark, data_dir, policy, as_of))


def review_workload(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Summarize the review queue by automated decision and recommendation."""
    return review.review_workload(_build_review_queue(spark, data_dir, policy, as_of))


def decline_reasons(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Aggregate declined request counts and volume by tier, decline code and set of breaches."""
    return decisions.decline_reasons(_build_decisions(spark, data_dir, policy, as_of))


def decision_facts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return requests and their decisions as a denormalized fact table."""
    return decisions.decision_facts(_build_decisions(spark, data_dir, policy, as_of))


def decision_mix(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return the count and share of each decision."""
    return decisions.decision_mix(decision_facts(spark, data_dir, policy, as_of))


def decision_matrix(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Cross-tabulate decisions by tier."""
    facts_df = decision_facts(spark, data_dir, policy, as_of)
    return decisions.decision_matrix(facts_df, policy.tier_names)


def tier_decision_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return approvals, mean interest rate and mean ratios per tier."""
    facts_df = decision_facts(spark, data_dir, policy, as_of)
    return decisions.tier_decision_summary(facts_df, policy.tier_names)


def ratio_histograms(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
    bins: int = decisions.RATIO_BINS,
) -> DataFrame:
    """Compute DTI and LTV histograms for accepted and declined requests."""
    return decisions.ratio_histograms(
        decision_facts(spark, data_dir, policy, as_of), bins
    )


def rate_vs_score(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return the credit score and interest rate of each priced request."""
    return decisions.rate_vs_score(decision_facts(spark, data_dir, policy, as_of))


def decision_audit_sample(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample up to 50 decisions per tier and outcome, reproducibly for a given seed."""
    facts_df = decision_facts(spark, data_dir, policy, as_of)
    return decisions.decision_audit_sample(facts_df, seed=seed)


def policy_what_if(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Compare decisions and approved volume under each policy scenario with the baseline."""
    requests = read_table(spark, data_dir, "credit_requests")
    scenarios = read_table(spark, data_dir, "policy_scenarios")
    return what_if.policy_what_if(requests, scenarios, policy, as_of)


def largest_approvable_amount(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Return the largest approvable amount for each priced request that breaches a limit."""
    return what_if.largest_approvable_amount(
        _read_requests(spark, data_dir), policy, as_of
    )


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate requests that were resubmitted unchanged under a new ID."""
    return audits.repeated_requests(_read_requests(spark, data_dir))


def applicant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between historical applications and pending requests."""
    applications = read_table(spark, data_dir, "applications")
    return drift.applicant_drift(applications, _read_requests(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_requests")


def _build_decisions(
    spark: SparkSession, data_dir: str, policy: Policy, as_of: date
) -> DataFrame:
    return underwriting.decide_requests(_read_requests(spark, data_dir), policy, as_of)


def _build_review_queue(
    spark: SparkSession, data_dir: str, policy: Policy, as_of: date
) -> DataFrame:
    return review.review_queue(
        _build_decisions(spark, data_dir, policy, as_of), policy.review
    )
