"""Reports on historical applications and their recorded decisions.

All reports use the stored ``credit_tier`` rather than deriving it from the score. In the state
reports, "funded" means approved; ``audits.funding_reconciliation`` shows where the two differ.

Aggregate reports also accept the output of ``preaggregate_applications(applications)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import percent, total, sum_or_zero
from lendwheel.functions.columns import first_match
from lendwheel.functions.dates import month_prefix, parse_strict_date
from lendwheel.functions.rounding import round_binary, round_half_away, round_half_even
from lendwheel.operators.loan_book import RISK_PROFILE_COLUMNS, is_approved, is_declined
from lendwheel.policy import STANDARD_POLICY
from lendwheel.relational.groups import reindex_by_tier
from lendwheel.relational.joins import join_lookup
from lendwheel.relational.ordered import descending, add_running_totals
from lendwheel.relational.rows import sort_spreading_ties
from lendwheel.relational.tallies import AggregateBuilder, preaggregate

# Reporting bands as (minimum score, label). The top band starts higher than the top policy tier.
SCORE_BANDS = (
    (750, "750-850 (Super Prime)"),
    (680, "680-749 (Prime)"),
    (620, "620-679 (Near Prime)"),
    (550, "550-619 (Subprime)"),
)
LOWEST_SCORE_BAND = "400-549 (Deep Subprime)"
HIGH_RISK_LTV, HIGH_RISK_DTI = 1.10, 0.40


def preaggregate_applications(applications: DataFrame) -> DataFrame:
    """Pre-aggregate by tier, state, decision, score band and month for reuse across reports."""
    score = F.col("credit_score")
    application_date = parse_strict_date("application_date")
    group_keys = {
        name: F.col(name) for name in ("credit_tier", "state", "decision")
    } | {
        "credit_score": first_match(
            (score >= floor, floor) for floor, _ in SCORE_BANDS
        ),
        "application_date": F.trunc(application_date, "month").cast("string"),
    }
    financial_cols = ("annual_income", "loan_amount", "interest_rate")
    return preaggregate(
        applications,
        group_keys,
        summed=(*RISK_PROFILE_COLUMNS, *financial_cols),
        ranged=RISK_PROFILE_COLUMNS,
    )


def approval_overview(applications: DataFrame) -> DataFrame:
    """Summarise approvals and declines in one row.

    ``not_approved`` includes other and null decisions as well as declines.
    """
    aggs = AggregateBuilder(applications)
    counts = applications.agg(
        aggs.count().alias("total_applications"),
        F.when(aggs.count() > 0, aggs.count(is_approved())).alias("approved"),
        F.when(aggs.count() > 0, aggs.count(is_declined())).alias("declined"),
    )
    total_count = F.col("total_applications")
    not_approved = total_count - F.col("approved")
    return counts.withColumns(
        {
            "not_approved": not_approved,
            "approval_rate_pct": round_half_away(percent("approved", total_count), 1),
            "not_approved_pct": round_half_away(percent(not_approved, total_count), 1),
        }
    )


def approval_split(applications: DataFrame) -> DataFrame:
    """Return the approved/declined split for the review's first chart.

    Any application that is not approved counts as declined.
    """
    total_count = F.col("total_applications")
    outcomes = ("approved", "declined")
    pct_cols = {
        f"{outcome}_pct": F.try_divide(outcome, total_count) * 100
        for outcome in outcomes
    }
    return (
        approval_overview(applications)
        .select(total_count, "approved", F.col("not_approved").alias("declined"))
        .fillna(0)
        .withColumns(pct_cols)
        .withColumns({name: round_binary(name, 1) for name in pct_cols})
    )


def approved_profile(applications: DataFrame) -> DataFrame:
    """Return mean applicant and loan metrics for approved applications, in one row."""
    aggs = AggregateBuilder(applications)
    return applications.filter(is_approved()).agg(
        round_half_away(aggs.mean("credit_score"), 0).alias("avg_credit_score"),
        round_half_away(aggs.mean("annual_income"), 0).alias("avg_annual_income"),
        round_half_away(aggs.mean("loan_amount"), 2).alias("avg_loan_amount"),
        round_half_away(aggs.mean("ltv_ratio"), 3).alias("avg_ltv"),
        round_half_away(aggs.mean("dti_ratio"), 3).alias("avg_dti"),
        round_half_away(aggs.mean("interest_rate"), 2).alias("avg_interest_rate"),
    )


def approval_by_tier(applications: DataFrame) -> DataFrame:
    """Return approvals, declines, mean score and mean rate per stored tier, highest score first."""
    aggs = AggregateBuilder(applications)
    return (
        applications.groupBy("credit_tier")
        .agg(
            aggs.count().alias("total_apps"),
            aggs.count(is_approved()).alias("approved"),
            aggs.count(is_declined()).alias("declined"),
            round_half_away(approval_percent(aggs), 1).alias("approval_rate_pct"),
            round_half_away(aggs.mean("credit_score"), 0).alias("avg_score"),
            round_half_away(aggs.mean("interest_rate"), 2).alias("avg_rate_pct"),
        )
        .orderBy(F.desc("avg_score"), "credit_tier")
    )


def tier_approval_report(
    applications: DataFrame, tiers: Sequence[str] = STANDARD_POLICY.tier_names
) -> DataFrame:
    """Return approval metrics with exactly one row per tier in ``tiers``, in that order."""
    aggs = AggregateBuilder(applications)
    tier_metrics = applications.groupBy("credit_tier").agg(
        aggs.count().alias("total"),
        aggs.count(is_approved()).alias("approved"),
        round_half_even(approval_percent(aggs), 2).alias("approval_pct"),
        round_half_even(aggs.mean("credit_score"), 2).alias("avg_score"),
        round_half_even(aggs.mean("interest_rate"), 2).alias("avg_rate"),
    )
    return reindex_by_tier(tier_metrics, "credit_tier", tiers)


def approval_by_score_band(applications: DataFrame) -> DataFrame:
    """Return the approval rate and mean interest rate per score band, highest band first.

    Null scores are assigned to the lowest band.
    """
    aggs = AggregateBuilder(applications)
    score = F.col("credit_score")
    band = first_match(
        ((score >= floor, label) for floor, label in SCORE_BANDS), LOWEST_SCORE_BAND
    )
    return (
        applications.groupBy(band.alias("score_bucket"))
        .agg(
            aggs.count().alias("total"),
            aggs.count(is_approved()).alias("approved"),
            round_half_away(approval_percent(aggs), 1).alias("approval_pct"),
            round_half_away(aggs.mean("interest_rate"), 2).alias("avg_rate"),
        )
        .orderBy(aggs.min("credit_score").desc())
    )


def risk_exposure_by_tier(applications: DataFrame) -> DataFrame:
    """Return mean and max LTV and DTI of approved applications per tier, highest score first."""
    aggs = AggregateBuilder(applications)
    return (
        applications.filter(is_approved())
        .groupBy("credit_tier")
        .agg(
            round_half_away(aggs.mean("ltv_ratio"), 3).alias("avg_ltv"),
            F.round(aggs.max("ltv_ratio"), 3).alias("max_ltv"),
            round_half_away(aggs.mean("dti_ratio"), 3).alias("avg_dti"),
            F.round(aggs.max("dti_ratio"), 3).alias("max_dti"),
            aggs.count().alias("approved_loans"),
        )
        .orderBy(aggs.mean("credit_score").desc(), "credit_tier")
    )


def high_risk_applications(
    applications: DataFrame,
    max_ltv: float = HIGH_RISK_LTV,
    max_dti: float = HIGH_RISK_DTI,
) -> DataFrame:
    """Return applications that exceed both limits, regardless of decision, highest LTV first."""
    return (
        applications.filter(
            (F.col("ltv_ratio") > max_ltv) & (F.col("dti_ratio") > max_dti)
        )
        .transform(sort_spreading_ties, F.desc("ltv_ratio"), "application_id")
        .select(
            "application_id",
            "credit_tier",
            "credit_score",
            F.round("ltv_ratio", 3).alias("ltv"),
            F.round("dti_ratio", 3).alias("dti"),
            "loan_amount",
            "decision",
        )
    )


def applications_by_state(applications: DataFrame) -> DataFrame:
    """Return counts, mean score and approved principal per state, largest principal first."""
    aggs = AggregateBuilder(applications)
    approved_amount = F.when(is_approved(), aggs.amount("loan_amount")).otherwise(0.0)
    return (
        applications.groupBy("state")
        .agg(
            aggs.count().alias("total_apps"),
            aggs.count(is_approved()).alias("approved"),
            round_half_away(aggs.mean("credit_score"), 0).alias("avg_score"),
            round_half_away(total(approved_amount), 2).alias("total_funded"),
        )
        .orderBy(F.desc("total_funded"), "state")
    )


def funded_by_state(applications: DataFrame) -> DataFrame:
    """Return the approved loan count and principal per state, smallest principal first.

    Null states and states without approvals are excluded.
    """
    aggs = AggregateBuilder(applications)
    return (
        applications.filter(is_approved() & F.isnotnull("state"))
        .groupBy("state")
        .agg(
            aggs.count().alias("funded_loans"),
            sum_or_zero(aggs.amount("loan_amount")).alias("total_funded"),
        )
        .orderBy("total_funded", "state")
    )


def loan_rank_in_tier(applications: DataFrame) -> DataFrame:
    """Rank approved loans by amount within each tier and add the tier's mean amount."""
    approved = applications.filter(is_approved()).select(
        "application_id", "credit_tier", "loan_amount", "credit_score"
    )
    tier_means = approved.groupBy("credit_tier").agg(
        round_half_away(F.avg("loan_amount"), 2).alias("tier_avg_loan")
    )
    return add_running_totals(
        join_lookup(approved, tier_means, "credit_tier"),
        descending("loan_amount"),
        within="credit_tier",
        rank="rank_in_tier",
    ).select(*approved.columns, "rank_in_tier", "tier_avg_loan")


def monthly_decisions(applications: DataFrame) -> DataFrame:
    """Count applications by month and decision type, excluding null decisions and invalid dates."""
    aggs = AggregateBuilder(applications)
    return (
        applications.filter(
            F.isnotnull("decision") & parse_strict_date("application_date").isNotNull()
        )
        .groupBy(month_prefix("application_date").alias("month"))
        .agg(
            aggs.count(is_approved()).alias("approved"),
            aggs.count(is_declined()).alias("declined"),
            aggs.count(~is_approved() & ~is_declined()).alias("other_decisions"),
        )
        .orderBy("month")
    )


def approval_percent(aggs: AggregateBuilder, condition: Column | None = None) -> Column:
    """Return a group's unrounded approval percentage, optionally filtered by ``condition``."""
    condition = F.lit(True) if condition is None else condition
    return percent(aggs.count(condition & is_approved()), aggs.count(condition))
