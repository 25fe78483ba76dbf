"""Default, exposure and income reports on funded loans.

Aggregate reports take the output of ``loan_book.funded_applications`` as ``funded``, so they can
share one join. Row-level reports filter each table before joining. In both cases, a loan counts
once per matching application row. A loan with a null status is not a default, but is included in
the denominator of every default rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import mean_threshold, percent, total, sum_or_zero
from lendwheel.functions.columns import ColumnOrName, first_match
from lendwheel.functions.rounding import round_half_away, round_half_even
from lendwheel.operators.approvals import approval_percent
from lendwheel.operators.loan_book import (
    CURRENT,
    DELINQUENT_DAYS,
    APPLICATION_JOIN_KEY,
    funded_loans,
    is_approved,
    is_default,
    is_delinquent,
    mean_per_loan,
)
from lendwheel.policy import STANDARD_POLICY
from lendwheel.relational.groups import grand_totals, reindex_by_tier
from lendwheel.relational.ordered import add_running_totals
from lendwheel.relational.rows import sort_spreading_ties
from lendwheel.relational.tallies import AggregateBuilder
from lendwheel.storage.scratch import materialize

# LTV band edges, and the band labels used in the loan book report and in the review.
LTV_EDGES = (0.80, 0.90, 1.00, 1.10)
LTV_LABELS = ("Under 80%", "80-89%", "90-99%", "100-109%", "110%+")
REVIEW_LTV_LABELS = ("<80%", "80-89%", "90-99%", "100-109%", "110%+")
REVIEW_MAX_LTV = 99


def ltv_band() -> Column:
    """Bucket ``ltv_ratio`` into bands with inclusive lower bounds. Nulls go in the highest band."""
    conditions = (F.col("ltv_ratio") < edge for edge in LTV_EDGES)
    return first_match(zip(conditions, LTV_LABELS), LTV_LABELS[-1])


def count_defaults(funded: DataFrame, *group_columns: ColumnOrName) -> DataFrame:
    """Count ``loans`` and ``defaults`` per group. The counts can be rolled up to coarser groups."""
    return funded.groupBy(*group_columns).agg(*_default_count_aggregates())


def default_by_tier(funded: DataFrame) -> DataFrame:
    """Report loans, defaults, default rate, mean score and mean rate per stored tier, best score first."""
    return _aggregate_by_tier(funded).select(
        "credit_tier",
        F.col("loans").alias("funded_loans"),
        "defaults",
        round_half_away(_default_percent(), 1).alias("default_rate_pct"),
        round_half_away("score", 0).alias("avg_score"),
        round_half_away("rate", 2).alias("avg_rate"),
    )


def tier_default_report(
    funded: DataFrame, tiers: Sequence[str] = STANDARD_POLICY.tier_names
) -> DataFrame:
    """Report default rates for exactly the given tiers, in the given order."""
    tier_metrics = count_defaults(funded, "credit_tier").select(
        "credit_tier",
        F.col("loans").alias("funded_loans"),
        "defaults",
        round_half_even(_default_percent(), 2).alias("default_rate_pct"),
    )
    return reindex_by_tier(tier_metrics, "credit_tier", tiers)


def default_by_ltv(funded: DataFrame) -> DataFrame:
    """Report the default rate per LTV band (lower bound inclusive). Nulls go in the highest band."""
    return (
        count_defaults(funded, ltv_band().alias("ltv_bucket"))
        .orderBy(F.min("ltv_ratio"))
        .withColumn("default_rate_pct", round_half_away(_default_percent(), 1))
    )


def ltv_default_report(funded: DataFrame) -> DataFrame:
    """Report the default rate per LTV band (upper bound inclusive), excluding invalid ratios."""
    ltv = F.col("ltv_ratio")
    labels = REVIEW_LTV_LABELS
    band = first_match(zip((ltv <= edge for edge in LTV_EDGES), labels), labels[-1])
    valid_applications = funded.filter((ltv > 0) & (ltv <= REVIEW_MAX_LTV))
    return (
        count_defaults(valid_applications, band.alias("ltv_bucket"))
        .orderBy(F.min(ltv))
        .withColumn("default_rate_pct", round_half_even(_default_percent(), 2))
    )


def status_breakdown(loans: DataFrame) -> DataFrame:
    """Report loan count, outstanding balance and share of loans per status, by descending count."""
    return summarize_statuses(
        loans.groupBy("status").agg(
            F.count("*").alias("loan_count"),
            total("remaining_balance").alias("exposure"),
            F.count("remaining_balance").alias("balances"),
        )
    )


def summarize_statuses(status_totals: DataFrame) -> DataFrame:
    """Build the breakdown from per-status ``loan_count``, ``exposure`` and ``balances`` (non-null count)."""
    share = percent("loan_count", grand_totals(status_totals)["loan_count"])
    return (
        status_totals.withColumn("share", share)
        .select(
            "status",
            "loan_count",
            round_half_away("exposure", 2).alias("total_exposure"),
            round_half_away(F.try_divide("exposure", "balances"), 2).alias(
                "avg_balance"
            ),
            round_half_away("share", 1).alias("pct_of_portfolio"),
        )
        .orderBy(F.desc("loan_count"), "status")
    )


def status_report(loans: DataFrame) -> DataFrame:
    """Report counts, balances and shares among loans with a non-null status, by descending count."""
    status_totals = (
        loans.filter(F.isnotnull("status"))
        .groupBy("status")
        .agg(
            F.count("*").alias("loan_count"),
            round_half_even(sum_or_zero("remaining_balance"), 2).alias("total_balance"),
        )
    )
    return (
        status_totals.withColumn(
            "pct", percent("loan_count", grand_totals(status_totals)["loan_count"])
        )
        .withColumn("pct", round_half_even("pct", 2))
        .orderBy(F.desc("loan_count"), "status")
    )


def delinquent_loans(
    applications: DataFrame, loans: DataFrame, min_days: int = DELINQUENT_DAYS
) -> DataFrame:
    """List delinquent or defaulted loans with the borrower's profile, by descending days past due."""
    loan_columns = ("loan_id", "status", "days_past_due", "remaining_balance")
    output_columns = (*loan_columns, "credit_tier", "credit_score", "loan_amount")
    delinquent = loans.filter(is_delinquent(min_days))
    return (
        funded_loans(
            applications, delinquent, *output_columns, "ltv_ratio", "dti_ratio", "state"
        )
        .select(
            *output_columns,
            F.round("ltv_ratio", 3).alias("ltv"),
            F.round("dti_ratio", 3).alias("dti"),
            "state",
        )
        .transform(sort_spreading_ties, F.desc("days_past_due"), "loan_id")
    )


def projected_interest(funded: DataFrame) -> DataFrame:
    """Project lifetime payments minus principal per tier, assuming no defaults, best score first."""
    return _aggregate_by_tier(funded).select(
        "credit_tier",
        "loans",
        round_half_away("interest", 2).alias("projected_interest_income"),
        round_half_away("rate", 2).alias("avg_rate_pct"),
    )


def running_funded_total(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """List funded loans with a running total of principal, ordered by date string and loan id."""
    sort_keys = ["funded_date", "loan_id"]
    amounts = materialize(
        funded_loans(applications, loans, *sort_keys, "loan_amount").drop(
            *APPLICATION_JOIN_KEY
        )
    )
    return add_running_totals(
        amounts, sort_keys, sums={"running": "loan_amount"}
    ).select(
        *sort_keys,
        F.round("loan_amount", 2).alias("loan_amount"),
        round_half_away("running", 2).alias("running_portfolio_total"),
    )


def above_average_ltv(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """List funded loans whose LTV exceeds the mean of all approved applications, highest first."""
    (threshold,) = (
        applications.filter(is_approved()).agg(mean_threshold("ltv_ratio")).first()
    )
    high_ltv_applications = applications.filter(F.col("ltv_ratio") > F.lit(threshold))
    output_columns = ("loan_id", "credit_tier", "credit_score")
    return (
        funded_loans(
            high_ltv_applications,
            loans,
            *output_columns,
            "ltv_ratio",
            "loan_amount",
            "status",
        )
        .transform(sort_spreading_ties, F.desc("ltv_ratio"), "loan_id")
        .select(
            *output_columns,
            F.round("ltv_ratio", 3).alias("ltv"),
            F.round("loan_amount", 2).alias("loan_amount"),
            "status",
        )
    )


def key_findings(
    applications: DataFrame, loans: DataFrame, tier_defaults: DataFrame
) -> DataFrame:
    """Return one row of unrounded portfolio KPIs, given the output of ``tier_default_report``."""
    agg_builder = AggregateBuilder(applications)
    tier = F.col("credit_tier")
    tiers = STANDARD_POLICY.tier_names
    current_balance = F.when(F.col("status") == CURRENT, F.col("remaining_balance"))
    loan_metrics = loans.agg(
        F.struct(
            F.count("*").alias("funded_loans"),
            percent(F.count_if(is_default()), F.count("*")).alias("default_rate_pct"),
            sum_or_zero(current_balance).alias("current_exposure"),
        )
    )
    worst_tier = tier_defaults.filter(F.col("funded_loans") > 0).agg(
        F.max_by(
            tier, F.struct(percent("defaults", "funded_loans"), -F.col("tier_order"))
        )
    )
    return (
        applications.agg(
            agg_builder.count().alias("total_applications"),
            approval_percent(agg_builder).alias("approval_rate_pct"),
            approval_percent(agg_builder, tier == tiers[0]).alias(
                "super_prime_approval_pct"
            ),
            approval_percent(agg_builder, tier == tiers[-1]).alias(
                "deep_subprime_approval_pct"
            ),
        )
        .withColumn("book", loan_metrics.scalar())
        .select(
            "total_applications",
            "approval_rate_pct",
            "book.funded_loans",
            "book.default_rate_pct",
            "super_prime_approval_pct",
            "deep_subprime_approval_pct",
            worst_tier.scalar().alias("highest_default_tier"),
            "book.current_exposure",
        )
    )


def _aggregate_by_tier(funded: DataFrame) -> DataFrame:
    interest = F.col("payments") * F.col("term_months") - F.col("paying") * F.col(
        "loan_amount"
    )
    return (
        funded.groupBy("credit_tier")
        .agg(
            *_default_count_aggregates(),
            mean_per_loan("credit_score").alias("score"),
            mean_per_loan("interest_rate").alias("rate"),
            total(interest).alias("interest"),
        )
        .orderBy(F.desc("score"), "credit_tier")
    )


def _default_count_aggregates() -> list[Column]:
    return [F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults")]


def _default_percent() -> Column:
    return percent("defaults", "loans")
