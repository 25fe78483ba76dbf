"""Reports on a batch of underwriting decisions.

The per-tier reports exclude requests that were never priced, so their totals are lower than those
of ``decision_mix``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import percent, sum_or_zero
from lendwheel.functions.rounding import round_binary, round_half_even
from lendwheel.functions.text import NOT_AVAILABLE
from lendwheel.operators.underwriting import APPROVE, CONDITIONAL_APPROVE, DECLINE
from lendwheel.policy import STANDARD_POLICY
from lendwheel.relational.groups import grand_totals, reindex_by_tier
from lendwheel.relational.histogram import compute_histograms
from lendwheel.relational.rows import filter_without_pushdown
from lendwheel.storage.scratch import materialize

RATIO_BINS = 25
_SAMPLE_BUCKETS = 256


def tier_label() -> Column:
    """Return the credit tier, or ``N/A`` if the request was never priced."""
    return F.coalesce("credit_tier", F.lit(NOT_AVAILABLE))


def decision_facts(decisions: DataFrame) -> DataFrame:
    """Build the flat fact table used by the other reports, with one row per request."""
    return decisions.select(
        "request_id",
        "credit_score",
        F.col("annual_income").alias("income"),
        F.col("existing_monthly_debt").alias("existing_debt"),
        "vehicle_value",
        F.col("loan_amount_requested").alias("loan_requested"),
        "vehicle_year",
        "term",
        tier_label().alias("tier"),
        "decision",
        "rate",
        "ltv",
        F.col("back_end_dti").alias("dti"),
        "monthly_payment",
        "approved_amount",
    )


def decision_mix(facts: DataFrame) -> DataFrame:
    """Return the count and share of each decision, most frequent first."""
    counts = facts.groupBy("decision").agg(F.count("*").alias("requests"))
    return (
        counts.withColumn(
            "share_pct", F.col("requests") / grand_totals(counts)["requests"] * 100
        )
        .withColumn("share_pct", round_binary("share_pct", 1))
        .orderBy(F.desc("requests"), "decision")
    )


def decline_reasons(decisions: DataFrame) -> DataFrame:
    """Aggregate the count and requested amount of declines by tier, decline code and flags.

    ``share_pct`` is the share of the tier's declines, showing which limit causes the most.
    """
    tier_total = F.sum("requests").over(Window.partitionBy("tier"))
    return (
        filter_without_pushdown(decisions, F.col("decision") == DECLINE)
        .groupBy(
            tier_label().alias("tier"),
            "decline_code",
            F.col("flag_codes").alias("flags"),
        )
        .agg(
            F.count("*").alias("requests"),
            sum_or_zero("loan_amount_requested").alias("requested_amount"),
        )
        .withColumn("share_pct", percent("requests", tier_total))
    )


def decision_matrix(
    facts: DataFrame, tiers: Sequence[str] = STANDARD_POLICY.tier_names
) -> DataFrame:
    """Pivot decision counts into one row per given tier and one column per decision."""
    decision = F.col("decision")
    counts = facts.groupBy("tier").agg(
        F.count_if(decision == APPROVE).alias("approve"),
        F.count_if(decision == CONDITIONAL_APPROVE).alias("conditional_approve"),
        F.count_if(decision == DECLINE).alias("decline"),
    )
    return reindex_by_tier(counts, "tier", tiers)


def tier_decision_summary(
    facts: DataFrame, tiers: Sequence[str] = STANDARD_POLICY.tier_names
) -> DataFrame:
    """Return requests, approvals and the mean rate, DTI and LTV in percent for each given tier."""
    approvals = F.count_if(_is_accepted())
    tier_metrics = facts.groupBy("tier").agg(
        F.count("*").alias("applications"),
        approvals.alias("approvals"),
        round_half_even(percent(approvals, F.count("*")), 1).alias("approval_rate"),
        *(
            round_half_even(F.avg(metric) * 100, 2).alias(f"avg_{metric}")
            for metric in ("rate", "dti", "ltv")
        ),
    )
    return reindex_by_tier(tier_metrics, "tier", tiers)


def ratio_histograms(facts: DataFrame, bins: int = RATIO_BINS) -> DataFrame:
    """Compute histograms of DTI and LTV percentages for accepted and for declined requests."""
    outcomes = {"accepted": _is_accepted(), "declined": F.col("decision") == DECLINE}
    series = {
        (metric, outcome): F.when(condition, F.col(metric) * 100)
        for metric in ("dti", "ltv")
        for outcome, condition in outcomes.items()
    }
    histograms = compute_histograms(facts, ["metric", "outcome"], series, bins)
    return histograms.withColumnRenamed("count", "requests")


def rate_vs_score(facts: DataFrame) -> DataFrame:
    """Return the credit score and percentage rate of every priced request, including declines."""
    return filter_without_pushdown(facts, F.isnotnull("rate")).select(
        "request_id", "credit_score", (F.col("rate") * 100).alias("apr_pct")
    )


def decision_audit_sample(
    facts: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by tier and decision, with sampling weights.

    Requests are ranked by a hash of their id and the seed, and the lowest hashes are selected. Each
    task keeps only its local top N, and these are merged per bucket before the final ranking
    within each stratum.
    """
    stratum_cols = ["tier", "decision"]

    def take_lowest_hashes(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("lot", "request_id")
        )
        return df.withColumn("draw", row_num).filter(F.col("draw") <= per_stratum)

    sample_hash = F.xxhash64(F.lit(seed), "request_id")
    hashed_df = materialize(facts.select(*stratum_cols, "request_id")).withColumns(
        {"lot": sample_hash, "lane": F.spark_partition_id() % _SAMPLE_BUCKETS}
    )
    # Small enough to broadcast: at most one row per combination of tier and decision.
    stratum_sizes = hashed_df.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        take_lowest_hashes(
            take_lowest_hashes(hashed_df, *stratum_cols, "lane"), *stratum_cols
        )
        .join(F.broadcast(stratum_sizes), stratum_cols)
        .select(
            *stratum_cols, "draw", "request_id", "stratum_size", weight.alias("weight")
        )
    )


def _is_accepted() -> Column:
    return F.col("decision").isin(APPROVE, CONDITIONAL_APPROVE)
