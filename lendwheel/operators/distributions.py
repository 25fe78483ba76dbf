"""Distributions of interest rates, credit scores and other application metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.operators.loan_book import APPROVED, DECLINED, is_approved
from lendwheel.policy import STANDARD_POLICY
from lendwheel.relational.boxplot import compute_boxplot_stats
from lendwheel.relational.groups import reindex_by_tier
from lendwheel.relational.histogram import compute_histograms
from lendwheel.relational.joins import join_lookup

RISK_METRICS = (
    "annual_income",
    "loan_amount",
    "ltv_ratio",
    "dti_ratio",
    "interest_rate",
)
SCORE_BINS = 20
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def rate_box_stats(
    applications: DataFrame, tiers: Sequence[str] = STANDARD_POLICY.tier_names
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of approved rates per given tier."""
    box_stats = compute_boxplot_stats(
        applications.filter(is_approved()), "credit_tier", tiers, "interest_rate"
    )
    reindexed = reindex_by_tier(
        box_stats.withColumnRenamed("count", "rates"), "credit_tier", tiers
    )
    return reindexed.fillna(0, ["rates", "outliers"])


def rate_outliers(applications: DataFrame, box_stats: DataFrame) -> DataFrame:
    """Return approved applications whose rate is outside their tier's whiskers in ``box_stats``."""
    whiskers = box_stats.select("credit_tier", "whisker_low", "whisker_high")
    return (
        join_lookup(applications.filter(is_approved()), whiskers, "credit_tier")
        .filter(
            ~F.col("interest_rate").between(F.col("whisker_low"), F.col("whisker_high"))
        )
        .select("application_id", "credit_tier", "interest_rate")
    )


def score_histogram(applications: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Compute credit score histograms for approvals and declines, each over its own range."""
    series = {
        (decision,): F.when(F.col("decision") == decision, F.col("credit_score"))
        for decision in (APPROVED, DECLINED)
    }
    histograms = compute_histograms(applications, ["decision"], series, bins)
    return histograms.withColumnRenamed("count", "applicants")


def approx_risk_quantiles(
    applications: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of income, amount, LTV, DTI and rate per stored tier.

    Each estimate is an observed value whose relative rank error within the tier is at most
    ``rank_error``. Mergeable sketches are built in a single scan, so raw values are not shuffled.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            F.percentile_approx(metric, probabilities, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for metric in RISK_METRICS
    ]
    return (
        applications.groupBy("credit_tier")
        .agg(F.array(*summaries).alias("metrics"))
        .select("credit_tier", F.inline("metrics"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "position"))
        .select("credit_tier", "metric", "percentile", "value_count", "estimate")
    )
