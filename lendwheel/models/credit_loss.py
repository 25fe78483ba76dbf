"""Expected credit loss and tail risk for the open loan book."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import total
from lendwheel.operators.loan_book import add_credit_tiers
from lendwheel.relational.joins import join_lookup
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, INT, build_schema
from lendwheel.storage.scratch import materialize

CORRELATION = 0.1
RETURN_PERIODS = (20, 100, 1000)
TAIL_LOSS_SCHEMA = build_schema(
    one_in=INT, mean_loss=DOUBLE, value_at_risk=DOUBLE, expected_shortfall=DOUBLE
)

_NUM_LARGEST_LOANS = 64
_SYSTEMATIC_FACTOR_GRID = np.linspace(-5.5, 5.5, 1001)
_DRAWS_PER_SCENARIO = 256
_STANDARD_NORMAL = NormalDist()


def loan_losses(
    positions: DataFrame, scored_applications: DataFrame, recovery_rate: float
) -> DataFrame:
    """Compute the expected loss of each open loan with a positive balance.

    Loans with no matching application use the overall default rate as their default probability.
    """
    loans = add_credit_tiers(
        _filter_open_loans(positions),
        scored_applications,
        F.avg("default_probability").alias("modelled"),
    )
    probability = F.coalesce("modelled", positions.agg(_default_rate()).scalar())
    return loans.select(
        "loan_id", "credit_tier", "balance", probability.alias("default_probability")
    ).withColumn(
        "expected_loss", F.expr("balance * default_probability") * (1 - recovery_rate)
    )


def loss_by_tier(losses: DataFrame, recovery_rate: float) -> DataFrame:
    """Aggregate ``loan_losses`` by credit tier, weighting the default probability by balance."""
    balance_at_risk = F.sum(F.col("balance") * F.col("default_probability"))
    return losses.groupBy("credit_tier").agg(
        F.count("*").alias("open_loans"),
        total("balance").alias("exposure"),
        (balance_at_risk / total("balance")).alias("default_probability"),
        F.lit(float(recovery_rate)).alias("recovery_rate"),
        F.sum("expected_loss").alias("expected_loss"),
    )


def tail_loss(
    loans: DataFrame,
    recovery_rate: float,
    correlation: float = CORRELATION,
    return_periods: Sequence[int] = RETURN_PERIODS,
) -> DataFrame:
    """Estimate the value at risk and expected shortfall of open loans for each return period.

    ``loans`` is the output of ``add_credit_tiers``. Uses a one-factor Gaussian model in which each
    loan has its tier's historical default rate. Defaults are independent conditional on the
    systematic factor, so Spark aggregates the book to three moments per default rate. Only the
    largest loans, which could dominate the tail, are simulated individually.
    """
    if not 0 <= correlation < 1:
        raise ValueError("the correlation must be at least 0 and below 1")
    loans = materialize(
        loans.select("loan_id", "credit_tier", "balance", "defaulted", "open")
    )
    tier_rates = loans.groupBy("credit_tier").agg(_default_rate().alias("rate"))
    at_risk_loans = join_lookup(
        _filter_open_loans(loans), tier_rates, "credit_tier"
    ).filter(F.col("rate") > 0)
    largest_loans = at_risk_loans.orderBy(F.desc("balance"), "loan_id").take(
        _NUM_LARGEST_LOANS
    )
    max_balance = largest_loans[0].balance if largest_loans else 1.0

    # Pool rates within about 1% of each other to bound the pool count regardless of the tier count.
    exposure = F.col("balance") / max_balance
    pools = (
        at_risk_loans.filter(
            ~F.col("loan_id").isin([loan.loan_id for loan in largest_loans])
            & (exposure > 0)
        )
        .groupBy(F.round(F.log("rate"), 2))
        .agg(
            (F.sum(exposure * F.col("rate")) / F.sum(exposure)).alias("rate"),
            F.array(*(F.sum(exposure**power) for power in (1, 2, 3))).alias("moments"),
        )
        .collect()
    )
    unpooled_loans = [(loan.rate, loan.balance / max_balance) for loan in largest_loans]
    mean_loss = math.fsum(
        [
            *(pool.rate * pool.moments[0] for pool in pools),
            *map(math.prod, unpooled_loans),
        ]
    )
    distribution = _compute_loss_distribution(
        sorted(pools), unpooled_loans, correlation
    )
    rows = (
        (
            period,
            *(
                loss * max_balance * (1 - recovery_rate)
                for loss in (mean_loss, *_compute_tail_risk(*distribution, period))
            ),
        )
        for period in return_periods
    )
    return create_literal_df(loans.sparkSession, rows, TAIL_LOSS_SCHEMA)


def _filter_open_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("open") & (F.col("balance") > 0))


def _default_rate() -> Column:
    return F.avg(F.col("defaulted").cast("double"))


def _compute_loss_distribution(
    pools: list[Row], unpooled_loans: list[tuple[float, float]], correlation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the portfolio losses in descending order and their probabilities."""
    mean, variance, third_moment = np.zeros((3, len(_SYSTEMATIC_FACTOR_GRID), 1))
    for pool in pools:
        rate = _conditional_default_rates(pool.rate, correlation)
        mean += rate * pool.moments[0]
        variance += rate * (1 - rate) * pool.moments[1]
        third_moment += rate * (1 - rate) * (1 - 2 * rate) * pool.moments[2]

    # Approximate the pooled loss quantiles in each scenario with the Cornish-Fisher expansion.
    quantile_levels = (np.arange(_DRAWS_PER_SCENARIO) + 0.5) / _DRAWS_PER_SCENARIO
    z_scores = np.array([_STANDARD_NORMAL.inv_cdf(level) for level in quantile_levels])
    skew = np.divide(
        third_moment, variance, out=np.zeros_like(third_moment), where=variance > 0
    )
    losses = mean + np.sqrt(variance) * z_scores + skew * (z_scores**2 - 1) / 6
    losses = losses.clip(0, sum(pool.moments[0] for pool in pools))
    rng = np.random.default_rng(0)
    for rate, exposure in unpooled_loans:
        losses += exposure * (
            rng.random(losses.shape) < _conditional_default_rates(rate, correlation)
        )

    descending_order = np.argsort(-losses, axis=None)
    weights = np.exp(-(_SYSTEMATIC_FACTOR_GRID**2) / 2)[
        descending_order // _DRAWS_PER_SCENARIO
    ]
    return losses.ravel()[descending_order], weights / weights.sum()


def _conditional_default_rates(rate: float, correlation: float) -> np.ndarray:
    threshold = (
        _STANDARD_NORMAL.inv_cdf(rate)
        if 0 < rate < 1
        else math.copysign(math.inf, rate - 0.5)
    )
    idiosyncratic_thresholds = (
        threshold - math.sqrt(correlation) * _SYSTEMATIC_FACTOR_GRID
    ) / math.sqrt(1 - correlation)
    return np.array([[_STANDARD_NORMAL.cdf(z)] for z in idiosyncratic_thresholds])


def _compute_tail_risk(
    losses: np.ndarray, weights: np.ndarray, period: int
) -> tuple[float, float]:
    """Return the value at risk and expected shortfall for a return period."""
    value_at_risk = losses[np.searchsorted(np.cumsum(weights), 1 / period, "right")]
    return float(value_at_risk), float(
        value_at_risk + period * weights @ np.maximum(losses - value_at_risk, 0)
    )
