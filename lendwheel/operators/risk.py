"""Portfolio risk analysis by policy exception, credit tier, vintage and individual risk factor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import percent, sum_or_zero
from lendwheel.functions.columns import first_match
from lendwheel.functions.dates import parse_strict_date
from lendwheel.operators.loan_book import (
    APPLICATION_JOIN_KEY,
    funded_applications,
    is_approved,
    is_default,
    is_delinquent,
    outcome_targets,
    with_outcomes,
)
from lendwheel.operators.pricing import assign_tiers
from lendwheel.policy import STANDARD_POLICY, Policy
from lendwheel.relational.groups import grand_totals
from lendwheel.relational.joins import skew_join
from lendwheel.relational.ordered import add_running_totals
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import TEXT, build_schema
from lendwheel.storage.scratch import materialize

RISK_FACTORS = (
    "credit_score",
    "annual_income",
    "loan_amount",
    "ltv_ratio",
    "dti_ratio",
)
EXPOSURE_DIMENSIONS = ("credit_tier", "state", "term_months")


def policy_backtest(
    applications: DataFrame, loans: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate historical application outcomes by the ``policy`` limit they violate.

    Limits are derived from the credit score rather than the stored tier.
    """
    score = F.col("credit_score")
    ltv = F.col("ltv_ratio")
    dti = F.col("dti_ratio")
    exceeds_ltv = ltv > F.col("max_ltv")
    exceeds_dti = dti > F.col("max_dti")
    policy_result = first_match(
        [
            (score.isNull() | ltv.isNull() | dti.isNull(), "UNKNOWN"),
            ((score < policy.min_score) | F.isnull("credit_tier"), "SCORE"),
            (exceeds_ltv & exceeds_dti, "LTV_AND_DTI"),
            (exceeds_ltv, "LTV"),
            (exceeds_dti, "DTI"),
        ],
        "WITHIN",
    )
    return (
        assign_tiers(with_outcomes(applications, loans), policy)
        .groupBy(policy_result.alias("policy_result"))
        .agg(
            *_funnel_counts(),
            percent(F.count_if("defaulted"), F.count_if("funded")).alias(
                "default_rate_pct"
            ),
            sum_or_zero(F.when(is_approved(), F.col("loan_amount"))).alias(
                "approved_principal"
            ),
        )
    )


def tier_funnel(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Return application-to-default funnel counts and portfolio shares per stored credit tier."""
    tier_counts = (
        with_outcomes(applications, loans).groupBy("credit_tier").agg(*_funnel_counts())
    )
    return (
        tier_counts.withColumn("book", grand_totals(tier_counts))
        .withColumns(
            {
                "application_share_pct": percent("applications", "book.applications"),
                "funded_share_pct": percent("funded", "book.funded"),
                "default_share_pct": percent("defaulted", "book.defaulted"),
            }
        )
        .drop("book")
    )


def exposure_cube(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate loans, defaults and exposure by tier, state and term, including all subtotals.

    ``level`` is the grouping ID: a bitmask of the rolled-up dimensions (4 for tier, 2 for state,
    1 for term) that distinguishes a subtotal from a null dimension value. The cube runs on rows
    pre-aggregated to the finest grain rather than on individual loans.
    """
    balance = F.col("remaining_balance")
    funded = funded_applications(
        applications,
        loans,
        sum_or_zero(balance).alias("exposure"),
        sum_or_zero(F.when(is_delinquent(), balance)).alias("delinquent_exposure"),
    )
    metrics = {
        "loans": F.sum("loans"),
        "defaults": F.sum("defaults"),
        "exposure": sum_or_zero("exposure"),
        "delinquent_exposure": sum_or_zero("delinquent_exposure"),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        funded.groupBy(*EXPOSURE_DIMENSIONS)
        .agg(*agg_exprs)
        .cube(*EXPOSURE_DIMENSIONS)
        .agg(F.grouping_id().cast("int").alias("level"), *agg_exprs)
        .select("level", *EXPOSURE_DIMENSIONS, *metrics)
    )


def vintage_default_rates(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Return defaults and delinquencies per funding quarter and tier, with the tier's default rate.

    Loans without a valid funding date have a null ``vintage``.
    """
    quarter = F.trunc(parse_strict_date("funded_date"), "quarter").alias("quarter")
    cohorts = loans.groupBy(*APPLICATION_JOIN_KEY, quarter).agg(
        F.count("*").alias("loans"),
        F.count_if(is_default()).alias("defaults"),
        F.count_if(is_delinquent()).alias("delinquent"),
    )
    count_cols = ("loans", "defaults", "delinquent")
    tier_window = Window.partitionBy("credit_tier")
    tier_rate = percent(
        F.sum("defaults").over(tier_window), F.sum("loans").over(tier_window)
    )
    vintage_label = F.format_string("%04d-Q%d", F.year("quarter"), F.quarter("quarter"))
    return (
        skew_join(applications, cohorts, APPLICATION_JOIN_KEY)
        .groupBy("quarter", "credit_tier")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            sum_or_zero(F.col("loan_amount") * F.col("loans")).alias("principal"),
        )
        .select(
            F.when(F.isnotnull("quarter"), vintage_label).alias("vintage"),
            "credit_tier",
            *count_cols,
            "principal",
            percent("defaults", "loans").alias("default_rate_pct"),
            tier_rate.alias("tier_default_rate_pct"),
        )
    )


def risk_factor_ranking(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Rank risk factors by their univariate predictive power for approval and default.

    ``strength_rank`` orders each target's factors by the distance of their ``auc`` from 0.5.
    """
    rank_window = Window.partitionBy("target").orderBy(F.abs("gini").desc())
    return (
        compute_auc_and_gini(
            with_outcomes(applications, loans), outcome_targets(), RISK_FACTORS
        )
        .withColumn(
            "strength_rank", F.when(F.isnotnull("auc"), F.rank().over(rank_window))
        )
        .drop("gini")
    )


def compute_auc_and_gini(
    df: DataFrame, targets: dict[str, Column], factors: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC and Gini coefficient of each factor for each target.

    A target is true for positives, false for negatives and null for excluded rows. ``auc`` is the
    fraction of positive-negative pairs in which the positive has the greater value, with ties
    counting as half. A cumulative count over the distinct values avoids generating the pairs.
    """
    factor_values = df.select(
        *(outcome.alias(target) for target, outcome in targets.items()),
        F.posexplode(F.array(*factors).cast("array<double>")).alias(
            "position", "value"
        ),
    )
    frequencies = materialize(
        factor_values.filter(F.isnotnull("value") & F.coalesce(*targets).isNotNull())
        .groupBy("position", "value")
        .agg(
            *(F.count_if(target).alias(f"{target}_positives") for target in targets),
            *(
                F.count_if(~F.col(target)).alias(f"{target}_negatives")
                for target in targets
            ),
        )
    )
    cumulative_counts = add_running_totals(
        frequencies,
        ["value"],
        within="position",
        sums={
            f"{target}_negatives_so_far": f"{target}_negatives" for target in targets
        },
    )
    # Small enough to broadcast: at most one row per target and factor, like the grid it joins to.
    auc_stats = (
        cumulative_counts.groupBy(
            F.get(F.lit(list(factors)), "position").alias("factor")
        )
        .agg(F.array(*map(_auc_aggregates, targets)).alias("tallies"))
        .select("factor", F.inline("tallies"))
    )
    target_factor_grid = create_literal_df(
        df.sparkSession,
        [(target, factor) for target in targets for factor in factors],
        build_schema(target=TEXT, factor=TEXT),
    )
    wins = F.col("wins")
    pair_count = F.col("positives").cast("double") * F.col("negatives")
    return (
        target_factor_grid.join(F.broadcast(auc_stats), ["target", "factor"], "left")
        .fillna(0, ["positives", "negatives"])
        .withColumns(
            {
                "auc": F.try_divide(wins, pair_count),
                "gini": F.try_divide(2 * wins - pair_count, pair_count),
            }
        )
        .drop("wins")
    )


def _auc_aggregates(target: str) -> Column:
    positives = F.col(f"{target}_positives")
    negatives = F.col(f"{target}_negatives")
    return F.struct(
        F.lit(target).alias("target"),
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.sum(positives * (F.col(f"{target}_negatives_so_far") - negatives / 2)).alias(
            "wins"
        ),
    )


def _funnel_counts() -> list[Column]:
    return [
        F.count("*").alias("applications"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if("funded").alias("funded"),
        F.count_if("defaulted").alias("defaulted"),
    ]
