"""Risk-based pricing: credit tiers, rate premiums and the rate sheet.

Policy values are inlined as literals in the query plan, so pricing needs no join or shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.columns import first_match
from lendwheel.functions.rounding import round_binary
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, PremiumSchedule, Policy
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, LONG, build_schema

RATE_SHEET_TERMS = (36, 48, 60, 72)
PREMIUM_COLUMNS = ("tier_premium", "term_premium", "ltv_premium", "age_premium")


def assign_tiers(df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``credit_tier``, ``tier_premium``, ``max_dti`` and ``max_ltv`` based on credit score.

    All four are null for a score outside every tier. The policy's minimum score is not applied here.
    """
    score, tiers = F.col("credit_score"), policy.tiers
    tier_index = first_match(
        (score.between(tier.min_score, tier.max_score), index)
        for index, tier in enumerate(tiers)
    )

    def lookup_by_tier(values: list) -> Column:
        return F.get(F.lit(values), "_tier")

    tier_columns = {
        "credit_tier": lookup_by_tier([tier.name for tier in tiers]),
        "tier_premium": lookup_by_tier([float(tier.premium) for tier in tiers]),
        "max_dti": lookup_by_tier([float(tier.max_dti) for tier in tiers])
        + policy.dti_shift,
        "max_ltv": lookup_by_tier([float(tier.max_ltv) for tier in tiers])
        + policy.ltv_shift,
    }
    return df.withColumn("_tier", tier_index).withColumns(tier_columns).drop("_tier")


def price_requests(
    requests: DataFrame, policy: Policy = STANDARD_POLICY, as_of: date = STANDARD_AS_OF
) -> DataFrame:
    """Add the credit tier, plus the four premiums and the annual ``rate`` as fractions.

    The rate is null if any premium is null. Also adds ``term``, which falls back to the policy
    default when null, and the unrounded ``exact_ltv`` and ``exact_rate`` used by downstream steps.
    """
    vehicle_value = F.col("vehicle_value")
    term = F.col("term")
    vehicle_age = as_of.year - F.col("vehicle_year").cast("long")
    term_premium = first_match(
        ((term == months, premium) for months, premium in policy.term_premiums),
        float(policy.other_term_premium),
    )
    return (
        assign_tiers(requests, policy)
        .withColumns(
            {
                "term": F.coalesce("term_months", F.lit(policy.default_term)),
                "exact_ltv": F.when(
                    vehicle_value > 0, F.col("loan_amount_requested") / vehicle_value
                ),
            }
        )
        .withColumns(
            {
                "term_premium": term_premium,
                "ltv_premium": _lookup_premium(policy.ltv_premiums, F.col("exact_ltv")),
                "age_premium": _lookup_premium(policy.age_premiums, vehicle_age),
            }
        )
        .withColumn(
            "exact_rate", sum(map(F.col, PREMIUM_COLUMNS), start=policy.base_rate)
        )
        .withColumn("rate", round_binary("exact_rate", 4))
    )


def rate_sheet(
    scenarios: DataFrame,
    policy: Policy = STANDARD_POLICY,
    terms: Sequence[int] = RATE_SHEET_TERMS,
) -> DataFrame:
    """Build the advertised percentage rates by tier and term, before LTV and vehicle-age premiums.

    The result contains a baseline sheet for the policy, with a null ``scenario_id``, and one sheet
    for each scenario's base rate.
    """
    baseline = create_literal_df(
        scenarios.sparkSession,
        [(None, policy.base_rate)],
        build_schema(scenario_id=LONG, base_rate=DOUBLE),
    )
    tier_structs = [
        F.struct(
            F.lit(tier.name).alias("tier"),
            F.lit(order).alias("tier_order"),
            (F.col("base_rate") + tier.premium).alias("tier_rate"),
        )
        for order, tier in enumerate(policy.tiers, start=1)
    ]
    premium_by_term = dict(policy.term_premiums)
    rates = {
        f"rate_{term}": (
            F.col("tier_rate") + premium_by_term.get(term, policy.other_term_premium)
        )
        * 100
        for term in terms
    }
    return (
        baseline.union(scenarios.select("scenario_id", "base_rate"))
        .select("scenario_id", F.inline(F.array(*tier_structs)))
        .withColumns(rates)
        .withColumns({name: round_binary(name, 2) for name in rates})
        .drop("tier_rate")
        .orderBy("scenario_id", "tier_order")
    )


def _lookup_premium(schedule: PremiumSchedule, value: Column) -> Column:
    cases = [(value <= upper_bound, premium) for upper_bound, premium in schedule.steps]
    return first_match([*cases, (value.isNotNull(), float(schedule.beyond))])
