"""What-if analysis: re-evaluate requests under a different policy or loan amount."""

import math
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.functions.annuity import discount_fraction, present_value
from lendwheel.functions.columns import literal_array
from lendwheel.operators.underwriting import (
    assess_requests,
    decide_requests,
    has_breach,
    screen_requests,
)
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.relational.rows import filter_without_pushdown

# Policy fields that a scenario overrides.
SCENARIO_PARAMETERS = (
    "base_rate",
    "min_score",
    "payment_cap",
    "dti_shift",
    "ltv_shift",
)
SCENARIOS_PER_SCAN = 1_000
MAX_SCENARIOS = 100_000


def policy_what_if(
    requests: DataFrame,
    scenarios: DataFrame,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Aggregate request counts and approved volume by scenario and decision transition.

    Scenarios are inlined in the query plan as literals, in batches of ``SCENARIOS_PER_SCAN`` with
    one scan of the requests per batch. Decisions are aggregated map-side, so only partial totals
    are shuffled. Raises ``ValueError`` if there are more than ``MAX_SCENARIOS`` scenarios.
    """
    scenario_params_df = scenarios.select("scenario_id", *SCENARIO_PARAMETERS)
    baseline_df = decide_requests(requests, policy, as_of).select(
        *requests.columns,
        F.col("decision").alias("standard_decision"),
        F.col("approved_amount").alias("standard_amount"),
    )
    scenario_policy = replace(
        policy, **{param: F.col(param) for param in SCENARIO_PARAMETERS}
    )

    def aggregate_transitions(batch: tuple[Row, ...]) -> DataFrame:
        literals = literal_array(
            [scenario.asDict() for scenario in batch], scenario_params_df.schema
        )
        return (
            decide_requests(
                baseline_df.select("*", F.inline(literals)), scenario_policy, as_of
            )
            .withColumnRenamed("decision", "scenario_decision")
            .groupBy("scenario_id", "standard_decision", "scenario_decision")
            .agg(
                F.count("*").alias("requests"),
                sum_or_zero("standard_amount").alias("standard_amount"),
                sum_or_zero("approved_amount").alias("scenario_amount"),
            )
        )

    if len(scenario_rows := scenario_params_df.take(MAX_SCENARIOS + 1)) > MAX_SCENARIOS:
        raise ValueError(f"one run compares at most {MAX_SCENARIOS:,} scenarios")
    batches = list(batched(scenario_rows, SCENARIOS_PER_SCAN)) or [()]
    return reduce(DataFrame.union, map(aggregate_transitions, batches))


def largest_approvable_amount(
    requests: DataFrame, policy: Policy = STANDARD_POLICY, as_of: date = STANDARD_AS_OF
) -> DataFrame:
    """Return the largest approvable whole-dollar amount for each priced request with a breach.

    The request is repriced at that amount. All metrics are null if even $1 would not be approved.
    The amount is solved in closed form rather than by search, rounded to the nearest dollar, and
    rechecked against the underwriting rules to handle cases that fall exactly on a limit.
    """
    amount = F.col("loan_amount_requested")
    original_amount = F.col("asked")
    breaching_df = filter_without_pushdown(
        assess_requests(requests, policy, as_of), has_breach()
    )
    candidate_df = breaching_df.withColumn("asked", amount).withColumn(
        "loan_amount_requested",
        F.least(
            F.rint(_max_amount_within_limits(policy)),
            original_amount - original_amount % 1,
        ),
    )
    adjusted_amount = amount - has_breach().cast("double")
    adjusted_df = assess_requests(candidate_df, policy, as_of).withColumn(
        "loan_amount_requested", F.when(adjusted_amount >= 1, adjusted_amount)
    )
    return screen_requests(adjusted_df, policy, as_of).select(
        "request_id",
        amount.alias("max_amount"),
        "rate",
        F.col("proposed_payment").alias("monthly_payment"),
        (original_amount - amount).alias("extra_down_payment"),
    )


def _max_amount_within_limits(policy: Policy) -> Column:
    """Return the unrounded amount at which an assessed request reaches its tightest limit.

    Each LTV band has its own rate and therefore its own maximum amount. An amount that falls into
    a lower band is priced no higher and stays affordable, so the result is the maximum across bands.
    """
    income = F.col("monthly_income")
    term = F.col("term")
    max_payment = F.least(
        income * policy.payment_cap,
        income * F.col("max_dti") - F.col("existing_monthly_debt"),
    )

    def max_amount_for_band(ceiling: Column, premium: Column) -> Column:
        rate = (F.col("exact_rate") - F.col("ltv_premium") + premium) / 12
        affordable_amount = present_value(
            max_payment, rate, term, discount_fraction(rate, term)
        )
        return F.least(
            affordable_amount, F.col("vehicle_value") * F.least("max_ltv", ceiling)
        )

    ceilings, premiums = zip(
        *policy.ltv_premiums.steps, (math.inf, policy.ltv_premiums.beyond)
    )
    return F.array_max(
        F.zip_with(F.lit(list(ceilings)), F.lit(list(premiums)), max_amount_for_band)
    )
