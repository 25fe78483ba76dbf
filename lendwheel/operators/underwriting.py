"""Batch underwriting of loan requests.

Each request is priced, screened by the credit score gates, and checked against three limits: loan
to value (LTV), debt to income (DTI) and payment to income. A request with no breach is approved.
One that breaches only the LTV limit gets a counter-offer for a smaller loan. The rest are declined.

Every step only adds columns using built-in expressions, so underwriting runs in a single scan.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.annuity import discount_fraction, level_payment, present_value
from lendwheel.functions.columns import first_match, is_true
from lendwheel.functions.rounding import round_binary
from lendwheel.functions.text import format_dollars, format_template, format_percentage
from lendwheel.operators.pricing import price_requests
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.relational.rows import filter_without_pushdown

# Decision values. Requests with unusable inputs are marked INVALID instead of failing the job.
APPROVE = "APPROVE"
CONDITIONAL_APPROVE = "CONDITIONAL APPROVE"
DECLINE = "DECLINE"
INVALID = "INVALID"
# Gate results (in addition to INVALID), then decline codes for requests that pass the gates.
PASSED = "PASSED"
LOW_SCORE = "LOW_SCORE"
NO_TIER = "NO_TIER"
COUNTER_TOO_LOW = "COUNTER_TOO_LOW"
POLICY_BREACH = "POLICY_BREACH"

# Columns reported to the dealer.
OUTCOME_COLUMNS = (
    "decision",
    "decline_code",
    "credit_tier",
    "rate",
    "ltv",
    "back_end_dti",
    "approved_amount",
    "monthly_payment",
)
# Additional columns stored in the decision record.
DETAIL_COLUMNS = (
    "decision_date",
    "term",
    "gross_monthly_income",
    "exact_ltv",
    "proposed_payment",
    "max_loan_by_income",
    "flags",
    "counter",
    "decline_reason",
)


def assess_requests(
    requests: DataFrame, policy: Policy = STANDARD_POLICY, as_of: date = STANDARD_AS_OF
) -> DataFrame:
    """Add pricing, the ``gate`` result, unrounded metrics and a boolean breach column per limit.

    Affordability metrics and breaches apply only to requests that pass the gates. A value equal to
    its limit is not a breach.
    """
    score = F.col("credit_score")
    amount = F.col("loan_amount_requested")
    income = F.col("monthly_income")
    payment = F.col("exact_payment")
    has_valid_inputs = (
        F.isnotnull("exact_rate")
        & F.isnotnull("existing_monthly_debt")
        & (F.col("annual_income") > 0)
        & (F.col("term") > 0)
    )
    gate = first_match(
        [
            (score.isNull(), INVALID),
            (score < policy.min_score, LOW_SCORE),
            (F.isnull("tier_premium"), NO_TIER),
            (has_valid_inputs, PASSED),
        ],
        INVALID,
    )
    return (
        price_requests(requests, policy, as_of)
        .withColumns({"gate": gate, "monthly_income": F.col("annual_income") / 12})
        .withColumn("passed", F.col("gate") == PASSED)
        .withColumn("monthly_rate", F.when(F.col("passed"), F.col("exact_rate") / 12))
        .withColumn("discount", discount_fraction(F.col("monthly_rate"), F.col("term")))
        .withColumn("exact_payment", _payment_for_principal(amount))
        .withColumn(
            "exact_dti", F.try_divide(F.col("existing_monthly_debt") + payment, income)
        )
        .withColumns(
            {
                "over_ltv": is_true(
                    F.col("passed") & (F.col("exact_ltv") > F.col("max_ltv"))
                ),
                "over_dti": is_true(F.col("exact_dti") > F.col("max_dti")),
                "over_income": is_true(payment > income * policy.payment_cap),
            }
        )
    )


def has_breach() -> Column:
    """Return a boolean column that is true when an assessed request exceeds any limit."""
    return F.col("over_ltv") | F.col("over_dti") | F.col("over_income")


def screen_requests(
    requests: DataFrame, policy: Policy = STANDARD_POLICY, as_of: date = STANDARD_AS_OF
) -> DataFrame:
    """Assess the requests, then add the rounded reporting metrics and ``flag_codes``.

    ``flag_codes`` is comma-separated: ``LOW_SCORE``, or any of ``LTV``, ``DTI`` and ``INCOME``.
    ``INCOME`` means the amount exceeds the unrounded ``max_loan_by_income``. Decisions check the
    payment instead, so the two checks can disagree at the limit due to floating-point error.
    """
    passed = F.col("passed")
    max_loan_by_income = present_value(
        F.col("monthly_income") * policy.payment_cap,
        F.col("monthly_rate"),
        F.col("term"),
        F.col("discount"),
    )
    flags = _flag_conditions() | {
        "INCOME": F.col("loan_amount_requested") > max_loan_by_income
    }
    unrounded_df = assess_requests(requests, policy, as_of).withColumns(
        {
            "credit_tier": F.when(passed, F.col("credit_tier")),
            "rate": F.when(passed, F.col("exact_rate")),
            "ltv": F.when(passed, F.col("exact_ltv")),
            "max_loan_by_income": max_loan_by_income,
            "flag_codes": _concat_flag_codes(flags),
        }
    )
    return unrounded_df.withColumns(
        {
            "rate": round_binary("rate", 4),
            "ltv": round_binary("ltv", 3),
            "proposed_payment": round_binary("exact_payment", 2),
            "back_end_dti": round_binary("exact_dti", 3),
            "max_loan_by_income": round_binary("max_loan_by_income", 2),
        }
    )


def add_counter_offers(
    screened_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add a counter-offer at the LTV limit for requests that breach only that limit.

    An offer is ``viable`` if ``counter_amount`` is at least ``min_counter_share`` of the requested
    amount. Viable offers get a ``counter_payment`` and a ``shortfall``. Offers are not repriced.
    """
    amount = F.col("loan_amount_requested")
    counter_amount = F.col("counter_amount")
    viable = F.col("viable")
    ltv_breach_only = F.col("over_ltv") & ~F.col("over_dti") & ~F.col("over_income")
    max_loan_by_ltv = F.when(ltv_breach_only, F.col("vehicle_value") * F.col("max_ltv"))
    return (
        screened_df.withColumn("counter_amount", max_loan_by_ltv)
        .withColumn("counter_amount", round_binary("counter_amount", 2))
        .withColumn("viable", counter_amount >= amount * policy.min_counter_share)
        .withColumns(
            {
                "counter_payment": F.when(
                    viable, _payment_for_principal(counter_amount)
                ),
                "shortfall": F.when(viable, amount - counter_amount),
            }
        )
        .withColumns(
            {name: round_binary(name, 2) for name in ("counter_payment", "shortfall")}
        )
    )


def counter_offers(
    screened_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the counter-offer, viable or not, for each request that breaches only the LTV limit."""
    return filter_without_pushdown(
        add_counter_offers(screened_df, policy), F.isnotnull("viable")
    ).select(
        "request_id",
        "counter_amount",
        "viable",
        F.col("counter_payment").alias("monthly_payment"),
        "shortfall",
    )


def decide_requests(
    requests: DataFrame, policy: Policy = STANDARD_POLICY, as_of: date = STANDARD_AS_OF
) -> DataFrame:
    """Add the ``OUTCOME_COLUMNS``, keeping all intermediate columns.

    The rate and ratios are based on the requested amount, even when a smaller amount is approved.
    """
    within_limits = F.col("passed") & ~has_breach()
    viable = F.col("viable")
    gate = F.col("gate")
    decision_cases = [
        (within_limits, APPROVE),
        (viable, CONDITIONAL_APPROVE),
        (gate == INVALID, INVALID),
    ]
    decline_code_cases = [
        (F.col("over_dti") | F.col("over_income"), POLICY_BREACH),
        (~viable, COUNTER_TOO_LOW),
        (gate.isin(LOW_SCORE, NO_TIER), gate),
    ]
    amount_cases = [
        (within_limits, F.col("loan_amount_requested")),
        (viable, F.col("counter_amount")),
    ]
    return (
        add_counter_offers(screen_requests(requests, policy, as_of), policy)
        .withColumns(
            {
                "decision": first_match(decision_cases, DECLINE),
                "decline_code": first_match(decline_code_cases),
                "approved_amount": first_match(amount_cases),
                "flag_codes": _concat_flag_codes(_flag_conditions()),
            }
        )
        .withColumn("monthly_payment", _payment_for_principal(F.col("approved_amount")))
        .withColumn("monthly_payment", round_binary("monthly_payment", 2))
    )


def underwrite(
    requests: DataFrame, policy: Policy = STANDARD_POLICY, as_of: date = STANDARD_AS_OF
) -> DataFrame:
    """Return one decision record per request, with its inputs, outcome and reasons.

    ``flags`` is an array of (code, message) structs. ``counter`` is the viable counter-offer, if any.
    """
    messages = _flag_messages(policy)
    flags = [
        F.when(
            condition,
            F.struct(F.lit(code).alias("code"), messages[code].alias("message")),
        )
        for code, condition in _flag_conditions().items()
    ]
    counter_offer = F.struct(
        F.col("counter_amount").alias("approved_amount"),
        F.col("counter_payment").alias("monthly_payment"),
        "shortfall",
    )
    return (
        decide_requests(requests, policy, as_of)
        .withColumns(
            {
                "decision_date": F.lit(as_of),
                "gross_monthly_income": round_binary("monthly_income", 2),
                "flags": F.array_compact(F.array(*flags)),
                "counter": F.when(F.col("viable"), counter_offer),
            }
        )
        .withColumn("decline_reason", _decline_reason(policy))
        .selectExpr(*requests.columns, *OUTCOME_COLUMNS, *DETAIL_COLUMNS)
    )


def _payment_for_principal(principal: Column) -> Column:
    return level_payment(
        principal, F.col("monthly_rate"), F.col("term"), F.col("discount")
    )


def _flag_conditions() -> dict[str, Column]:
    return {
        LOW_SCORE: F.col("gate") == LOW_SCORE,
        "LTV": F.col("over_ltv"),
        "DTI": F.col("over_dti"),
        "INCOME": F.col("over_income"),
    }


def _concat_flag_codes(flags: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, code) for code, condition in flags.items())
    )


def _flag_messages(policy: Policy) -> dict[str, Column]:
    def format_breach_message(label: str, value_col: str, limit_col: str) -> Column:
        template = label + " of {} is over the {} limit of {}"
        return format_template(
            template,
            format_percentage(value_col),
            "credit_tier",
            format_percentage(limit_col),
        )

    return {
        LOW_SCORE: format_template(
            "Credit score of {} is under the minimum of {}",
            "credit_score",
            F.lit(policy.min_score),
        ),
        "LTV": format_breach_message("LTV", "ltv", "max_ltv"),
        "DTI": format_breach_message("DTI", "back_end_dti", "max_dti"),
        "INCOME": format_template(
            "Amount of {} is over the income limit of {}",
            format_dollars("loan_amount_requested"),
            format_dollars("max_loan_by_income"),
        ),
    }


def _decline_reason(policy: Policy) -> Column:
    code = F.col("decline_code")
    counter_too_low_message = format_template(
        "A counter-offer at the LTV limit would be {}, too low at under {} of the request",
        format_dollars("counter_amount"),
        format_percentage(F.lit(policy.min_counter_share)),
    )
    return first_match(
        [
            (
                code == NO_TIER,
                format_template(
                    "Credit score of {} belongs to no tier", "credit_score"
                ),
            ),
            (code == COUNTER_TOO_LOW, counter_too_low_message),
            (code.isNotNull(), F.array_join("flags.message", "; ")),
        ]
    )
