"""Render human-readable memos as a text column. Each memo depends only on its own request."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.columns import first_match
from lendwheel.functions.text import format_dollars, format_template, format_percentage
from lendwheel.operators.review import income_type
from lendwheel.operators.underwriting import INVALID

_DECLINE_EXPLANATIONS = {
    "DECLINE_REPO": "an earlier repossession rules the loan out",
    "DECLINE_SCORE": "the score is under the least that an analyst may override",
    "APPROVE_WITH_CONDITIONS": "the file is strong enough to lend on, with conditions",
    "COUNTER_OFFER": "a smaller loan would ease both the payment and the LTV",
    "DECLINE_RISK": "the file carries more risk than it makes up for",
}


def credit_memos(decisions: DataFrame) -> DataFrame:
    """Render a ``memo`` for each decision record: applicant, request, analysis, flags and outcome."""
    flag_lines = F.transform(
        "flags", lambda flag: format_template("  [{}] {}", flag.code, flag.message)
    )
    memo = _lines(
        format_template(
            "CREDIT MEMO for request {}, dated {}", "request_id", "decision_date"
        ),
        format_template("\nApplicant: {}", "applicant_name"),
        format_template("  Credit score: {} (tier: {})", "credit_score", "credit_tier"),
        _format_income_line(),
        format_template(
            "  Existing monthly debt: {}", format_dollars("existing_monthly_debt")
        ),
        _format_request_line(),
        format_template(
            "  Vehicle: year {}, valued at {}",
            "vehicle_year",
            format_dollars("vehicle_value"),
        ),
        F.lit("\nAnalysis"),
        format_template("  LTV: {}", format_percentage(_null_if_zero("ltv"))),
        format_template("  DTI: {}", format_percentage(_null_if_zero("back_end_dti"))),
        format_template("  Rate: {}", format_percentage(_null_if_zero("rate"), 2)),
        F.concat(
            F.lit("  Proposed payment: "),
            format_dollars(_null_if_zero("proposed_payment"), 2),
        ),
        format_template(
            "  Largest loan by income: {}",
            format_dollars(_null_if_zero("max_loan_by_income")),
        ),
        F.when(F.size("flags") > 0, _lines(F.lit("\nFlags"), flag_lines)),
        format_template("\nDecision: {}", "decision"),
        F.concat(F.lit("  Amount granted: "), format_dollars("approved_amount")),
        F.concat(F.lit("  Monthly payment: "), format_dollars("monthly_payment", 2)),
        F.concat(
            F.lit("  Shortfall against the request: "),
            format_dollars("counter.shortfall"),
        ),
        F.concat(F.lit("  Reason ["), "decline_code", F.lit("]: "), "decline_reason"),
        F.when(
            F.col("decision") == INVALID, "  A needed input is missing or unusable."
        ),
    )
    return decisions.select("request_id", "decision", memo.alias("memo"))


def review_memos(queue: DataFrame) -> DataFrame:
    """Render an analyst ``memo`` for each decision record in the review queue.

    Requests declined on credit score were never priced, so their memos show an unknown tier, a zero
    rate and payment, and no DTI.
    """
    checklist_lines = F.transform(
        "checklist",
        lambda entry: F.concat(
            F.when(entry.done, "  [done] ").otherwise("  [open] "), entry.item
        ),
    )
    explanation = first_match(
        (F.col("recommendation") == code, text)
        for code, text in _DECLINE_EXPLANATIONS.items()
    )
    memo = _lines(
        format_template(
            "REVIEW MEMO for request {}, dated {}", "request_id", "decision_date"
        ),
        format_template("\nApplicant: {}", "applicant_name"),
        format_template(
            "  Credit score: {} (tier: {})",
            "credit_score",
            F.coalesce("credit_tier", F.lit("Unknown")),
        ),
        _format_income_line(),
        format_template("  Income type: {}", income_type()),
        _format_request_line(),
        format_template("  Vehicle value: {}", format_dollars("vehicle_value")),
        format_template("  LTV: {}", format_percentage("exact_ltv")),
        format_template("  Rate: {}", format_percentage(F.zeroifnull("rate"), 2)),
        format_template(
            "  Proposed payment: {}",
            format_dollars(F.zeroifnull("proposed_payment"), 2),
        ),
        F.concat(F.lit("  DTI: "), format_percentage("back_end_dti")),
        _format_factor_section("Strengths", "strengths", _strength_notes()),
        _format_factor_section("Concerns", "concerns", _concern_notes()),
        F.lit("\nChecklist"),
        checklist_lines,
        format_template("\nRecommendation: {} ({})", "recommendation", explanation),
    )
    return queue.select("request_id", "recommendation", memo.alias("memo"))


def _lines(*lines: Column) -> Column:
    """Concatenate strings or string arrays with newlines, skipping nulls."""
    return F.concat_ws("\n", *lines)


def _null_if_zero(column: str) -> Column:
    return F.when(F.col(column) != 0, F.col(column))


def _format_income_line() -> Column:
    annual_income = F.col("annual_income")
    return format_template(
        "  Income: {} a year, {} a month",
        format_dollars(annual_income),
        format_dollars(annual_income / 12),
    )


def _format_request_line() -> Column:
    return format_template(
        "\nRequest: {} over {} months", format_dollars("loan_amount_requested"), "term"
    )


def _format_factor_section(
    title: str, codes_column: str, notes: Mapping[str, Column]
) -> Column:
    factor_lines = (
        F.when(
            F.array_contains(codes_column, code), F.concat(F.lit(f"  [{code}] "), note)
        )
        for code, note in notes.items()
    )
    return _lines(
        format_template(f"\n{title} ({{}})", F.size(codes_column)), *factor_lines
    )


def _strength_notes() -> dict[str, Column]:
    return {
        "WORKABLE_SCORE": format_template(
            "A score of {} leaves room for an override", "credit_score"
        ),
        "STABLE_JOB": format_template(
            "Settled in the job for {} months", "months_at_job"
        ),
        "ADEQUATE_JOB": format_template(
            "In the job for {} months, which is just enough", "months_at_job"
        ),
        "SAVINGS": format_template(
            "Has {} put aside", format_dollars("savings_balance")
        ),
        "CO_APPLICANT": format_template(
            "Backed by a co-applicant who scores {}", "co_applicant_score"
        ),
        "W2_INCOME": F.lit("Earns wages that the employer can confirm"),
        "MANAGEABLE_LTV": F.lit("The vehicle covers all or most of the loan"),
    }


def _concern_notes() -> dict[str, Column]:
    return {
        "LOW_SCORE": format_template("Few lenders take a score of {}", "credit_score"),
        "PRIOR_REPO": F.lit("A vehicle was repossessed before"),
        "ELEVATED_DTI": F.lit("Debts would take far too much of the income"),
        "BORDERLINE_DTI": F.lit("Debts would leave little of the income to spare"),
        "SELF_EMPLOYED": F.lit(
            "The income has to be shown by two years of tax returns"
        ),
        "NEW_JOB": format_template(
            "Started the job only {} months ago", "months_at_job"
        ),
        "HIGH_LTV": F.lit("The loan is well above what the vehicle is worth"),
    }
