"""Test credit and review memo rendering. All applicants are synthetic."""

from textwrap import dedent

from lendwheel.jobs import underwriting as jobs
from lendwheel.operators.memos import credit_memos, review_memos
from lendwheel.operators.review import review_queue
from lendwheel.operators.underwriting import underwrite
from lendwheel.sources.schemas import CREDIT_REQUESTS_SCHEMA
from lendwheel.statements import load_statement
from tests.support import index_by_key, make_input_df, request, run_sql

COUNTEROFFER_OVERRIDES = {
    "loan_amount_requested": 30_000,
    "vehicle_value": 20_000,
    "months_at_job": 12,
}


def render_credit_memo(spark, **overrides):
    decisions = underwrite(
        make_input_df(spark, "credit_requests", [request(7, **overrides)])
    )
    return credit_memos(decisions).first().memo


def render_review_memo(spark, **overrides):
    decisions = underwrite(
        make_input_df(spark, "credit_requests", [request(7, **overrides)])
    )
    return review_memos(review_queue(decisions)).first().memo


def test_credit_memo_for_counteroffer(spark):
    assert render_credit_memo(spark, **COUNTEROFFER_OVERRIDES) == dedent("""\
        CREDIT MEMO for request 7, dated 2025-06-30

        Applicant: Test Applicant
          Credit score: 745 (tier: Super Prime)
          Income: $72,000 a year, $6,000 a month
          Existing monthly debt: $450

        Request: $30,000 over 60 months
          Vehicle: year 2023, valued at $20,000

        Analysis
          LTV: 150.0%
          DTI: 17.5%
          Rate: 7.50%
          Proposed payment: $601.14
          Largest loan by income: $44,915

        Flags
          [LTV] LTV of 150.0% is over the Super Prime limit of 120.0%

        Decision: CONDITIONAL APPROVE
          Amount granted: $24,000
          Monthly payment: $480.91
          Shortfall against the request: $6,000""")


def test_review_memo_for_counteroffer(spark):
    assert render_review_memo(spark, **COUNTEROFFER_OVERRIDES) == dedent(
        """\
        REVIEW MEMO for request 7, dated 2025-06-30

        Applicant: Test Applicant
          Credit score: 745 (tier: Super Prime)
          Income: $72,000 a year, $6,000 a month
          Income type: W2

        Request: $30,000 over 60 months
          Vehicle value: $20,000
          LTV: 150.0%
          Rate: 7.50%
          Proposed payment: $601.14
          DTI: 17.5%

        Strengths (3)
          [WORKABLE_SCORE] A score of 745 leaves room for an override
          [ADEQUATE_JOB] In the job for 12 months, which is just enough
          [W2_INCOME] Earns wages that the employer can confirm

        Concerns (1)
          [HIGH_LTV] The loan is well above what the vehicle is worth

        Checklist
          [done] PROOF_OF_PAY
          [done] CREDIT_REPORT
          [open] REPO_CONFIRMED
          [open] CO_APPLICANT
          [done] JOB_TENURE
          [done] INCOME_TYPE

        Recommendation: COUNTER_OFFER (a smaller loan would ease both the payment and the LTV)"""
    )


def test_credit_memo_renders_when_all_inputs_are_null(spark):
    memo = render_credit_memo(spark, **dict.fromkeys(CREDIT_REQUESTS_SCHEMA.names[1:]))
    assert "Applicant: N/A" in memo and "Request: N/A over 60 months" in memo
    assert "Decision: INVALID" in memo and "payment" not in memo


def test_zero_ratios_render_as_not_available(spark):
    memo = render_credit_memo(spark, loan_amount_requested=0, existing_monthly_debt=0)
    assert "LTV: N/A" in memo and "DTI: N/A" in memo and "Proposed payment" not in memo
    assert "Existing monthly debt: $0" in memo and "Amount granted: $0" in memo


def test_review_memo_for_credit_score_decline_has_zero_rate_and_payment(spark):
    memo = render_review_memo(
        spark, credit_score=480, vehicle_value=0, applicant_name=" {} %s\n"
    )
    assert (
        "Applicant:  {} %s\n\n" in memo
        and "(tier: Unknown)" in memo
        and "LTV: N/A" in memo
    )
    assert (
        "Rate: 0.00%" in memo
        and "Proposed payment: $0.00" in memo
        and "DTI" not in memo
    )


def test_stored_credit_memos_show_each_decision(spark, medium_data):
    memos = index_by_key(jobs.credit_memos(spark, medium_data), "request_id")
    expected = run_sql(medium_data, load_statement("decisions"))
    formats = {
        "applicant_name": "Applicant: {}\n",
        "annual_income": "${:,.0f} a year",
        "ltv": "LTV: {:.1%}",
        "back_end_dti": "DTI: {:.1%}",
        "rate": "Rate: {:.2%}",
        "approved_amount": "granted: ${:,.0f}",
        "monthly_payment": "Monthly payment: ${:,.2f}",
        "decline_code": "Reason [{}]: ",
    }
    assert len(memos) == len(expected)
    for row in expected:
        _, decision, memo = memos[row["request_id"]]
        assert decision == row["decision"]
        assert all(
            template.format(row[name]) in memo
            for name, template in formats.items()
            if row[name]
        )


def test_stored_review_memos_list_each_factor_in_order(spark, medium_data):
    memos = index_by_key(jobs.review_memos(spark, medium_data), "request_id")
    reviews = run_sql(medium_data, load_statement("manual_review_run"))
    assert {key: row.recommendation for key, row in memos.items()} == {
        row["request_id"]: row["recommendation"]
        for row in reviews
        if row["recommendation"]
    }
    for factor in run_sql(medium_data, load_statement("review_factors")):
        section = memos[factor["request_id"]].memo.split(
            f"\n{factor['kind'].title()}s ("
        )[1]
        assert section.splitlines()[factor["position"]].startswith(
            f"  [{factor['factor']}]"
        )
