"""Test every branch of the policy using synthetic requests with hand-calculated results."""

import math
from dataclasses import asdict, replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendwheel.operators import what_if
from lendwheel.operators.decisions import decision_audit_sample, decision_facts
from lendwheel.operators.pricing import price_requests
from lendwheel.operators.review import review_queue
from lendwheel.operators.underwriting import (
    assess_requests,
    decide_requests,
    screen_requests,
    underwrite,
)
from lendwheel.policy import STANDARD_POLICY, PremiumSchedule, Policy
from lendwheel.sources.tables import read_table
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_input_df,
    records,
    request,
    scenario,
)

LOW_COLLATERAL_REQUEST = {
    "credit_score": 635,
    "annual_income": 55_000,
    "existing_monthly_debt": 350,
    "loan_amount_requested": 26_000,
    "vehicle_value": 21_000,
    "vehicle_year": 2020,
}
# Overrides for the default request, then expected decision, decline code, rate, amount and payment.
DECISION_CASES = [
    ({}, "APPROVE", None, 0.06, 28_000, 541.32),
    ({"term_months": None}, "APPROVE", None, 0.06, 28_000, 541.32),
    ({"term_months": 66}, "APPROVE", None, 0.065, 28_000, 505.72),
    ({"credit_score": 500}, "APPROVE", None, 0.25, 28_000, 821.84),
    ({"loan_amount_requested": 36_000}, "APPROVE", None, 0.0675, 36_000, 708.60),
    (LOW_COLLATERAL_REQUEST, "CONDITIONAL APPROVE", None, 0.145, 24_150, 568.21),
    (
        {"loan_amount_requested": 30_000, "vehicle_value": 20_000},
        *("CONDITIONAL APPROVE", None, 0.075, 24_000, 480.91),
    ),
    ({"vehicle_value": 18_000}, "DECLINE", "COUNTER_TOO_LOW", 0.075, None, None),
    ({"existing_monthly_debt": 2_600}, "DECLINE", "POLICY_BREACH", 0.06, None, None),
    ({"annual_income": 40_000}, "DECLINE", "POLICY_BREACH", 0.06, None, None),
    ({"annual_income": 5e-324}, "DECLINE", "POLICY_BREACH", 0.06, None, None),
    ({"loan_amount_requested": 1e308}, "DECLINE", "POLICY_BREACH", 0.075, None, None),
    (
        {"credit_score": 499, "annual_income": None},
        "DECLINE",
        "LOW_SCORE",
        None,
        None,
        None,
    ),
    ({"credit_score": 851}, "DECLINE", "NO_TIER", None, None, None),
    ({"credit_score": None}, "INVALID", None, None, None, None),
    ({"vehicle_value": 0}, "INVALID", None, None, None, None),
    ({"term_months": 0}, "INVALID", None, None, None, None),
    ({"existing_monthly_debt": None}, "INVALID", None, None, None, None),
]
STRONG_APPLICANT = {
    "months_at_job": 30,
    "savings_balance": 6_000,
    "co_applicant_score": 700,
}
# Overrides for LOW_COLLATERAL_REQUEST, then expected strength and concern counts and recommendation.
REVIEW_CASES = [
    (STRONG_APPLICANT, 5, 1, "APPROVE_WITH_CONDITIONS"),
    (STRONG_APPLICANT | {"previous_repo": True}, 5, 2, "DECLINE_REPO"),
    ({}, 2, 1, "COUNTER_OFFER"),
    ({"months_at_job": 0}, 2, 1, "COUNTER_OFFER"),
    ({"months_at_job": 3, "income_type": "Self-Employed"}, 1, 3, "DECLINE_RISK"),
    ({"credit_score": 480, "vehicle_value": 0}, 1, 1, "DECLINE_SCORE"),
]


def requests(spark, *overrides):
    return make_input_df(
        spark, "credit_requests", (request(i, **row) for i, row in enumerate(overrides))
    )


def test_all_decision_branches(spark):
    decisions_df = underwrite(
        requests(spark, *(case[0] for case in DECISION_CASES))
    ).orderBy("request_id")
    outcomes_df = decisions_df.select(
        "decision", "decline_code", "rate", "approved_amount", "monthly_payment"
    )
    assert outcomes_df.collect() == [case[1:] for case in DECISION_CASES]


def test_counter_offer_preserves_original_request_metrics(spark):
    (row,) = underwrite(requests(spark, LOW_COLLATERAL_REQUEST)).collect()
    assert (row.credit_tier, row.ltv, row.back_end_dti) == ("Near Prime", 1.238, 0.21)
    assert (row.proposed_payment, row.max_loan_by_income) == (611.74, 29_220.15)
    assert row.counter == (24_150, 568.21, 1_850)
    assert (row.decision_date, row.gross_monthly_income) == (
        date(2025, 6, 30),
        4_583.33,
    )
    assert row.decline_reason is None


def test_decline_reason_lists_all_policy_breaches(spark):
    (row,) = underwrite(
        requests(spark, {"annual_income": 20_000, "vehicle_value": 20_000})
    ).collect()
    assert [flag.code for flag in row.flags] == ["LTV", "DTI", "INCOME"]
    assert row.decline_reason == (
        "LTV of 140.0% is over the Super Prime limit of 120.0%; "
        "DTI of 60.7% is over the Super Prime limit of 50.0%; "
        "Amount of $28,000 is over the income limit of $12,476"
    )


def test_vehicle_age_is_computed_from_decision_date(spark):
    assert (
        decide_requests(requests(spark, {}), as_of=date(2026, 1, 1)).first().rate
        == 0.065
    )


def test_zero_interest_payment_is_principal_divided_by_term(spark):
    policy = replace(STANDARD_POLICY, base_rate=0.0)
    row = decide_requests(requests(spark, {"term_months": 36}), policy).first()
    assert (row.rate, row.monthly_payment, row.max_loan_by_income) == (
        0,
        777.78,
        32_400,
    )


def test_rate_never_increases_with_credit_score(spark):
    priced_df = price_requests(
        requests(spark, *({"credit_score": score} for score in range(300, 851)))
    )
    rates = [row.rate for row in priced_df.orderBy("credit_score").collect()]
    assert rates == sorted(rates, reverse=True)


def test_policy_from_settings():
    assert Policy.from_settings(asdict(STANDARD_POLICY)) == STANDARD_POLICY
    assert Policy.from_settings({"min_score": 600}) == replace(
        STANDARD_POLICY, min_score=600
    )


def test_rejects_inconsistent_policies():
    with pytest.raises(ValueError, match="below"):
        Policy(tiers=STANDARD_POLICY.tiers[::-1])
    with pytest.raises(ValueError, match="ladder"):
        PremiumSchedule(((1.0, 0.01),), beyond=0.0)


def test_all_review_recommendations(spark):
    decisions_df = decide_requests(
        requests(spark, *(LOW_COLLATERAL_REQUEST | case[0] for case in REVIEW_CASES))
    )
    queue_df = review_queue(decisions_df).orderBy("request_id")
    outcomes_df = queue_df.select(
        F.size("strengths"), F.size("concerns"), "recommendation"
    )
    assert outcomes_df.collect() == [case[1:] for case in REVIEW_CASES]


def test_approved_and_invalid_requests_skip_review(spark):
    decisions_df = decide_requests(
        requests(spark, {"previous_repo": True}, {"credit_score": None})
    )
    assert review_queue(decisions_df).isEmpty()


def test_what_if_multi_scan_matches_single_scan(spark, monkeypatch, small_data):
    input_dfs = [
        read_table(spark, small_data, name)
        for name in ("credit_requests", "policy_scenarios")
    ]
    single_scan_rows = records(what_if.policy_what_if(*input_dfs))
    monkeypatch.setattr(what_if, "SCENARIOS_PER_SCAN", 5)
    assert_same_rows(records(what_if.policy_what_if(*input_dfs)), single_scan_rows)


def test_baseline_scenario_leaves_decisions_unchanged(spark, small_data):
    requests_df = read_table(spark, small_data, "credit_requests")
    transitions = what_if.policy_what_if(
        requests_df, make_input_df(spark, "policy_scenarios", [scenario(1)])
    ).collect()
    assert all(row.standard_decision == row.scenario_decision for row in transitions)
    assert all(row.standard_amount == row.scenario_amount for row in transitions)
    assert sum(row.requests for row in transitions) == requests_df.count()


def test_largest_approvable_amount_matches_brute_force_search(spark, tmp_path):
    requests_df = read_table(
        spark, write_edge_case_tables(tmp_path, 150, seed=2), "credit_requests"
    )
    breaching_rows = (
        decide_requests(requests_df)
        .select(*requests_df.columns, "rate", "decision")
        .toArrow()
        .to_pylist()
    )
    breaching_rows = [
        row for row in breaching_rows if row["rate"] and row["decision"] != "APPROVE"
    ]
    amount_col = F.col("loan_amount_requested")
    candidates_df = (
        make_input_df(spark, "credit_requests", breaching_rows)
        .select(
            "*",
            amount_col.alias("asked"),
            F.explode(F.sequence(F.lit(0), F.floor(amount_col))),
        )
        .withColumn("loan_amount_requested", F.col("col").cast("double"))
    )
    offer = F.struct(
        amount_col.alias("max_amount"),
        "rate",
        "monthly_payment",
        (F.col("asked") - amount_col).alias("extra_down_payment"),
    )
    is_approvable = (F.col("decision") == "APPROVE") & (amount_col >= 1)
    expected_df = (
        decide_requests(candidates_df)
        .groupBy("request_id")
        .agg(F.max(F.when(is_approvable, offer)).alias("best"))
    )

    actual = records(what_if.largest_approvable_amount(requests_df))

    assert len(actual) > 100 and any(row["max_amount"] is None for row in actual)
    assert_same_rows(actual, records(expected_df.select("request_id", "best.*")))


def test_one_dollar_above_largest_approvable_amount_is_not_approved(spark, medium_data):
    requests_df = read_table(spark, medium_data, "credit_requests")
    max_amounts = {
        row.request_id: row.max_amount
        for row in what_if.largest_approvable_amount(requests_df).collect()
    }
    breaching_rows = [
        row for row in records(requests_df) if row["request_id"] in max_amounts
    ]

    def get_decisions(amount_fn):
        rows = [
            row | {"loan_amount_requested": amount_fn(max_amounts[row["request_id"]])}
            for row in breaching_rows
        ]
        return {
            row.decision
            for row in decide_requests(
                make_input_df(spark, "credit_requests", rows)
            ).collect()
        }

    assert get_decisions(lambda amount: amount) <= {"APPROVE", "INVALID"}
    assert "APPROVE" not in get_decisions(lambda amount: (amount or 0) + 1)


def test_audit_sample_is_stratified_deterministic_and_uniform(spark, medium_data):
    requests_df = read_table(spark, medium_data, "credit_requests")
    facts_df = decision_facts(decide_requests(requests_df))
    strata = {}
    for row in facts_df.orderBy("request_id").collect():
        strata.setdefault((row.tier, row.decision), []).append(row.request_id)

    sample = index_by_key(decision_audit_sample(facts_df), "request_id")

    relative_ranks = []
    for stratum, request_ids in strata.items():
        sampled_rows = [
            row for row in sample.values() if (row.tier, row.decision) == stratum
        ]
        assert sorted(row.draw for row in sampled_rows) == list(
            range(1, min(50, len(request_ids)) + 1)
        )
        assert {row[-2:] for row in sampled_rows} == {
            (len(request_ids), len(request_ids) / len(sampled_rows))
        }
        relative_ranks += [
            (request_ids.index(row.request_id) + 0.5) / len(request_ids)
            for row in sampled_rows
        ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(0.5, abs=0.04)

    repartitioned_df = decision_facts(decide_requests(requests_df.repartition(13)))
    assert index_by_key(decision_audit_sample(repartitioned_df), "request_id") == sample
    assert (
        index_by_key(decision_audit_sample(facts_df, seed=1), "request_id").keys()
        != sample.keys()
    )


def test_income_flag_is_set_only_strictly_above_cap(spark):
    def make_requests_df(amounts):
        common_fields = {"existing_monthly_debt": 0, "vehicle_value": 1e6}
        rows = [
            request(
                i,
                annual_income=50_000 + 135 * i,
                loan_amount_requested=amount,
                **common_fields,
            )
            for i, amount in enumerate(amounts)
        ]
        return make_input_df(spark, "credit_requests", rows)

    cap_expr = "annual_income / 12 * 0.15D * discount / monthly_rate"
    caps = [
        row[0]
        for row in assess_requests(make_requests_df([1.0] * 400))
        .selectExpr(cap_expr)
        .collect()
    ]
    just_above_caps = [math.nextafter(cap, math.inf) for cap in caps]
    for amounts, expected_flag in ((caps, ""), (just_above_caps, "INCOME")):
        assert {
            row.flag_codes
            for row in screen_requests(make_requests_df(amounts)).collect()
        } == {expected_flag}


def test_rejects_too_many_scenarios(spark, monkeypatch):
    monkeypatch.setattr(what_if, "MAX_SCENARIOS", 1)
    scenarios_df = make_input_df(spark, "policy_scenarios", [scenario(1), scenario(2)])
    with pytest.raises(ValueError, match="at most 1 scenarios"):
        what_if.policy_what_if(
            make_input_df(spark, "credit_requests", []), scenarios_df
        )
