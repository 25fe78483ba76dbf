"""Test monitoring reports and audits on small inputs with hand-calculated results."""

import math

import pytest

from lendwheel.models.roll_forward import balance_at_risk
from lendwheel.operators.audits import order_discrepancies, repeated_requests
from lendwheel.operators.drift import applicant_drift
from lendwheel.operators.sales_trends import customer_cohorts
from lendwheel.operators.servicing import monthly_delinquency
from tests.support import (
    application,
    index_by_key,
    make_input_df,
    timestamp_at_minute,
    order,
    records,
    request,
    update,
)


def test_delinquency_is_forward_filled_across_missing_months(spark):
    complete_history = [
        update(month, 1, month, remaining_balance=100.0) for month in (1, 2, 3)
    ]
    sparse_history = [
        update(4, 2, 1, days_past_due=30),
        update(5, 2, 3, remaining_balance=None),
    ]

    delinquency = monthly_delinquency(
        make_input_df(spark, "loan_updates", complete_history + sparse_history)
    )

    assert sorted(delinquency.collect()) == [
        ("2025-01", "LATE_30", 1, 15_000, 50),
        ("2025-01", "UNDER_30", 1, 100, 50),
        ("2025-02", "LATE_30", 1, 15_000, 50),
        ("2025-02", "UNDER_30", 1, 100, 50),
        ("2025-03", "UNDER_30", 2, 100, 100),
    ]


def test_default_probability_compounds_monthly(spark):
    updates = [
        update(1, 1, 1),
        update(2, 1, 2),
        update(3, 2, 1),
        update(4, 2, 2, status="Default"),
    ]
    stages = index_by_key(
        balance_at_risk(make_input_df(spark, "loan_updates", updates), months=2),
        "stage",
    )
    assert stages["UNDER_30"] == ("UNDER_30", 1, 15_000, 0.75, 11_250)
    assert stages["LATE_90"] == ("LATE_90", 0, 0, 0, 0)
    assert "DEFAULT" not in stages


def test_psi_is_nonzero_only_for_shifted_feature(spark):
    baseline = make_input_df(spark, "applications", [application(1, credit_score=719)])
    current = make_input_df(spark, "credit_requests", [request(1, credit_score=720)])

    drifted = sorted(applicant_drift(baseline, current).filter("psi != 0").collect())

    assert [row[:6] for row in drifted] == [
        ("credit_score", 4, 680, 720, 1, 0),
        ("credit_score", 5, 720, 780, 0, 1),
    ]
    assert drifted[0].psi == pytest.approx(2 * (0.75 - 0.25) * math.log(0.75 / 0.25))


def test_customer_cohort_is_month_of_first_valid_order(spark):
    orders = [
        order("A"),
        order("B"),
        order("C", order_date="2024-03-01", revenue=-40.0),
        order("D", country=None),
        order("E", order_date="2023-02-30"),
        order("F", customer_name=None),
    ]
    assert sorted(
        customer_cohorts(make_input_df(spark, "bike_orders", orders)).collect()
    ) == [
        ("2024-01", 0, 2, 300, 100),
        ("2024-01", 2, 1, -40, 50),
    ]


def test_order_discrepancies_lists_only_inconsistent_fields(spark):
    orders = [
        order("sound"),
        order("rounded", net_revenue=40.01),
        order("unshipped", ship_date=None),
        order("free", item_price=0.0, revenue=0.0, net_revenue=-60.0),
        order("slow", days_to_ship=9),
        order("dear", item_price=120.0),
    ]
    assert sorted(
        order_discrepancies(make_input_df(spark, "bike_orders", orders)).collect()
    ) == [
        ("dear", "revenue", 100, 120),
        ("slow", "days_to_ship", 9, 4),
    ]


def test_duplicate_requests_match_on_all_inputs_including_nulls(spark):
    requests = [
        request(7),
        request(3, submitted_at=timestamp_at_minute(5)),
        request(9, months_at_job=0),
    ]
    (duplicate,) = records(
        repeated_requests(make_input_df(spark, "credit_requests", requests))
    )
    assert list(duplicate.values()) == [
        3,
        "Test Applicant",
        28_000,
        2,
        timestamp_at_minute(0),
        timestamp_at_minute(5),
    ]
