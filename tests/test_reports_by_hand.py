"""Check the core reports against hand-calculated results on a small synthetic dataset.

The rows cover every LTV and score-band boundary, 29 and 30 days past due, and rounding ties.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendwheel.catalog import discover_runnables
from lendwheel.operators.sales import top_customers
from lendwheel.policy import STANDARD_POLICY
from tests.support import (
    application,
    append_input_files,
    make_input_df,
    loan,
    order,
    request,
)


def build_rows(row_factory, num_keys, columns, *rows):
    return [
        row_factory(
            *row[:num_keys], **dict(zip(columns.split(), row[num_keys:], strict=True))
        )
        for row in rows
    ]


def build_tier_rows(defaults, **metrics):
    """Build one row per tier. ``metrics`` is keyed by the first word of the tier name."""
    ranked_tiers = enumerate(STANDARD_POLICY.tier_names, start=1)
    return [
        (name, rank, *metrics.get(name.split()[0], defaults))
        for rank, name in ranked_tiers
    ]


INPUT_TABLES = {
    "bike_orders": build_rows(
        order,
        1,
        "customer_name country model order_date days_to_ship order_qty"
        " revenue net_revenue margin_pct",
        ("A", "Ann", "N", "X", "2024-01-15", 3, 1, 0.125, 0.05, 0.4),
        ("B", "Bo", "N", "Y", "2024-02-01", 4, 2, 299.875, 100, 0.12345),
        ("C", "Ann", "S", "X", "2024-01-20", 0, 3, 100, 20, 0.2),
        ("D", "Cy", None, "Y", None, None, -1, None, -10, None),
    ),
    "applications": build_rows(
        application,
        1,
        "credit_tier credit_score ltv_ratio dti_ratio loan_amount interest_rate decision state",
        (1, "Prime", 750, 0.8, 0.3, 10_000, 6, "Approved", "U"),
        (2, "Prime", 749, 0.9, 0.3, 20_000, 7.25, "Approved", "U"),
        (3, "Prime", 680, 1.0, 0.4, 20_000, 8, "Approved", "V"),
        (4, "Subprime", 550, 1.1, 0.5, 30_000, 15, "Approved", "V"),
        (5, "Subprime", 549, 1.2, 0.41, 5_000, None, "Declined", "V"),
        (6, None, None, None, 0.3, 1_000, None, "Pending", None),
    ),
    "loan_performance": build_rows(
        loan,
        2,
        "status days_past_due remaining_balance monthly_payment",
        (11, 1, "Current", 29, 1_000, 200),
        (12, 2, "Late", 30, 2_000, 400),
        (13, 3, "Default", 0, 3_000.005, 400),
        (14, 4, "Current", 0, 4_000, 700),
        (15, 99, None, 0, 500, 100),
    ),
    "credit_requests": [
        request(1),
        request(2, credit_score=400),
        request(3, existing_monthly_debt=3_000),
    ],
    "policy_scenarios": [],
}
QUERY_OPTIONS = {
    "score_histogram": {"bins": 2},
    "ratio_histograms": {"bins": 1},
    "rate_sheet": {"terms": [36, 72]},
}
VEHICLE = (30_000, 28_000, 2023, 60)
EXPECTED_ROWS = {
    "order_count": [(4,)],
    "order_date_range": [("2024-01-15", "2024-02-01")],
    "order_countries": [(None,), ("N",), ("S",)],
    "shipping_summary": [(2.3, 0, 4)],
    "margin_summary": [(24.12, 12.35, 40)],
    "revenue_by_country": [
        ("N", 2, 3, 300, 100.05, 150, 75),
        ("S", 1, 3, 100, 20, 100, 25),
        (None, 1, -1, None, -10, None, None),
    ],
    "revenue_by_model": [
        ("Y", 2, 1, 299.88, 90, 12.35),
        ("X", 2, 4, 100.13, 20.05, 30),
    ],
    "margin_by_model": [("X", 30, 20.05), ("Y", 12.35, 90)],
    "shipping_by_country": [(None, None, None, None), ("S", 0, 0, 0), ("N", 3.5, 3, 4)],
    "fast_shipments": [
        ("C", "Ann", "S", "2024-01-20", "2024-01-19", 0),
        ("A", "Ann", "N", "2024-01-15", "2024-01-19", 3),
    ],
    "monthly_sales": [
        (None, 1, -1, None, -10),
        ("2024-01", 2, 4, 100.13, 20.05),
        ("2024-02", 1, 2, 299.88, 100),
    ],
    "running_revenue": [
        (None, "D", None, None),
        ("2024-01-15", "A", 0.125, 0.13),
        ("2024-01-20", "C", 100, 100.13),
        ("2024-02-01", "B", 299.875, 400),
    ],
    "country_revenue_rank": [("N", 300, 1), ("S", 100, 2), (None, None, 3)],
    "order_vs_country_average": [
        ("D", "Cy", None, None, None, None),
        ("B", "Bo", "N", 299.875, 150, 149.88),
        ("A", "Ann", "N", 0.125, 150, -149.88),
        ("C", "Ann", "S", 100, 100, 0),
    ],
    "above_average_countries": [("N", 300)],
    "approval_overview": [(6, 4, 1, 2, 66.7, 33.3)],
    "approval_split": [(6, 4, 2, 66.7, 33.3)],
    "approved_profile": [(682, 60_000, 20_000, 0.95, 0.375, 9.06)],
    "approval_by_tier": [
        ("Prime", 3, 3, 0, 100, 726, 7.08),
        ("Subprime", 2, 1, 1, 50, 550, 15),
        (None, 1, 0, 0, 0, None, None),
    ],
    "tier_approval_report": build_tier_rows(
        [None] * 5, Prime=(3, 3, 100, 726.33, 7.08), Subprime=(2, 1, 50, 549.5, 15)
    ),
    "approval_by_score_band": [
        ("750-850 (Super Prime)", 1, 1, 100, 6),
        ("680-749 (Prime)", 2, 2, 100, 7.63),
        ("550-619 (Subprime)", 1, 1, 100, 15),
        ("400-549 (Deep Subprime)", 2, 0, 0, None),
    ],
    "risk_exposure_by_tier": [
        ("Prime", 0.9, 1, 0.333, 0.4, 3),
        ("Subprime", 1.1, 1.1, 0.5, 0.5, 1),
    ],
    "high_risk_applications": [(5, "Subprime", 549, 1.2, 0.41, 5_000, "Declined")],
    "applications_by_state": [
        ("V", 3, 2, 593, 50_000),
        ("U", 2, 2, 750, 30_000),
        (None, 1, 0, None, 0),
    ],
    "funded_by_state": [("U", 2, 30_000), ("V", 2, 50_000)],
    "loan_rank_in_tier": [
        (2, "Prime", 20_000, 749, 1, 16_666.67),
        (3, "Prime", 20_000, 680, 1, 16_666.67),
        (1, "Prime", 10_000, 750, 3, 16_666.67),
        (4, "Subprime", 30_000, 550, 1, 30_000),
    ],
    "monthly_decisions": [("2023-05", 4, 1, 1)],
    "default_by_tier": [
        ("Prime", 3, 1, 33.3, 726, 7.08),
        ("Subprime", 1, 0, 0, 550, 15),
    ],
    "tier_default_report": build_tier_rows(
        [None] * 3, Prime=(3, 1, 33.33), Subprime=(1, 0, 0)
    ),
    "default_by_ltv": [
        ("80-89%", 1, 0, 0),
        ("90-99%", 1, 0, 0),
        ("100-109%", 1, 1, 100),
        ("110%+", 1, 0, 0),
    ],
    "ltv_default_report": [
        ("<80%", 1, 0, 0),
        ("80-89%", 1, 0, 0),
        ("90-99%", 1, 1, 100),
        ("100-109%", 1, 0, 0),
    ],
    "status_breakdown": [
        ("Current", 2, 5_000, 2_500, 40),
        (None, 1, 500, 500, 20),
        ("Default", 1, 3_000.01, 3_000.01, 20),
        ("Late", 1, 2_000, 2_000, 20),
    ],
    "status_report": [
        ("Current", 2, 5_000, 50),
        ("Default", 1, 3_000, 25),
        ("Late", 1, 2_000, 25),
    ],
    "delinquent_loans": [
        (12, "Late", 30, 2_000, "Prime", 749, 20_000, 0.9, 0.3, "U"),
        (13, "Default", 0, 3_000.005, "Prime", 680, 20_000, 1, 0.4, "V"),
    ],
    "projected_interest": [("Prime", 3, 10_000, 7.08), ("Subprime", 1, 12_000, 15)],
    "running_funded_total": [
        ("2023-05-20", 11, 10_000, 10_000),
        ("2023-05-20", 12, 20_000, 30_000),
        ("2023-05-20", 13, 20_000, 50_000),
        ("2023-05-20", 14, 30_000, 80_000),
    ],
    "above_average_ltv": [
        (14, "Subprime", 550, 1.1, 30_000, "Current"),
        (13, "Prime", 680, 1, 20_000, "Default"),
    ],
    "rate_box_stats": build_tier_rows(
        (0, *[None] * 5, 0),
        Prime=(3, 6.625, 7.25, 7.625, 6, 8, 0),
        Subprime=(1, *[15] * 5, 0),
    ),
    "score_histogram": [
        ("Approved", 0, 550, 650, 1),
        ("Approved", 1, 650, 750, 3),
        ("Declined", 0, 548.5, 549, 0),
        ("Declined", 1, 549, 549.5, 1),
    ],
    "rate_sheet": [
        (None, "Super Prime", 1, 5.5, 6.25),
        (None, "Prime", 2, 7.5, 8.25),
        (None, "Near Prime", 3, 11.5, 12.25),
        (None, "Subprime", 4, 17.5, 18.25),
        (None, "Deep Subprime", 5, 24.5, 25.25),
    ],
    "decision_facts": [
        (
            1,
            745,
            72e3,
            450,
            *VEHICLE,
            "Super Prime",
            "APPROVE",
            0.06,
            0.933,
            0.165,
            541.32,
            28_000,
        ),
        (2, 400, 72e3, 450, *VEHICLE, "N/A", "DECLINE", None, None, None, None, None),
        (
            3,
            745,
            72e3,
            3_000,
            *VEHICLE,
            "Super Prime",
            "DECLINE",
            0.06,
            0.933,
            0.59,
            None,
            None,
        ),
    ],
    "decision_mix": [("DECLINE", 2, 66.7), ("APPROVE", 1, 33.3)],
    "decision_matrix": build_tier_rows([None] * 3, Super=(1, 0, 1)),
    "tier_decision_summary": build_tier_rows(
        [None] * 6, Super=(2, 1, 50, 6, 37.75, 93.3)
    ),
    "rate_vs_score": [(1, 745, 6), (3, 745, 6)],
    "ratio_histograms": [
        ("dti", "accepted", 0, 16, 17, 1),
        ("dti", "declined", 0, 58.5, 59.5, 1),
        ("ltv", "accepted", 0, 92.8, 93.8, 1),
        ("ltv", "declined", 0, 92.8, 93.8, 1),
    ],
}


def normalize_rows(rows):
    def normalize_value(value):
        return round(float(value), 9) if isinstance(value, int | float) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = append_input_files(tmp_path_factory.mktemp("data"), **INPUT_TABLES)
    queries = discover_runnables()

    def run_query(name):
        return queries[name](spark, data_dir, **QUERY_OPTIONS.get(name, {})).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_ROWS}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(EXPECTED_ROWS[name])


def test_top_customers_breaks_tie_at_cutoff_by_name(spark):
    orders = [order(name, customer_name=name, revenue=1.005) for name in "ba"]
    orders += [order(name, customer_name=name) for name in "rstuvwxyz"]
    top_rows = top_customers(make_input_df(spark, "bike_orders", orders)).collect()
    assert top_rows[8:] == [("z", "Norland", 1, 1, 100), ("a", "Norland", 1, 1, 1.01)]
