"""Test recoveries, losses, survival curves and the month-end close.

The loans are synthetic, with expected results calculated by hand.
"""

from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from lendwheel.jobs import accounting, modelling
from lendwheel.models import default_risk
from lendwheel.models.credit_loss import tail_loss
from lendwheel.operators import month_end
from lendwheel.outputs import read_output
from lendwheel.plans import portfolio
from lendwheel.policy import STANDARD_POLICY
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import BOOLEAN, DOUBLE, LONG, TEXT, build_schema
from lendwheel.storage.stored import StoredTable
from tests.support import (
    application,
    append_input_files,
    loan,
    make_recovery,
    request,
    stopping_at,
    update,
)

FEATURES = ("ltv", "dti", "log_income", "log_amount", "log_term")


@pytest.fixture
def book(tmp_path):
    return append_input_files(
        tmp_path / "book",
        applications=[
            application(1, ltv_ratio=1.1),
            application(2, credit_score=600, credit_tier="Subprime"),
            application(2, credit_score=700),
        ],
        loan_performance=[
            loan(1, 1, status="Default", remaining_balance=1_000),
            loan(1, 1, status="Late", remaining_balance=900),
            loan(2, None, status="Default", remaining_balance=3_000),
            loan(3, 2, remaining_balance=8_000),
            loan(4, None, status=None, remaining_balance=500),
            loan(5, 1, status="Paid Off"),
        ],
        loan_recoveries=[
            *[make_recovery(1, 1, 2, 1_500.005)] * 2,
            make_recovery(2, 1, 1, -100),
            make_recovery(3, 3, 1, 5),
            make_recovery(4, 77, 1, 5),
            make_recovery(5, 2, 1, None),
        ],
        loan_updates=[
            update(1, 3, 1, remaining_balance=7_500),
            update(2, 3, 1, remaining_balance=7_000),
            update(3, 3, 3, status="Default"),
            update(4, 6, 3, remaining_balance=200),
            update(5, 4, 3, remaining_balance=None),
        ],
    )


@pytest.fixture
def model_dir(spark, tmp_path):
    """Store a model with a default probability of 0.25 at credit score 700 and 0.5 at 600."""
    terms = [
        ("intercept", 0, 0, 0),
        ("score", 600, 100, -np.log(3)),
        *((name, 0, 1, 0) for name in FEATURES),
    ]
    table = StoredTable(spark, str(tmp_path / "model"), modelling.DEFAULT_MODEL)
    table.replace(create_literal_df(spark, terms, default_risk.MODEL_SCHEMA))
    return str(tmp_path / "model")


def test_expected_loss_uses_stored_model(spark, book, model_dir, output_dir):
    tiers = modelling.expected_loss(spark, book, output_dir, model_dir).orderBy(
        "credit_tier"
    )
    assert list(map(tuple, tiers.collect())) == [
        pytest.approx((None, 1, 500, 0.4, 0.25, 150)),
        pytest.approx(("Prime", 1, 8_000, 0.375, 0.25, 2_250)),
    ]
    modelling.expected_loss(spark, book, output_dir, model_dir, recovery_rate=0.5)
    losses = read_output(spark, output_dir, "loan_losses").collect()
    assert sorted(row.expected_loss for row in losses) == pytest.approx([100, 1_500])


def test_requests_are_scored_without_training_tables(
    spark, tmp_path, model_dir, output_dir
):
    requests = [request(1, credit_score=700), request(2, credit_score=None)]
    data_dir = append_input_files(tmp_path, credit_requests=requests)
    for _ in range(2):
        scores = sorted(
            modelling.score_new_requests(
                spark, data_dir, output_dir, model_dir
            ).collect()
        )
        assert scores == [
            (1, "APPROVE", "Prime", pytest.approx(0.25)),
            (2, "INVALID", None, 0.5),
        ]
    stored_scores = read_output(spark, output_dir, "request_scores").collect()
    assert len({row.model_id for row in stored_scores}) == 1

    with pytest.raises(default_risk.ModelError, match="no readable"):
        modelling.score_new_requests(spark, data_dir, output_dir, model_dir=output_dir)
    table = StoredTable(spark, model_dir, modelling.DEFAULT_MODEL)
    table.replace(table.read().filter("feature != 'ltv'"))
    with pytest.raises(default_risk.ModelError, match="one whole row"):
        modelling.score_new_requests(spark, data_dir, output_dir, model_dir)


def test_mean_default_probability_increases_in_tier_order(spark, large_data):
    scores = modelling.score_new_requests(spark, large_data).dropna()
    tiers = (
        scores.groupBy("credit_tier").avg("default_probability").orderBy(2).collect()
    )
    assert [tier for tier, _ in tiers] == list(STANDARD_POLICY.tier_names)


def test_loss_severity_caps_recoveries_at_balance(spark, book):
    buckets = (
        portfolio.loss_severity_by_ltv(spark, book).orderBy("ltv_bucket").collect()
    )
    assert buckets == [(None, 1, 3_000, 0, 100, 100), ("110%+", 1, 1_000, 1_000, 0, 0)]


def test_recoveries_are_posted_exactly_once_in_date_order(spark, book, output_dir):
    with stopping_at("defaulted_balances"):
        accounting.post_recoveries(spark, book, output_dir)
    entries = sorted(accounting.post_recoveries(spark, book, output_dir).collect())
    assert entries[:2] == [
        (1, 1, date(2025, 2, 1), 1_500.01, "POSTED", 1_400.01, 0, 400.01),
        (2, 1, date(2025, 1, 1), -100, "POSTED", -100, 1_100, 0),
    ]
    assert [row.outcome for row in entries[2:]] == [
        "NOT_DEFAULTED",
        "UNKNOWN_LOAN",
        "INCOMPLETE",
    ]
    balances = read_output(spark, output_dir, "defaulted_balances").select(
        "loan_id", "still_owed"
    )
    assert sorted(balances.collect()) == [(1, 0), (2, 3_000)]


def test_month_end_close_restart_writes_each_month_once(spark, book, output_dir):
    with stopping_at("monthly_movements"):
        accounting.month_end_close_run(spark, book, output_dir)
    movements = accounting.month_end_close_run(spark, book, output_dir)
    assert movements.collect() == [
        ("2025-01", 8_500, 0, 1_000, 0, 0, 7_500, 2),
        ("2025-03", 7_500, 200, 0, 0, 7_000, 700, 2),
    ]
    assert sorted(read_output(spark, output_dir, "closing_books").collect()) == [
        ("2025-01", 3, 7_000),
        ("2025-01", 4, 500),
        ("2025-03", 4, 500),
        ("2025-03", 6, 200),
    ]
    assert (
        month_end.find_unreconciled_months(movements.replace(700.0, 700.01)).count()
        == 1
    )


def test_survival_curves_treat_default_and_payoff_as_competing_risks(spark, tmp_path):
    histories = ["Default Current", "Current Paid_Off", "Current Current", "Current"]
    updates = [
        update(10 * loan_id + month, loan_id, month, status=status.replace("_", " "))
        for loan_id, history in enumerate(histories)
        for month, status in enumerate(history.split(), start=1)
    ]
    data_dir = append_input_files(tmp_path, loan_updates=updates, applications=[])
    assert portfolio.loan_survival_curves(spark, data_dir).orderBy(
        "age_months"
    ).collect() == [
        (None, 20, 4, 1, 0, 0.75, 0.25, 0),
        (None, 21, 2, 0, 1, 0.375, 0.25, 0.375),
    ]


def test_tail_loss_of_two_loan_portfolio(spark, book):
    mean_loss = 0.75 * (8_000 / 3 + 500 / 2)
    max_loss = 0.75 * 8_500
    rows = map(tuple, portfolio.portfolio_tail_loss(spark, book).collect())
    assert list(rows) == [
        pytest.approx((period, mean_loss, max_loss, max_loss))
        for period in (20, 100, 1_000)
    ]


@pytest.mark.parametrize("count", [0, 40, 400])
def test_tail_loss_matches_loan_level_monte_carlo(spark, count):
    rng = np.random.default_rng(1)
    balances = rng.lognormal(9, 1, count)
    tiers = np.arange(count) % 2
    defaulted = np.arange(count) // 2 % np.array([20, 5])[tiers] == 0
    schema = build_schema(
        loan_id=LONG, credit_tier=TEXT, balance=DOUBLE, defaulted=BOOLEAN, open=BOOLEAN
    )
    rows = zip(
        range(count), map(str, tiers), balances, defaulted, ~defaulted, strict=True
    )

    thresholds = np.array([NormalDist().inv_cdf(rate) for rate in (0.05, 0.2)])[tiers]
    exposure = 0.6 * balances * ~defaulted

    def simulate_losses():
        latent_values = 0.1**0.5 * rng.normal(
            size=(10_000, 1)
        ) + 0.9**0.5 * rng.normal(size=(10_000, count))
        return (latent_values < thresholds) @ exposure

    losses = np.sort(np.concatenate([simulate_losses() for _ in range(20)]))[::-1]
    for row in tail_loss(create_literal_df(spark, rows, schema), 0.4).collect():
        tail = losses[: len(losses) // row.one_in]
        assert row.mean_loss == pytest.approx(np.array([0.05, 0.2])[tiers] @ exposure)
        assert row[2:] == pytest.approx((tail[-1], tail.mean()), rel=0.04)
