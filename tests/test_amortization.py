import math
from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from lendwheel.operators import amortization
from lendwheel.operators.amortization import (
    add_borrowing_capacity,
    add_payments,
    implied_loan_rate,
    scheduled_cash_flows,
)
from lendwheel.sources.tables import read_loan_book
from lendwheel.statements import load_statement
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    application,
    index_by_key,
    append_input_files,
    make_input_df,
    loan,
    run_sql,
)


def test_payment_and_capacity_are_inverses(spark):
    rows = [
        application(1, interest_rate=rate, term_months=term)
        for rate in (0.0, 1e-300, 0.01, 7.5, 400.0)
        for term in (1, 60, 2**31 - 1)
    ]
    capacity_df = add_borrowing_capacity(make_input_df(spark, "applications", rows))
    for row in add_payments(capacity_df, principal="max_loan").collect():
        assert row.monthly_payment == pytest.approx(750) == row.max_payment


def compute_implied_rates(spark, loans):
    """Return (implied rate, above-stated flag) per (amount, payment, term) at a 7.5% stated rate."""
    applications = [
        application(i, loan_amount=amount, term_months=term)
        for i, (amount, _, term) in enumerate(loans)
    ]
    payments = [
        loan(i, i, monthly_payment=payment) for i, (_, payment, _) in enumerate(loans)
    ]
    rates_df = implied_loan_rate(
        make_input_df(spark, "applications", applications),
        make_input_df(spark, "loan_performance", payments),
    )
    return [row[-2:] for row in rates_df.orderBy("loan_id").collect()]


def test_implied_rate_recovers_original_rate(spark):
    cases = [
        (rate, term)
        for rate in (1e-5, 0.01, 1, 5, 9.4, 9.6, 30, 100, 400, 2_000, 1e7)
        for term in (1, 2, 3, 12, 60, 480, 100_000, 2**31 - 1)
    ]
    loans = [
        (1e9, 1e9 * rate / 1200 / -math.expm1(-term * math.log1p(rate / 1200)), term)
        for rate, term in cases
    ]
    for (rate, _), (implied_rate, above_stated) in zip(
        cases, compute_implied_rates(spark, loans), strict=True
    ):
        assert implied_rate == pytest.approx(rate, rel=1e-11, abs=1e-11)
        assert above_stated == (rate > 9.5)


def test_implied_rate_is_zero_for_interest_free_and_null_for_invalid_loans(spark):
    interest_free = [
        (1_200.0, 100.0, 12),
        (1_200.005, 100.0, 12),
        (1_199.995, 100.0, 12),
    ]
    invalid = [
        (1_200.01, 100.0, 12),
        (0.0, 1.0, 1),
        (-9.0, -9.0, 1),
        (9.0, 9.0, -1),
        (9.0, None, 1),
    ]
    assert (
        compute_implied_rates(spark, interest_free + invalid)
        == [(0.0, False)] * 3 + [(None, None)] * 5
    )


def reference_schedule(data_dir):
    """Compute every instalment with exact fractions and aggregate by due month."""

    def round_half_up(amount):
        return math.floor(amount + Fraction(1, 2))

    instalments_by_month = defaultdict(list)
    for row in run_sql(data_dir, load_statement("funded_loans")):
        amount, rate, term = (
            row["loan_amount"],
            row["interest_rate"],
            row["term_months"],
        )
        try:
            funded_date = date.fromisoformat(row["funded_date"])
            is_valid = amount > 0 and 0 <= rate <= 100 and 1 <= term <= 480
        except (TypeError, ValueError):
            is_valid = False
        if not is_valid:
            continue
        balance = round_half_up(Fraction(str(amount)) * 100)
        r = Fraction(str(rate)) / 1200
        payment = round_half_up(
            balance * r / (1 - (1 + r) ** -term) if r else Fraction(balance, term)
        )
        for period in range(1, term + 1):
            interest = round_half_up(balance * r)
            principal = balance if period == term else min(payment - interest, balance)
            balance -= principal
            year, month = divmod(
                funded_date.year * 12 + funded_date.month - 1 + period, 12
            )
            instalments_by_month[f"{year}-{month + 1:02}"].append(
                (interest, principal, balance)
            )
    return {
        month: (
            month,
            len(instalments),
            *(sum(amounts) / 100 for amounts in zip(*instalments)),
        )
        for month, instalments in instalments_by_month.items()
    }


@pytest.fixture(params=["sample", "awkward", "extreme", "empty"])
def loan_book(request, medium_data, tmp_path):
    if request.param == "sample":
        return medium_data
    if request.param != "extreme":
        return write_edge_case_tables(
            tmp_path, 200 if request.param == "awkward" else 0, seed=3
        )
    loan_terms = [
        (0.004, 5, 12),
        (0.07, 0, 10),
        (1_000.02, 100, 480),
        (9e9, 7.25, 36),
        (5e3, 1 / 3, 24),
    ]
    applications = [
        application(i, loan_amount=amount, interest_rate=rate, term_months=term)
        for i, (amount, rate, term) in enumerate(loan_terms)
    ]
    loans = [loan(i, i) for i in range(len(loan_terms))]
    return append_input_files(
        tmp_path, applications=applications, loan_performance=loans
    )


def test_cash_flows_match_reference_schedule(spark, loan_book):
    cash_flows_df = scheduled_cash_flows(*read_loan_book(spark, loan_book))
    assert index_by_key(cash_flows_df, "due_month") == reference_schedule(loan_book)


def test_schedules_extreme_loan_amount_without_overflow(spark):
    extreme_application = application(
        1, loan_amount=1.5e308, interest_rate=12.0, term_months=2
    )
    tables = make_input_df(spark, "applications", [extreme_application]), make_input_df(
        spark, "loan_performance", [loan(1, 1)]
    )
    first, last = scheduled_cash_flows(*tables).collect()
    assert (first.interest, first.principal + last.principal) == pytest.approx(
        (1.5e306, 1.5e308)
    )
    assert first.interest + first.principal == pytest.approx(
        last.interest + last.principal
    )


def test_implied_rate_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(amortization, "_NEWTON_STEPS", 0)
    tables = make_input_df(spark, "applications", [application(1)]), make_input_df(
        spark, "loan_performance", [loan(7, 1)]
    )
    with pytest.raises(SparkRuntimeException, match="loan 7 has not converged"):
        implied_loan_rate(*tables).collect()
