"""Executor-side logic for ``scheduled_cash_flows``: amortises Arrow batches of loans in cents."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

AMOUNT_COLUMNS = ("interest", "principal", "closing_balance")
SCHEMA = "month long, instalments double, interest double, principal double, closing_balance double"
# Totals use units of 128 cents: the scaling is exact, and no finite amount overflows a double.
_CENTS_PER_UNIT = 128
UNITS_PER_DOLLAR = 100 / _CENTS_PER_UNIT

# Within these limits, balance * rate fits in int64. Other loans use arbitrary-precision integers.
_RATE_SCALE = 10**6
_MAX_INT64_BALANCE = 4 * 10**10


def monthly_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield monthly payment totals for each batch of loans, conforming to ``SCHEMA``."""
    for batch in batches:
        rate = batch["interest_rate"].to_numpy()
        balance = batch["balance"].to_numpy()
        fits_int64 = (np.rint(rate * _RATE_SCALE) / _RATE_SCALE == rate) & (
            balance <= _MAX_INT64_BALANCE
        )
        for mask, to_integers in (
            (fits_int64, _to_int64_arrays),
            (~fits_int64, _to_bigint_arrays),
        ):
            if mask.any():
                loans = batch.filter(mask).sort_by([("term_months", "descending")])
                yield _amortise(loans, *to_integers(loans))


def _to_int64_arrays(loans: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return int64 arrays of balance, payment, and the monthly rate's numerator and denominator."""
    balance, payment = (
        loans[name].to_numpy().astype(np.int64) for name in ("balance", "payment")
    )
    numerator = np.rint(loans["interest_rate"].to_numpy() * _RATE_SCALE).astype(
        np.int64
    )
    return balance, payment, numerator, np.full(len(loans), 1200 * _RATE_SCALE)


def _to_bigint_arrays(loans: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    columns = zip(*map(_exact_integer_terms, loans.to_pylist()), strict=True)
    return tuple(np.array(column, dtype=object) for column in columns)


def _exact_integer_terms(loan: dict[str, float]) -> tuple[int, int, int, int]:
    """Return a loan's terms as integers, recomputing any cent values that overflowed a double."""
    rate = Fraction(repr(loan["interest_rate"])) / 1200
    term = loan["term_months"]
    balance = loan["balance"]
    payment = loan["payment"]
    if math.isinf(balance):
        balance = int(loan["loan_amount"]) * 100
    if math.isinf(payment):
        payment_factor = rate / (1 - (1 + rate) ** -term) if rate else Fraction(1, term)
        payment = int(balance) * payment_factor + Fraction(1, 2)
    return int(balance), int(payment), rate.numerator, rate.denominator


def _amortise(
    loans: pa.RecordBatch,
    balance: np.ndarray,
    payment: np.ndarray,
    numerator: np.ndarray,
    denominator: np.ndarray,
) -> pa.RecordBatch:
    """Sum instalments by month. Loans must be sorted by descending term, so open loans are a prefix."""
    term = loans["term_months"].to_numpy()
    copies = loans["copies"].to_numpy().astype(float)
    funded_months, cohort = np.unique(
        loans["funded_month"].to_numpy(), return_inverse=True
    )
    first_month = int(funded_months[0])
    totals = np.zeros(
        (1 + len(AMOUNT_COLUMNS), funded_months[-1] - first_month + term[0] + 1)
    )

    for period in range(1, term[0] + 1):
        n_open = np.count_nonzero(term >= period)
        balance = balance[:n_open]
        interest = (2 * balance * numerator[:n_open] + denominator[:n_open]) // (
            2 * denominator[:n_open]
        )
        regular_principal = np.minimum(
            np.maximum(payment[:n_open] - interest, 0), balance
        )
        principal = np.where(term[:n_open] == period, balance, regular_principal)
        balance = balance - principal
        amounts = (cents / _CENTS_PER_UNIT for cents in (interest, principal, balance))
        for sums, values in zip(totals, (np.ones(n_open), *amounts)):
            sums[funded_months - first_month + period] += np.bincount(
                cohort[:n_open],
                values.astype(float) * copies[:n_open],
                len(funded_months),
            )

    months = np.flatnonzero(totals[0])
    return pa.record_batch(
        [months + first_month, *totals[:, months]],
        names=["month", "instalments", *AMOUNT_COLUMNS],
    )
