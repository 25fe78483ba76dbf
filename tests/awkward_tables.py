"""Small synthetic test tables with many nulls, ties, boundary values and duplicate keys."""

import json
import random
from datetime import date, timedelta

from lendwheel.policy import STANDARD_POLICY
from tests.support import (
    csv_line,
    append_input_files,
    make_feed_line,
    message,
    timestamp_at_minute,
    order,
    make_recovery,
    scenario,
)

VALID_DATES = [
    "2023-01-31",
    "2023-02-01",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-15",
]
INVALID_DATES = [
    "2023-02-29",
    "2024-1-5",
    "03/15/2024",
    "2024-03-15 00:00:00",
    " 2024-03-15",
    "",
    None,
]
NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Åsa",
    "Åsa",
    "🚲",
    "￮",
    'O"Neil, Jr.',
    "a\\b\nc",
    "",
    None,
]
MONEY_VALUES = [
    0.0,
    0.1,
    0.2,
    0.3,
    0.125,
    1.005,
    2.675,
    -2.675,
    -40.0,
    999.99,
    20_000.0,
    20_000.0,
    None,
]

ORDER_VALUES = {
    "order_date": VALID_DATES * 3 + INVALID_DATES,
    "ship_date": [
        *VALID_DATES,
        "2023-02-03",
        "2024-01-03",
        "2024-01-04",
        None,
        None,
        "soon",
    ],
    "days_to_ship": [-2, 0, 3, 4, 5, None],
    "customer_name": NAMES,
    "country": NAMES + ["Norland"] * 6,
    "model": NAMES,
    "order_qty": [-1, 0, 2, 2**31 - 1, None],
    "revenue": MONEY_VALUES,
    "net_revenue": MONEY_VALUES,
    "margin_pct": [-0.59995, 0.0, 0.12345, 0.5, None],
}
APPLICATION_VALUES = {
    "application_date": VALID_DATES * 3 + INVALID_DATES,
    "credit_score": [
        0,
        300,
        499,
        500,
        549,
        550,
        620,
        679,
        680,
        720,
        749,
        750,
        850,
        851,
        None,
    ],
    "credit_tier": [*STANDARD_POLICY.tier_names[:4] * 2, "prime", "Unrated", None],
    "annual_income": [-1.0, 0.0, 30_000.5, 90_000.0, None],
    "loan_amount": MONEY_VALUES,
    "ltv_ratio": [-0.1, 0.0, 0.8, 0.9, 1.0, 1.05, 1.1, 1.1125, 1.2, 99.0, 104.5, None],
    "dti_ratio": [0.0, 0.33, 0.4, 0.4005, 0.40349999999999997, 0.43, 0.5, 0.6, None],
    "interest_rate": [-1.0, 0.0, 5.0, 5.125, 5.25, 5.5, 5.75, 6.0, 6.125, 29.5, None],
    "term_months": [-12, 0, 1, 36, 60, None],
    "decision": ["Approved"] * 4 + ["Declined"] * 2 + ["approved", "Pending", None],
    "state": NAMES,
}
LOAN_VALUES = {
    "funded_date": VALID_DATES * 2 + INVALID_DATES,
    "status": [
        "Current",
        "Current",
        "Late",
        "Default",
        "Paid Off",
        "default",
        "",
        None,
    ],
    "days_past_due": [-1, 0, 0, 29, 30, 59, 60, 89, 90, None],
    "remaining_balance": MONEY_VALUES,
    "monthly_payment": MONEY_VALUES,
}
REQUEST_VALUES = {
    "applicant_name": NAMES,
    "credit_score": [
        0,
        299,
        300,
        499,
        500,
        539,
        540,
        550,
        569,
        570,
        600,
        620,
        680,
        720,
        850,
        851,
        None,
    ],
    "annual_income": [36_000.0, 72_000.0, 240_000.0] * 5 + [-1.0, 0.0, None],
    "existing_monthly_debt": [0.0, 450.0] * 4
    + [-100.0, 1_980.0, 2_580.0, 3_000.0, None],
    "loan_amount_requested": [20e3, 21e3, 22e3, 23e3, 24e3, 30e3, 30_001.0] * 2
    + [0.0, -5.0, None],
    "vehicle_value": [20_000.0] * 10 + [16_000.0, 19_999.9, 20_000.1, 0.0, -1.0, None],
    "vehicle_year": [*range(2015, 2027), -(2**31), None],
    "term_months": [24, 36, 36, 48, 60, 72, 84, None] * 2 + [0, -(2**31), 2**31 - 1],
    "months_at_job": [-1, 0, 5, 6, 11, 12, 23, 24, None],
    "previous_repo": [False, False, False, True, None],
    "savings_balance": [-1.0, 0.0, 4_000.0, 4_800.0, 6_000.0, None],
    "income_type": ["W2", "w2", "Self-Employed", "Contract", "", None],
    "co_applicant_score": [0, 679, 680, None],
}


def write_edge_case_tables(data_dir, size, seed):
    """Write about ``size`` rows per table, in three files each. A third share one hot key."""
    rng = random.Random(seed)

    def random_fields(values):
        return {name: rng.choice(choices) for name, choices in values.items()}

    def skewed_id():
        return 1 if rng.random() < 1 / 3 else rng.randrange(size // 2 + 1)

    def random_loan():
        application_id = rng.choice([skewed_id(), skewed_id(), skewed_id(), None])
        return {
            "loan_id": skewed_id(),
            "application_id": application_id,
        } | random_fields(LOAN_VALUES)

    def with_duplicates(rows):
        return rows + rows[: size // 5]

    def random_time_offset():
        return rng.randrange(5)

    row_ids = range(size)
    tables = {
        "bike_orders": [
            order(f"W-{i}", **random_fields(ORDER_VALUES)) for i in row_ids
        ],
        "order_feed": [
            make_feed_line(
                i,
                csv_line(f"W-{skewed_id() * 3}", **random_fields(ORDER_VALUES)),
                random_time_offset(),
            )
            for i in row_ids
        ],
        "applications": with_duplicates(
            [
                {"application_id": skewed_id()} | random_fields(APPLICATION_VALUES)
                for _ in row_ids
            ]
        ),
        "loan_performance": with_duplicates([random_loan() for _ in row_ids]),
        "loan_updates": with_duplicates(
            [
                random_loan()
                | {
                    "update_id": i,
                    "report_date": date(2024, 11, 10)
                    + timedelta(days=15 * rng.randrange(9)),
                    "sent_at": timestamp_at_minute(random_time_offset()),
                }
                for i in range(4 * size)
            ]
        ),
        "credit_requests": [
            {
                "request_id": i,
                "submitted_at": timestamp_at_minute(720 * random_time_offset() - 1),
            }
            | random_fields(REQUEST_VALUES)
            for i in range(5 * size)
        ],
        "request_messages": [
            message(
                i,
                json.dumps({"request_id": skewed_id()} | random_fields(REQUEST_VALUES)),
                random_time_offset(),
            )
            for i in row_ids
        ],
        "policy_scenarios": [
            scenario(1),
            scenario(2, base_rate=0.0, min_score=0, payment_cap=0.1, ltv_shift=-0.125),
            scenario(3, base_rate=0.07125, min_score=900, dti_shift=0.05),
        ][:size],
        "loan_recoveries": with_duplicates(
            [
                make_recovery(
                    i,
                    random_loan()["application_id"],
                    1 + random_time_offset(),
                    rng.choice(MONEY_VALUES),
                )
                for i in row_ids
            ]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    for part in range(3):
        append_input_files(
            data_dir, **{name: rows[part::3] for name, rows in tables.items()}
        )
    return str(data_dir)
