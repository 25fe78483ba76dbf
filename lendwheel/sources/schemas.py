"""Declared schemas of the input tables.

Dates in the order and loan tables are raw strings from the source and may be invalid.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS_SCHEMA = build_schema(
    order_id=TEXT,
    item_cost=DOUBLE,
    item_price=DOUBLE,
    order_date=TEXT,
    ship_date=TEXT,
    days_to_ship=INT,
    customer_name=TEXT,
    city=TEXT,
    state_province=TEXT,
    country=TEXT,
    sub_category=TEXT,
    product_name=TEXT,
    color=TEXT,
    model=TEXT,
    order_qty=INT,
    revenue=DOUBLE,
    net_revenue=DOUBLE,  # profit
    margin_pct=DOUBLE,  # a fraction, despite its name
)

ORDER_FEED_SCHEMA = build_schema(line_id=LONG, received_at=TIMESTAMP, csv_line=TEXT)

APPLICATIONS_SCHEMA = build_schema(
    application_id=LONG,
    application_date=TEXT,
    credit_score=INT,
    credit_tier=TEXT,
    annual_income=DOUBLE,
    loan_amount=DOUBLE,
    ltv_ratio=DOUBLE,
    dti_ratio=DOUBLE,
    interest_rate=DOUBLE,  # annual rate, in percent
    term_months=INT,
    decision=TEXT,
    state=TEXT,
)

LOANS_SCHEMA = build_schema(
    loan_id=LONG,
    application_id=LONG,
    funded_date=TEXT,
    status=TEXT,
    days_past_due=INT,
    remaining_balance=DOUBLE,
    monthly_payment=DOUBLE,
)

LOAN_UPDATES_SCHEMA = StructType(
    [
        *build_schema(update_id=LONG),
        *LOANS_SCHEMA,
        *build_schema(report_date=DATE, sent_at=TIMESTAMP),
    ]
)

LOAN_RECOVERIES_SCHEMA = build_schema(
    recovery_id=LONG, loan_id=LONG, recovery_date=DATE, amount=DOUBLE, source=TEXT
)

CREDIT_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    applicant_name=TEXT,
    credit_score=INT,
    annual_income=DOUBLE,
    existing_monthly_debt=DOUBLE,
    loan_amount_requested=DOUBLE,
    vehicle_value=DOUBLE,
    vehicle_year=INT,
    term_months=INT,
    months_at_job=INT,
    previous_repo=BOOLEAN,
    savings_balance=DOUBLE,
    income_type=TEXT,
    co_applicant_score=INT,
    submitted_at=TIMESTAMP,
)

REQUEST_MESSAGES_SCHEMA = build_schema(
    message_id=LONG, received_at=TIMESTAMP, payload=TEXT
)

POLICY_SCENARIOS_SCHEMA = build_schema(
    scenario_id=LONG,
    scenario_name=TEXT,
    base_rate=DOUBLE,
    min_score=INT,
    payment_cap=DOUBLE,
    dti_shift=DOUBLE,
    ltv_shift=DOUBLE,
)

SCHEMAS = {
    "bike_orders": ORDERS_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "applications": APPLICATIONS_SCHEMA,
    "loan_performance": LOANS_SCHEMA,
    "loan_updates": LOAN_UPDATES_SCHEMA,
    "loan_recoveries": LOAN_RECOVERIES_SCHEMA,
    "credit_requests": CREDIT_REQUESTS_SCHEMA,
    "request_messages": REQUEST_MESSAGES_SCHEMA,
    "policy_scenarios": POLICY_SCENARIOS_SCHEMA,
}
