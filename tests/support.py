"""Helpers for building input tables and comparing results. All people and orders are synthetic."""

import io
import itertools
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lendwheel.sources.schemas import SCHEMAS
from lendwheel.storage import exports, stored

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at_minute(minute):
    return START_TIME + timedelta(minutes=minute)


def order(order_id, **changes):
    return {
        "order_id": order_id,
        "item_cost": 60.0,
        "item_price": 100.0,
        "order_date": "2024-01-15",
        "ship_date": "2024-01-19",
        "days_to_ship": 4,
        "customer_name": "Test Buyer",
        "city": "Northtown",
        "state_province": "Uplands",
        "country": "Norland",
        "sub_category": "City Bikes",
        "product_name": "Glide 1, Red",
        "color": "Red",
        "model": "Glide 1",
        "order_qty": 1,
        "revenue": 100.0,
        "net_revenue": 40.0,
        "margin_pct": 0.4,
    } | changes


def csv_line(order_id, **changes):
    """Format an order as a CSV feed line, quoting values only where required."""

    def format_field(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text

    return ",".join(map(format_field, order(order_id, **changes).values()))


def make_feed_line(line_id, text, at=None):
    return {
        "line_id": line_id,
        "received_at": timestamp_at_minute(line_id if at is None else at),
        "csv_line": text,
    }


def message(message_id, payload, at=None):
    received_at = timestamp_at_minute(message_id if at is None else at)
    return {"message_id": message_id, "received_at": received_at, "payload": payload}


def application(application_id, **changes):
    return {
        "application_id": application_id,
        "application_date": "2023-05-10",
        "credit_score": 700,
        "credit_tier": "Prime",
        "annual_income": 60_000.0,
        "loan_amount": 20_000.0,
        "ltv_ratio": 0.95,
        "dti_ratio": 0.3,
        "interest_rate": 7.5,
        "term_months": 60,
        "decision": "Approved",
        "state": "Uplands",
    } | changes


def loan(loan_id, application_id, **changes):
    return {
        "loan_id": loan_id,
        "application_id": application_id,
        "funded_date": "2023-05-20",
        "status": "Current",
        "days_past_due": 0,
        "remaining_balance": 15_000.0,
        "monthly_payment": 400.76,
    } | changes


def update(update_id, loan_id, month, **changes):
    update_fields = {
        "update_id": update_id,
        "report_date": date(2025, month, 1),
        "sent_at": timestamp_at_minute(update_id),
    }
    return loan(loan_id, loan_id) | update_fields | changes


def make_recovery(recovery_id, loan_id, month, amount):
    recovery_date = date(2025, month, 1)
    return {
        "recovery_id": recovery_id,
        "loan_id": loan_id,
        "recovery_date": recovery_date,
        "amount": amount,
    }


def request(request_id, **changes):
    """Build a credit request. With the default values, the standard policy approves it at 6%."""
    return {
        "request_id": request_id,
        "applicant_name": "Test Applicant",
        "credit_score": 745,
        "annual_income": 72_000.0,
        "existing_monthly_debt": 450.0,
        "loan_amount_requested": 28_000.0,
        "vehicle_value": 30_000.0,
        "vehicle_year": 2023,
        "term_months": 60,
        "submitted_at": START_TIME,
    } | changes


def scenario(scenario_id, **changes):
    return {
        "scenario_id": scenario_id,
        "scenario_name": f"scenario {scenario_id}",
        "base_rate": 0.055,
        "min_score": 500,
        "payment_cap": 0.15,
        "dti_shift": 0.0,
        "ltv_shift": 0.0,
    } | changes


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_input_files(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def index_by_key(df, key):
    """Collect the rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(data_dir, sql):
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.register(table_name, pq.read_table(path))
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-12):
    """Assert that two lists of dicts match in any order, comparing floats within a tolerance."""

    def sort_rows(rows):
        def value_sort_key(value):
            return value is None, (
                float(f"{value:.9g}") if isinstance(value, float) else value
            )

        def row_sort_key(row):
            return [value_sort_key(row[name]) for name in exact_cols] + [
                value_sort_key(row[name]) for name in float_cols
            ]

        return sorted(rows, key=row_sort_key)

    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_cols = [
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    ]
    exact_cols = [name for name in actual[0] if name not in float_cols]
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                matches = math.isclose(
                    value, expected_row[name], rel_tol=tolerance, abs_tol=1e-9
                )
            else:
                matches = value == expected_row[name]
            assert (
                matches
            ), f"{name} differs:\n  got    {actual_row}\n  wanted {expected_row}"


def get_query_plan(df, mode="simple"):
    """Return the output of ``explain``. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def largest_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table_name, skip=0):
    """Inject and expect a crash in a write to ``table_name``, after ``skip`` successful writes.

    The interrupted write leaves all its data files behind, but no ``_SUCCESS`` marker.
    """
    original_write_files = stored.write_files
    write_counter = itertools.count()

    def failing_write(df, path, file_format):
        candidate_names = Path(path).parent.name, Path(path).name.partition("-")[0]
        if table_name not in candidate_names or next(write_counter) < skip:
            return original_write_files(df, path, file_format)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        raise SimulatedCrash(f"stopped while writing {table_name}")

    with (
        mock.patch.object(stored, "write_files", failing_write),
        mock.patch.object(exports, "write_files", failing_write),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped while writing"
        ),
    ):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
