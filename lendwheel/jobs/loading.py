"""Jobs that ingest raw feeds into typed tables and export orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwheel.concurrency import run_concurrently
from lendwheel.functions.aggregates import total
from lendwheel.functions.dates import parse_strict_date
from lendwheel.operators.audits import preview_table
from lendwheel.relational.rows import first_per_key
from lendwheel.sources.order_lines import (
    LINE_ORDER_COLUMNS,
    TYPED_ORDERS_SCHEMA,
    parse_order_lines,
)
from lendwheel.sources.request_messages import (
    MESSAGE_ORDER_COLUMNS,
    parse_request_messages,
)
from lendwheel.sources.schemas import (
    CREDIT_REQUESTS_SCHEMA,
    ORDER_FEED_SCHEMA,
    REQUEST_MESSAGES_SCHEMA,
)
from lendwheel.sources.tables import read_loan_book, read_table
from lendwheel.sources.validation import separated
from lendwheel.storage.exports import export
from lendwheel.storage.files import FILE_FORMATS
from lendwheel.storage.scratch import create_scratch_dir
from lendwheel.storage.stored import StoredTable

STORED_ORDERS_SCHEMA = StructType(
    [*TYPED_ORDERS_SCHEMA, *(ORDER_FEED_SCHEMA[name] for name in LINE_ORDER_COLUMNS)]
)


def load_order_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw order feed into the typed table ``orders``, whose primary key is ``order_id``.

    The first valid line for each order is inserted. Duplicate and invalid lines are written to
    ``order_quarantine`` with a reason, so every line ends up in exactly one of the two tables.
    """
    output_dir = output_dir or create_scratch_dir(spark, "orders")
    feed = read_table(spark, data_dir, "order_feed")
    orders = StoredTable(spark, output_dir, "orders", STORED_ORDERS_SCHEMA)
    orders.create_unless_exists()
    with separated(parse_order_lines(feed), ORDER_FEED_SCHEMA) as (valid, invalid):
        skipped = _insert_new_records(
            orders, valid, TYPED_ORDERS_SCHEMA.names, LINE_ORDER_COLUMNS
        )
        duplicates = skipped.select(
            *LINE_ORDER_COLUMNS, "order_id", F.lit("DUPLICATE_KEY").alias("reason")
        )
        rejected = invalid.unionByName(duplicates, allowMissingColumns=True)
        StoredTable(spark, output_dir, "order_quarantine").insert_new(
            rejected, "line_id"
        )
    return orders.read().selectExpr(*TYPED_ORDERS_SCHEMA.names)


def load_request_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load dealers' JSON messages into the typed table ``requests``, one row per ``request_id``.

    The first valid message for each request is inserted, and later duplicates are recorded in
    ``request_repeats``. Invalid messages are written to ``message_quarantine`` with a reason.
    """
    output_dir = output_dir or create_scratch_dir(spark, "requests")
    messages = read_table(spark, data_dir, "request_messages")
    requests = StoredTable(spark, output_dir, "requests")
    with separated(parse_request_messages(messages), REQUEST_MESSAGES_SCHEMA) as (
        valid,
        invalid,
    ):
        duplicates = _insert_new_records(
            requests, valid, CREDIT_REQUESTS_SCHEMA.names, MESSAGE_ORDER_COLUMNS
        )
        rejected_by_table = {
            "request_repeats": duplicates.select(
                "message_id", "received_at", "request_id"
            ),
            "message_quarantine": invalid,
        }
        run_concurrently(
            spark,
            (
                partial(
                    StoredTable(spark, output_dir, name).insert_new, df, "message_id"
                )
                for name, df in rejected_by_table.items()
            ),
        )
    return requests.read().selectExpr(*CREDIT_REQUESTS_SCHEMA.names)


def load_portfolio_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``applications`` and ``loan_performance`` with parsed dates and return a summary.

    Invalid date strings become null and their rows are kept. ``<table>_bad_dates`` lists those
    strings, and ``<table>_preview`` holds a five-row preview.
    """
    output_dir = output_dir or create_scratch_dir(spark, "portfolio")
    applications, loans = read_loan_book(spark, data_dir)
    write_table = partial(_write_table_with_dates, output_dir)
    summaries = run_concurrently(
        spark,
        [
            partial(
                write_table,
                "applications",
                applications,
                "application_date",
                "loan_amount",
            ),
            partial(
                write_table,
                "loan_performance",
                loans,
                "funded_date",
                "remaining_balance",
            ),
        ],
    )
    return reduce(DataFrame.union, summaries)


def order_files_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orders as CSV, JSON and Parquet, each to a plain ``orders_<format>`` directory.

    Returns the rows read back from each ``file_format``. The round trip is lossless.
    """
    output_dir = output_dir or create_scratch_dir(spark, "export")
    orders = read_table(spark, data_dir, "bike_orders")

    def round_trip(file_format: str) -> DataFrame:
        reloaded = export(orders, output_dir, f"orders_{file_format}", file_format)
        return reloaded.select(F.lit(file_format).alias("file_format"), "*")

    exports = run_concurrently(
        spark, (partial(round_trip, fmt) for fmt in FILE_FORMATS)
    )
    return reduce(DataFrame.union, exports)


def _insert_new_records(
    table: StoredTable,
    records: DataFrame,
    columns: list[str],
    order_by: tuple[str, str],
) -> DataFrame:
    """Insert the earliest record for each new key and return the records not in the table.

    The key is the first of ``columns``. Inserted rows retain their record ID (the last ``order_by``
    column), so a restarted job can distinguish inserted records from rejected duplicates.
    """
    key, id_column = columns[0], order_by[-1]
    table.insert_new(
        first_per_key(records.select(*columns, *order_by), [key], order_by), key
    )
    return records.join(table.read(), id_column, "left_anti")


def _write_table_with_dates(
    output_dir: str, name: str, rows: DataFrame, date_column: str, amount_column: str
) -> DataFrame:
    """Write a table with parsed dates and return its summary row. The first column is its ID."""
    output_table = partial(StoredTable, rows.sparkSession, output_dir)
    parsed_date = parse_strict_date(date_column)
    typed_df = output_table(name).replace(rows.withColumn(date_column, parsed_date))
    bad_dates_df = output_table(f"{name}_bad_dates").replace(
        rows.filter(F.isnotnull(date_column) & parsed_date.isNull()).select(
            rows.columns[0], date_column
        )
    )
    output_table(f"{name}_preview").replace(preview_table(typed_df))

    bad_date_count = bad_dates_df.agg(F.count("*")).scalar()
    return typed_df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        (F.count_if(F.isnull(date_column)) - bad_date_count).alias("missing_dates"),
        bad_date_count.alias("bad_dates"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        total(amount_column).alias("total_amount"),
    )
