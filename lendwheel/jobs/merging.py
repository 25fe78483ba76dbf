"""Jobs that upsert feeds of new and corrected rows into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.operators import servicing
from lendwheel.sources.order_lines import (
    DATE_COLUMNS,
    LINE_ORDER_COLUMNS,
    parse_order_lines,
)
from lendwheel.sources.schemas import (
    LOAN_UPDATES_SCHEMA,
    LOANS_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDERS_SCHEMA,
)
from lendwheel.sources.tables import read_table
from lendwheel.sources.validation import separated
from lendwheel.storage.keyed import KeyedTable
from lendwheel.storage.scratch import create_scratch_dir
from lendwheel.storage.stored import StoredTable


def order_book(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the target table of ``upsert_order_feed``."""
    return KeyedTable(
        StoredTable(spark, output_dir, "order_book"), ["order_id"], LINE_ORDER_COLUMNS
    )


def loan_snapshot(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the target table of ``merge_loan_updates``."""
    table = StoredTable(spark, output_dir, "loan_snapshot")
    return KeyedTable(
        table, ["loan_id"], servicing.UPDATE_ORDER_COLUMNS, repeated_keys=True
    )


def upsert_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw feed into ``order_book``, which is initialised from the orders table.

    The latest valid line for each order overwrites its entire row or is inserted. Invalid lines
    are skipped and written to ``order_book_quarantine``.
    """
    output_dir = output_dir or create_scratch_dir(spark, "order-book")
    target = order_book(spark, output_dir)
    if not target.table.exists():
        target.start_from(read_table(spark, data_dir, "bike_orders"), ORDER_FEED_SCHEMA)

    feed = read_table(spark, data_dir, "order_feed")
    dates_as_strings = {name: F.col(name).cast("string") for name in DATE_COLUMNS}
    with separated(parse_order_lines(feed), ORDER_FEED_SCHEMA) as (valid, invalid):
        StoredTable(spark, output_dir, "order_book_quarantine").insert_new(
            invalid, "line_id"
        )
        target.merge(valid.withColumns(dates_as_strings))
    return target.read().selectExpr(*ORDERS_SCHEMA.names)


def merge_loan_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert servicer updates into ``loan_snapshot``, which is initialised from the loans table.

    The latest update for each loan replaces all of its rows or is inserted. Late-arriving older
    updates never overwrite newer ones. ``report_date`` and ``update_id`` identify the applied
    update and are null for rows that were never updated.
    """
    snapshot = loan_snapshot(
        spark, output_dir or create_scratch_dir(spark, "loan-snapshot")
    )
    if not snapshot.table.exists():
        snapshot.start_from(
            read_table(spark, data_dir, "loan_performance"), LOAN_UPDATES_SCHEMA
        )

    updates = read_table(spark, data_dir, "loan_updates")
    snapshot.merge(updates.select(*LOANS_SCHEMA.names, *servicing.UPDATE_ORDER_COLUMNS))
    return snapshot.read().select(*LOANS_SCHEMA.names, "report_date", "update_id")


def loan_status_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``loan_status_periods``, a history table for point-in-time queries of the loan book."""
    output_dir = output_dir or create_scratch_dir(spark, "loan-history")
    periods = servicing.loan_status_periods(read_table(spark, data_dir, "loan_updates"))
    return StoredTable(spark, output_dir, "loan_status_periods").replace(periods)
