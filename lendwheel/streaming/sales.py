"""Incrementally update sales metrics from the raw order feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.functions.dates import month_prefix
from lendwheel.functions.rounding import round_half_away
from lendwheel.sources.order_lines import LINE_ORDER_COLUMNS, parse_order_lines
from lendwheel.sources.schemas import (
    DOUBLE,
    LONG,
    ORDER_FEED_SCHEMA,
    TEXT,
    build_schema,
)
from lendwheel.sources.validation import separated
from lendwheel.storage.keyed import KeyedTable
from lendwheel.storage.scratch import create_scratch_dir
from lendwheel.storage.stored import StoredTable
from lendwheel.streaming.ledger import RunningTotals
from lendwheel.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    Pacing,
    run_stream,
    read_table_stream,
)

MONTHLY_SALES_SCHEMA = build_schema(
    year_month=TEXT,
    country=TEXT,
    total_orders=LONG,
    total_units=LONG,
    total_revenue=DOUBLE,
    total_profit=DOUBLE,
)
_AMOUNT_COLUMNS = ("order_qty", "revenue", "net_revenue")
# The minimal state needed to retract an order later.
_STATE_COLUMNS = (
    "order_id",
    "order_date",
    "country",
    *_AMOUNT_COLUMNS,
    *LINE_ORDER_COLUMNS,
)


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain orders, units, revenue and profit per month and country in ``live_monthly_sales``.

    Only an order's latest valid line counts, so a correction retracts it from its previous month
    and country. Invalid lines are written to ``live_monthly_sales_quarantine`` with a reason.
    """
    output_dir = output_dir or create_scratch_dir(spark, "monthly-sales")
    open_table = partial(StoredTable, spark, output_dir, sole_writer=True)
    output_table = open_table("live_monthly_sales", MONTHLY_SALES_SCHEMA)
    quarantine_table = KeyedTable(
        open_table("live_monthly_sales_quarantine"), ["line_id"], ["received_at"]
    )
    orders_table = KeyedTable(
        open_table("live_monthly_sales_orders"), ["order_id"], LINE_ORDER_COLUMNS
    )
    year_month = month_prefix(F.col("order_date").cast(TEXT))
    group_cols = {"year_month": year_month, "country": F.col("country")}
    running_totals = RunningTotals(
        open_table("live_monthly_sales_ledger"), group_cols, _AMOUNT_COLUMNS
    )
    feed_df = read_table_stream(spark, data_dir, "order_feed", pacing)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with separated(batch_df, ORDER_FEED_SCHEMA) as (valid_df, invalid_df):
            quarantine_table.put(invalid_df, label)
            with orders_table.merging(valid_df, label) as changes:
                output_table.replace(
                    _figures(running_totals.post(changes, label)), label
                )

    parsed_df = parse_order_lines(feed_df).select(*_STATE_COLUMNS, "csv_line", "fault")
    run_stream(parsed_df, output_dir, "live_monthly_sales", pacing, process_batch)
    return output_table.read()


def _figures(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        "year_month",
        "country",
        F.col("rows").alias("total_orders"),
        F.col("order_qty").cast(LONG).alias("total_units"),
        round_half_away("revenue", 2).alias("total_revenue"),
        round_half_away("net_revenue", 2).alias("total_profit"),
    )
