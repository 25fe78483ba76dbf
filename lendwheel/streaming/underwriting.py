"""Streaming jobs that underwrite credit requests as they arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.functions.dates import to_utc_date
from lendwheel.operators.decisions import tier_label
from lendwheel.operators.underwriting import OUTCOME_COLUMNS, decide_requests
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.sources.request_messages import (
    MESSAGE_ORDER_COLUMNS,
    parse_request_messages,
)
from lendwheel.sources.schemas import REQUEST_MESSAGES_SCHEMA
from lendwheel.sources.validation import separated
from lendwheel.storage.keyed import KeyedTable
from lendwheel.storage.scratch import create_scratch_dir
from lendwheel.storage.stored import StoredTable
from lendwheel.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    Pacing,
    run_stream,
    read_table_stream,
)


def live_decisions(
    spark: SparkSession,
    output_dir: str,
    schema: StructType | None = None,
    *,
    sole_writer: bool = False,
) -> KeyedTable:
    """Return the table maintained by ``stream_underwriting``."""
    table = StoredTable(
        spark, output_dir, "live_decisions", schema, sole_writer=sole_writer
    )
    return KeyedTable(table, ["request_id"], MESSAGE_ORDER_COLUMNS, keep_first=True)


def stream_underwriting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
    pacing: Pacing = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Underwrite incoming dealer messages, maintaining one row per request in ``live_decisions``.

    Only a request's first valid message is used, even if it is resent with changes. Invalid
    messages are written to ``live_decisions_quarantine`` with a reason.
    """
    output_dir = output_dir or create_scratch_dir(spark, "live-decisions")
    messages_df = read_table_stream(spark, data_dir, "request_messages", pacing)
    output_cols = ["request_id", *OUTCOME_COLUMNS, *MESSAGE_ORDER_COLUMNS]
    decisions_df = decide_requests(
        parse_request_messages(messages_df, policy.default_term), policy, as_of
    )
    schema = decisions_df.select(*output_cols).schema.toNullable()
    decisions_table = live_decisions(spark, output_dir, schema, sole_writer=True)
    quarantine_store = StoredTable(
        spark, output_dir, "live_decisions_quarantine", sole_writer=True
    )
    quarantine_table = KeyedTable(quarantine_store, ["message_id"], ["received_at"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with separated(batch_df, REQUEST_MESSAGES_SCHEMA) as (valid_df, invalid_df):
            quarantine_table.put(invalid_df, label)
            decisions_table.merge(valid_df, label)

    stream_df = decisions_df.select(*output_cols, "payload", "fault")
    run_stream(stream_df, output_dir, "live_decisions", pacing, process_batch)
    return decisions_table.read().select("request_id", *OUTCOME_COLUMNS, "message_id")


def stream_daily_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
    pacing: Pacing = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain request count, approved volume and average rate per UTC day, tier and decision.

    There is no watermark because late requests must still count toward their submission day. State
    grows by only a few rows per day, and each batch overwrites ``daily_decisions`` with all of it.
    """
    output_dir = output_dir or create_scratch_dir(spark, "daily-decisions")
    submitted_day = to_utc_date("submitted_at").alias("submitted_day")
    daily_df = (
        decide_requests(
            read_table_stream(spark, data_dir, "credit_requests", pacing), policy, as_of
        )
        .groupBy(submitted_day, tier_label().alias("tier"), "decision")
        .agg(
            F.count("*").alias("requests"),
            sum_or_zero("approved_amount").alias("approved_total"),
            F.avg("rate").alias("avg_rate"),
        )
    )
    output_table = StoredTable(
        spark, output_dir, "daily_decisions", daily_df.schema, sole_writer=True
    )

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        # Write replayed batches too: Spark only commits its state when the batch is consumed.
        output_table.replace(batch_df)

    run_stream(
        daily_df,
        output_dir,
        "daily_decisions",
        pacing,
        process_batch,
        output_mode="complete",
    )
    return output_table.read()
