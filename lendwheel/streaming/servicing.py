"""Incrementally update portfolio status and the delinquency watchlist from servicer reports."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.operators.loan_book import is_delinquent
from lendwheel.operators.portfolio import summarize_statuses
from lendwheel.operators.servicing import (
    REPORT_KEY,
    UPDATE_ORDER_COLUMNS,
    get_current_delinquencies,
)
from lendwheel.relational.joins import join_lookup
from lendwheel.relational.key_filter import KeyFilter
from lendwheel.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOAN_UPDATES_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from lendwheel.sources.tables import read_table
from lendwheel.storage.keyed import ChangeSet, KeyedTable
from lendwheel.storage.scratch import cached, materialize, create_scratch_dir
from lendwheel.storage.stored import StoredTable
from lendwheel.streaming.ledger import RunningTotals
from lendwheel.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    Pacing,
    run_stream,
    read_table_stream,
)

WATCHLIST_SCHEMA = build_schema(
    loan_id=LONG,
    report_date=DATE,
    status=TEXT,
    days_past_due=INT,
    remaining_balance=DOUBLE,
    delinquent_since=DATE,
    credit_score=INT,
    cured=BOOLEAN,
    revision=LONG,
)


def watchlist(
    spark: SparkSession, output_dir: str, *, sole_writer: bool = False
) -> KeyedTable:
    """Return the table maintained by ``stream_delinquency_watchlist``."""
    table = StoredTable(
        spark, output_dir, "watchlist", WATCHLIST_SCHEMA, sole_writer=sole_writer
    )
    return KeyedTable(table, ["loan_id"], ["revision"], removal_mark="cured")


def stream_portfolio_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain loan count, exposure and portfolio share per status in ``live_status``.

    State is initialized from the loan table. A loan's latest update replaces all of its rows;
    duplicates and older, late-arriving reports are ignored.
    """
    output_dir = output_dir or create_scratch_dir(spark, "portfolio-status")
    open_table = partial(StoredTable, spark, output_dir, sole_writer=True)
    output_table = open_table("live_status")
    loans_table = KeyedTable(
        open_table("live_status_loans"),
        ["loan_id"],
        UPDATE_ORDER_COLUMNS,
        repeated_keys=True,
    )
    running_totals = RunningTotals(
        open_table("live_status_ledger"),
        {"status": F.col("status")},
        ["remaining_balance"],
    )
    state_cols = ["loan_id", "status", "remaining_balance"]

    def publish_summary(changes: ChangeSet, label: str) -> None:
        totals_df = running_totals.post(changes, label).toDF(
            "status", "loan_count", "exposure", "balances"
        )
        output_table.replace(summarize_statuses(totals_df), label)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with loans_table.merging(batch_df, label) as changes:
            publish_summary(changes, label)

    if not loans_table.table.exists():
        loans_df = read_table(spark, data_dir, "loan_performance").select(*state_cols)
        publish_summary(
            ChangeSet(added=loans_df, replaced=loans_df.limit(0)), "opening"
        )
        loans_table.start_from(loans_df, LOAN_UPDATES_SCHEMA)

    stream_df = read_table_stream(spark, data_dir, "loan_updates", pacing)
    run_stream(
        stream_df.select(*state_cols, *UPDATE_ORDER_COLUMNS),
        output_dir,
        "live_status",
        pacing,
        process_batch,
    )
    return output_table.read()


def stream_delinquency_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain a ``watchlist`` of delinquent loans with delinquency start and lowest credit score.

    A late correction can extend or break a delinquency streak, so each loan's report history is
    kept in ``watchlist_reports``. Each batch recomputes only the loans whose entries it can affect.
    """
    output_dir = output_dir or create_scratch_dir(spark, "watchlist")
    reports_store = StoredTable(
        spark, output_dir, "watchlist_reports", sole_writer=True
    )
    reports_table = KeyedTable(reports_store, REPORT_KEY, UPDATE_ORDER_COLUMNS)
    watchlist_table = watchlist(spark, output_dir, sole_writer=True)
    get_scores = cache(
        partial(_get_min_credit_scores, read_table(spark, data_dir, "applications"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        reports_table.merge(batch_df, label)
        with (
            cached(_get_affected_loans(batch_df, watchlist_table)) as affected_df,
            cached(
                get_current_delinquencies(reports_table.read(KeyFilter(affected_df)))
            ) as delinquent_df,
        ):
            revision = F.lit(watchlist_table.table.next_number()).cast(LONG)
            entries_df = _entries(affected_df, delinquent_df, get_scores())
            watchlist_table.put(entries_df.withColumn("revision", revision), label)

    stream_df = read_table_stream(spark, data_dir, "loan_updates", pacing)
    updates_df = stream_df.drop("funded_date", "monthly_payment")
    run_stream(updates_df, output_dir, "watchlist", pacing, process_batch)
    return watchlist_table.read().drop("revision")


def _get_min_credit_scores(applications: DataFrame) -> DataFrame:
    """Materialize each application's lowest score, sorted by ID so batches can skip other IDs."""
    scores_df = applications.groupBy("application_id").agg(
        F.min("credit_score").alias("credit_score")
    )
    return materialize(scores_df.orderBy("application_id"))


def _get_affected_loans(
    updates_df: DataFrame, watchlist_table: KeyedTable
) -> DataFrame:
    """Return the IDs of loans with a delinquent update and of watchlisted loans with any update."""
    watchlisted_df = watchlist_table.read(
        KeyFilter(updates_df.select("loan_id").distinct())
    ).select("loan_id")
    return (
        updates_df.filter(is_delinquent())
        .select("loan_id")
        .union(watchlisted_df)
        .distinct()
    )


def _entries(
    loans_df: DataFrame, delinquent_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Build watchlist entries with credit scores for delinquent loans, and tombstones for the rest."""
    borrower_scores_df = KeyFilter(delinquent_df.select("application_id").distinct())(
        scores_df
    )
    upserts_df = join_lookup(
        delinquent_df, borrower_scores_df, "application_id"
    ).withColumn("cured", F.lit(False))
    tombstones_df = loans_df.join(delinquent_df, "loan_id", "left_anti").withColumn(
        "cured", F.lit(True)
    )
    return upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
