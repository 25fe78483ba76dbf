"""Tests for scan volume, shuffles and data skew, which job results alone would not reveal."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lendwheel.jobs import reports, underwriting
from lendwheel.operators import audits, loan_book
from lendwheel.plans import portfolio, sales
from lendwheel.plans.underwriting import decision_audit_sample
from lendwheel.relational import joins
from lendwheel.relational.key_filter import KeyFilter
from lendwheel.sources.schemas import LONG, build_schema
from lendwheel.sources.tables import read_loan_book, read_table
from lendwheel.storage import stored
from lendwheel.storage.filesystem import Location
from lendwheel.storage.keyed import KeyedTable
from lendwheel.streaming.runner import Pacing
from lendwheel.streaming.servicing import stream_portfolio_status
from tests.support import (
    application,
    append_input_files,
    largest_partition_share,
    loan,
    get_query_plan,
    settings,
    update,
)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def write_skewed_tables(data_dir, hot_row_count, step):
    """Write one file per table, giving one hot key ``hot_row_count`` rows spaced ``step`` apart."""
    applications = [
        application(0, loan_amount=1.0 + i * step) for i in range(hot_row_count)
    ]
    loans = [loan(i * step, 0, status="Default") for i in range(hot_row_count)]
    return append_input_files(
        data_dir,
        applications=applications
        + [application(i, ltv_ratio=0.5) for i in range(1, 100)],
        loan_performance=loans + [loan(-i, i) for i in range(1, 100)],
    )


def count_scanned_rows(df):
    """Return the number of rows read by the Parquet scans in the executed plan."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("step", [0, 1], ids=["identical rows", "distinct rows"])
def test_join_spreads_hot_key_from_single_file_inputs_across_partitions(
    spark, tmp_path, step
):
    tables = read_loan_book(spark, write_skewed_tables(tmp_path, 5_000, step))
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = loan_book.funded_loans(*tables)
        assert joined_df.count() == 5_000**2 + 99
        assert largest_partition_share(joined_df) < 0.1


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (portfolio.delinquent_loans, "days_past_due"),
        (portfolio.above_average_ltv, "ltv_ratio"),
        (portfolio.ltv_default_report, "ltv_ratio"),
    ],
)
def test_filters_are_pushed_down_to_every_scan_in_skewed_join(
    spark, tmp_path, query, column
):
    plan = get_query_plan(
        query(spark, write_skewed_tables(tmp_path, 5_000, 1)), "formatted"
    )
    pushed_filters = re.findall(rf"(.*)\nReadSchema: .*{column}", plan)
    assert "_lane" in plan
    assert [column in filters for filters in pushed_filters] == [True, True]


def test_logs_when_hot_key_limit_is_exceeded(spark, monkeypatch, caplog):
    monkeypatch.setattr(joins, "HOT_KEYS_PER_PARTITION", 1)
    joins.HotKeys.of(
        spark.range(100_000).select((F.col("id") % 10).alias("key")), ["key"]
    )
    assert "only 8 values of key are split" in caplog.text


@pytest.mark.parametrize("key", ["id", "concat('WEB-', id)"])
def test_lookup_of_old_and_new_keys_scans_small_fraction_of_table(
    spark, output_dir, key
):
    table = KeyedTable(
        stored.StoredTable(spark, output_dir, "state"), ["key"], ["version"]
    )
    df = spark.range(4_000_000).selectExpr(f"{key} AS key", "id AS version")
    table.start_from(
        df.filter("version < 2000000").repartition(8), build_schema(version=LONG)
    )
    table.put(df.filter("version >= 2000000"))

    keys_df = df.filter("version IN (1000001, 3999998)").select("key")
    with settings(spark, CLUSTER_LIKE_CONF):
        matched_df = table.read(KeyFilter(keys_df))
        assert len(matched_df.collect()) == 2
    assert 0 < count_scanned_rows(matched_df) < 100_000


def test_directory_listings_do_not_grow_with_micro_batch_count(spark, tmp_path):
    def count_listings(num_batches):
        data_dir = append_input_files(
            tmp_path / f"in-{num_batches}", loan_performance=[loan(1, 1)]
        )
        for month in range(1, num_batches + 1):
            append_input_files(data_dir, loan_updates=[update(month, 1, month)])
        with mock.patch.object(
            Location, "entries", autospec=True, side_effect=Location.entries
        ) as spy:
            stream_portfolio_status(
                spark, data_dir, f"{data_dir}/out", Pacing(max_files=1)
            )
        return spy.call_count

    assert count_listings(3) == count_listings(1)


@pytest.mark.parametrize(
    ("run", "table", "on_whole_rows"),
    [
        (
            reports.sales_report_run,
            "bike_orders",
            "tallies running_revenue order_vs_country_average fast_shipments top_customers",
        ),
        (
            reports.portfolio_report_run,
            "applications",
            "tallies loan_rank_in_tier high_risk_applications delinquent_loans above_average_ltv",
        ),
        (reports.portfolio_findings_run, "applications", "tallies rate_outliers"),
        (underwriting.manual_review_run, "credit_requests", ""),
    ],
)
def test_only_pre_aggregates_and_row_level_reports_scan_input(
    spark, small_data, output_dir, run, table, on_whole_rows
):
    outputs_scanning_input = []

    def record_scan(df, path="tallies/", *_):
        if any(f"{table}." in input_file for input_file in df.inputFiles()):
            outputs_scanning_input.append(path.split("/")[-2])
        return mock.DEFAULT

    with (
        mock.patch.object(
            stored, "write_files", wraps=stored.write_files, side_effect=record_scan
        ),
        mock.patch.object(
            reports, "materialize", wraps=reports.materialize, side_effect=record_scan
        ),
    ):
        record_scan(run(spark, small_data, output_dir), "result/")
    assert sorted(outputs_scanning_input) == sorted(on_whole_rows.split())


def test_audit_sample_does_not_recompute_decisions(spark, small_data):
    assert "credit_score" not in get_query_plan(
        decision_audit_sample(spark, small_data)
    )


def test_full_rows_are_shuffled_only_for_violating_keys(spark, small_data):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_query_plan(
            audits.find_key_violations(
                read_table(spark, small_data, "applications"), ["state"]
            )
        )
    assert "Exchange hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]
    assert "BroadcastHashJoin" in plan


def test_running_revenue_stays_sorted_when_total_columns_are_pruned(spark, small_data):
    rows = (
        sales.running_revenue(spark, small_data)
        .select("order_date", "order_id")
        .collect()
    )
    assert rows == sorted(rows, key=lambda row: (row.order_date is not None, *row))
