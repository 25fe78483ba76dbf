"""Test batch job outputs, and that failures and reruns neither lose nor duplicate rows."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from lendwheel.jobs import loading, merging, reports, underwriting
from lendwheel.operators.servicing import get_statuses_as_of
from lendwheel.policy import STANDARD_POLICY
from lendwheel.statements import load_statement, get_query_sql
from lendwheel.storage.stored import StoredTable
from tests.by_hand import first_valid_requests
from tests.support import (
    application,
    assert_same_rows,
    csv_line,
    append_input_files,
    make_feed_line,
    loan,
    message,
    order,
    records,
    run_sql,
    stopping_at,
    read_table_rows,
    update,
)


def stored(spark, output_dir, name, *columns):
    df = StoredTable(spark, output_dir, name).read()
    return sorted(df.select(*columns).collect()) if columns else records(df)


def count_table_writes(output_dir):
    return {
        table.name: len(list(table.iterdir())) for table in Path(output_dir).iterdir()
    }


@pytest.mark.parametrize(
    ("job", "table", "sound_writes"),
    [
        (loading.load_order_table, "orders", 0),
        (loading.load_order_table, "order_quarantine", 0),
        (loading.load_portfolio_tables, "applications_bad_dates", 0),
        (loading.order_files_round_trip, "orders_json", 0),
        (merging.upsert_order_feed, "order_book", 0),
        (merging.upsert_order_feed, "order_book", 1),
        (merging.merge_loan_updates, "loan_snapshot", 1),
        (merging.loan_status_periods, "loan_status_periods", 0),
        (underwriting.underwrite_requests, "decisions", 0),
        (underwriting.manual_review_run, "review_queue", 0),
    ],
)
def test_rerun_after_failure_is_idempotent(
    spark, small_data, output_dir, job, table, sound_writes
):
    with stopping_at(table, sound_writes):
        job(spark, small_data, output_dir)
    expected = run_sql(small_data, get_query_sql(job))
    for _ in range(2):
        assert_same_rows(records(job(spark, small_data, output_dir)), expected)


def test_every_line_is_stored_or_quarantined_once(spark, tmp_path, output_dir):
    # The malformed line is synthetic test data.
    lines = [
        make_feed_line(1, csv_line("A", revenue=1), at=9),
        make_feed_line(2, csv_line("A", revenue="oops"), at=1),
        make_feed_line(3, csv_line("A", revenue=3), at=2),
        make_feed_line(4, csv_line("A", revenue=4), at=2),
    ]
    loading.load_order_table(
        spark, append_input_files(tmp_path, order_feed=lines), output_dir
    )
    next_batch = [
        make_feed_line(15, csv_line("a", revenue=5)),
        make_feed_line(16, csv_line("A", revenue=6)),
    ]
    orders = loading.load_order_table(
        spark, append_input_files(tmp_path, order_feed=next_batch), output_dir
    )

    assert sorted(orders.select("order_id", "revenue").collect()) == [
        ("A", 3),
        ("a", 5),
    ]
    assert stored(spark, output_dir, "order_quarantine", "line_id", "reason") == [
        (1, "DUPLICATE_KEY"),
        (2, "BAD_VALUE:revenue"),
        (4, "DUPLICATE_KEY"),
        (16, "DUPLICATE_KEY"),
    ]


def test_every_message_is_routed_to_exactly_one_table(spark, large_data, output_dir):
    with stopping_at("request_repeats"):
        loading.load_request_messages(spark, large_data, output_dir)
    requests = loading.load_request_messages(spark, large_data, output_dir)

    messages = read_table_rows(large_data, "request_messages")
    assert_same_rows(records(requests), list(first_valid_requests(messages).values()))
    tables = ("requests", "request_repeats", "message_quarantine")
    stored_ids = [
        row[0]
        for name in tables
        for row in stored(spark, output_dir, name, "message_id")
    ]
    assert sorted(stored_ids) == sorted(row["message_id"] for row in messages)


def test_deduplication_keeps_first_valid_message_per_request(spark, tmp_path):
    scores = ["unknown", 700, 650]
    payloads = [
        json.dumps({"request_id": 1, "credit_score": score}) for score in scores
    ]
    data_dir = append_input_files(
        tmp_path,
        request_messages=[
            message(*id_and_payload) for id_and_payload in enumerate(payloads)
        ],
    )
    requests = loading.load_request_messages(spark, data_dir).collect()
    assert [row.credit_score for row in requests] == [700]


def test_unparsable_dates_and_previews_are_stored(spark, tmp_path, output_dir):
    dates = ["2024-02-30", "", None, *["2024-02-29"] * 5]
    data_dir = append_input_files(
        tmp_path,
        applications=[
            application(i, application_date=text) for i, text in enumerate(dates)
        ],
        loan_performance=[loan(9, 1, funded_date=" 2024-01-01")],
    )
    loading.load_portfolio_tables(spark, data_dir, output_dir)

    assert stored(spark, output_dir, "applications_bad_dates", "*") == [
        (0, "2024-02-30"),
        (1, ""),
    ]
    assert stored(spark, output_dir, "loan_performance_bad_dates", "*") == [
        (9, " 2024-01-01")
    ]
    assert len(stored(spark, output_dir, "applications_preview")) == 5


@pytest.mark.parametrize(
    ("job", "start", "feed"),
    [
        (merging.upsert_order_feed, "bike_orders", "order_feed"),
        (merging.merge_loan_updates, "loan_performance", "loan_updates"),
    ],
)
def test_incremental_merge_matches_full_merge(
    spark, medium_data, tmp_path, job, start, feed
):
    append_input_files(tmp_path / "0", **{start: read_table_rows(medium_data, start)})
    for batch in range(3):
        data_dir = append_input_files(
            tmp_path / str(batch),
            **{feed: read_table_rows(medium_data, feed)[batch::3]}
        )
        merged = job(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(records(merged), run_sql(medium_data, get_query_sql(job)))


@pytest.mark.parametrize(
    ("run", "summary", "tables"),
    [
        (reports.sales_report_run, "sales_control_totals", 12),
        (reports.portfolio_report_run, "portfolio_control_totals", 15),
        (reports.portfolio_findings_run, "key_findings", 10),
        (reports.decision_report_run, "tier_decision_summary", 6),
        (reports.rate_box_stats, "rate_box_stats", 1),
    ],
)
def test_each_stored_report_matches_reference_sql(
    spark, small_data, output_dir, run, summary, tables
):
    run(spark, small_data, output_dir)
    names = count_table_writes(output_dir).keys() - {summary}
    assert len(names) == tables
    assert_same_rows(
        stored(spark, output_dir, summary), run_sql(small_data, get_query_sql(run))
    )
    for name in names:
        assert_same_rows(
            stored(spark, output_dir, name), run_sql(small_data, load_statement(name))
        )


def test_status_history_supports_point_in_time_lookup(spark, tmp_path):
    updates = [update(1, 1, 1), update(2, 1, 3, status="Late"), update(3, 2, 3)]
    periods = merging.loan_status_periods(
        spark, append_input_files(tmp_path, loan_updates=updates)
    )

    def collect_statuses(as_of_date):
        return {
            row.loan_id: row.status
            for row in get_statuses_as_of(periods, as_of_date).collect()
        }

    assert collect_statuses(date(2025, 2, 28)) == {1: "Current"}
    assert (
        collect_statuses(date(2025, 3, 1))
        == collect_statuses(date(2030, 1, 1))
        == {1: "Late", 2: "Current"}
    )


def test_restart_writes_only_incomplete_tables(spark, small_data, output_dir):
    with stopping_at("monthly_sales"):
        reports.sales_report_run(spark, small_data, output_dir)
    resumed = records(reports.sales_report_run(spark, small_data, output_dir))

    counts = count_table_writes(output_dir)
    assert counts.pop("monthly_sales") == 2 and set(counts.values()) == {1}
    assert_same_rows(
        resumed, run_sql(small_data, get_query_sql(reports.sales_report_run))
    )

    assert_same_rows(
        records(reports.sales_report_run(spark, small_data, output_dir)), resumed
    )
    assert count_table_writes(output_dir)["top_customers"] == 2


def test_restart_skips_join_for_completed_reports(spark, small_data, output_dir):
    job = reports.portfolio_report_run
    with stopping_at("approval_by_tier"):
        job(spark, small_data, output_dir)
    with mock.patch.object(reports.portfolio, "funded_loans") as mock_join:
        resumed = records(job(spark, small_data, output_dir))

    mock_join.assert_not_called()
    assert_same_rows(resumed, run_sql(small_data, get_query_sql(job)))


def test_restart_recomputes_when_input_changes(spark, tmp_path, output_dir):
    with stopping_at("sales_control_totals"):
        reports.sales_report_run(
            spark, append_input_files(tmp_path, bike_orders=[order("A")]), output_dir
        )
    data_dir = append_input_files(tmp_path, bike_orders=[order("B")])
    totals = records(reports.sales_report_run(spark, data_dir, output_dir))
    assert_same_rows(totals, run_sql(data_dir, get_query_sql(reports.sales_report_run)))


def test_restart_recomputes_when_policy_changes(spark, small_data, output_dir):
    with stopping_at("tier_decision_summary"):
        reports.decision_report_run(spark, small_data, output_dir)
    strict_policy = replace(STANDARD_POLICY, min_score=720)
    summary = reports.decision_report_run(
        spark, small_data, output_dir, strict_policy
    ).collect()
    assert [row.tier for row in summary if row.applications] == ["Super Prime"]


def test_review_queue_has_one_complete_entry_per_reviewed_request(
    spark, small_data, output_dir
):
    result = underwriting.manual_review_run(spark, small_data, output_dir)
    queue = stored(spark, output_dir, "review_queue")
    reviewed_ids = [row.request_id for row in result.collect() if row.recommendation]
    assert sorted(entry["request_id"] for entry in queue) == sorted(reviewed_ids)
    assert {len(entry["checklist"]) for entry in queue} == {6}
    assert len({entry["recommendation"] for entry in queue}) == 5
