"""Test that streaming results match batch results regardless of batching, order or restarts."""

import random
import threading
import time

import pytest

from lendwheel.sources.tables import read_table, table_path
from lendwheel.statements import load_statement, get_query_sql
from lendwheel.storage.files import write_files
from lendwheel.storage.stored import StoredTable
from lendwheel.streaming.runner import Pacing
from lendwheel.streaming.sales import stream_monthly_sales
from lendwheel.streaming.servicing import (
    stream_delinquency_watchlist,
    stream_portfolio_status,
)
from lendwheel.streaming.underwriting import stream_daily_decisions, stream_underwriting
from tests.by_hand import first_valid_requests
from tests.support import (
    application,
    assert_same_rows,
    csv_line,
    append_input_files,
    make_feed_line,
    make_input_df,
    records,
    request,
    run_sql,
    stopping_at,
    read_table_rows,
    update,
)

ONE_FILE_PER_BATCH = Pacing(max_files=1)


def test_each_request_is_decided_once_from_first_valid_message(
    spark, large_data, tmp_path, output_dir
):
    messages = read_table_rows(large_data, "request_messages")
    random.Random(11).shuffle(messages)
    data_dir = append_input_files(tmp_path / "stream", request_messages=messages[0::3])
    stream_underwriting(spark, data_dir, output_dir)
    append_input_files(data_dir, request_messages=messages[1::3])
    with stopping_at("live_decisions"):
        stream_underwriting(spark, data_dir, output_dir)
    append_input_files(data_dir, request_messages=messages[2::3])

    decisions = records(stream_underwriting(spark, data_dir, output_dir))

    requests = first_valid_requests(messages)
    message_id_by_request = {
        row["request_id"]: message_id for message_id, row in requests.items()
    }
    batch_dir = append_input_files(
        tmp_path / "batch", credit_requests=requests.values(), policy_scenarios=[]
    )
    expected = run_sql(batch_dir, load_statement("underwrite_requests"))
    assert_same_rows(
        decisions,
        [
            row | {"message_id": message_id_by_request[row["request_id"]]}
            for row in expected
        ],
    )
    quarantine_df = StoredTable(spark, output_dir, "live_decisions_quarantine").read()
    assert sorted(row.message_id for row in quarantine_df.collect()) == sorted(
        row["message_id"] for row in messages if not first_valid_requests([row])
    )


def test_corrections_retract_extreme_values(spark, tmp_path, output_dir):
    # The extreme amounts and the malformed line are synthetic test data.
    initial_lines = [
        csv_line("A", revenue="0.10"),
        csv_line("B", revenue="7" * 40),
        csv_line("C", revenue="3" * 25),
        csv_line("D", order_date="2023-06-01"),
    ]
    correction_lines = [
        csv_line("B", revenue="0.20"),
        csv_line("C", revenue=None),
        csv_line("D"),
        "broken",
    ]
    for start_id, lines in ((0, initial_lines), (10, correction_lines)):
        feed = [
            make_feed_line(*numbered_line)
            for numbered_line in enumerate(lines, start_id)
        ]
        monthly_df = stream_monthly_sales(
            spark, append_input_files(tmp_path, order_feed=feed), output_dir
        )

    assert monthly_df.collect() == [("2024-01", "Norland", 4, 4, 100.3, 160.0)]
    quarantine_df = StoredTable(
        spark, output_dir, "live_monthly_sales_quarantine"
    ).read()
    assert quarantine_df.select("line_id", "reason").collect() == [(13, "FIELD_COUNT")]


def test_watchlist_inserts_updates_and_deletes_loan(spark, tmp_path, output_dir):
    append_input_files(
        tmp_path, applications=[application(1), application(1, credit_score=610)]
    )

    def process_updates(*updates):
        data_dir = append_input_files(tmp_path, loan_updates=updates)
        watchlist = stream_delinquency_watchlist(spark, data_dir, output_dir).collect()
        return [
            (row.delinquent_since.month, row.report_date.month, row.credit_score)
            for row in watchlist
        ]

    delinquent = {"days_past_due": 45}
    assert process_updates(
        update(1, 1, 1, **delinquent), update(2, 1, 4, **delinquent)
    ) == [(1, 4, 610)]
    assert process_updates(update(3, 1, 2)) == [(4, 4, 610)]
    assert process_updates(update(4, 1, 2, status="Default")) == [(1, 4, 610)]
    assert process_updates(update(5, 1, 5)) == []


@pytest.mark.parametrize(
    ("job", "table"),
    [(stream_underwriting, "request_messages"), (stream_monthly_sales, "order_feed")],
)
def test_empty_source_dir_produces_empty_table(spark, tmp_path, job, table):
    (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_stream_reads_csv_and_json_sources(spark, small_data, tmp_path, file_format):
    source_dir = table_path(str(tmp_path), "credit_requests", file_format)
    write_files(
        read_table(spark, small_data, "credit_requests"), source_dir, file_format
    )
    expected = run_sql(small_data, get_query_sql(stream_daily_decisions))
    assert_same_rows(records(stream_daily_decisions(spark, str(tmp_path))), expected)


def test_interval_trigger_keeps_processing_new_files(spark, tmp_path, output_dir):
    data_dir = append_input_files(tmp_path / "data", credit_requests=[request(1)])
    table = StoredTable(spark, output_dir, "daily_decisions")
    options = {"output_dir": output_dir, "pacing": Pacing(interval="1 second")}
    job_thread = threading.Thread(
        target=stream_daily_decisions, args=(spark, data_dir), kwargs=options
    )

    def wait_for_request_count(expected_count):
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().first().requests == expected_count):
            assert time.monotonic() < deadline and job_thread.is_alive()
            time.sleep(0.2)

    job_thread.start()
    try:
        wait_for_request_count(1)
        make_input_df(spark, "credit_requests", [request(2)]).write.mode(
            "append"
        ).parquet(table_path(data_dir, "credit_requests"))
        wait_for_request_count(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
