from lendwheel.jobs.loading import order_files_round_trip
from lendwheel.jobs.merging import merge_loan_updates
from lendwheel.jobs.underwriting import credit_memos, review_memos
from lendwheel.outputs import find_memo, read_output
from lendwheel.storage.files import FILE_FORMATS
from tests.support import append_input_files, loan, order, records, request, update


def test_read_output_returns_only_current_rows_of_upserted_table(
    spark, tmp_path, output_dir
):
    data_dir = append_input_files(
        tmp_path,
        loan_performance=[loan(1, 1), loan(2, 2)],
        loan_updates=[update(1, 1, 3, status="Late")],
    )
    merge_loan_updates(spark, data_dir, output_dir)
    snapshot = read_output(spark, output_dir, "loan_snapshot")
    assert sorted(snapshot.select("loan_id", "status").collect()) == [
        (1, "Late"),
        (2, "Current"),
    ]


def test_read_output_supports_each_export_format(spark, tmp_path, output_dir):
    order_files_round_trip(
        spark, append_input_files(tmp_path, bike_orders=[order("A")]), output_dir
    )
    for file_format in FILE_FORMATS:
        assert records(read_output(spark, output_dir, f"orders_{file_format}")) == [
            order("A")
        ]


def test_find_memo_looks_up_by_request_id(spark, tmp_path, output_dir):
    data_dir = append_input_files(
        tmp_path, credit_requests=[request(1), request(2, credit_score=400)]
    )
    credit_memos(spark, data_dir, output_dir)
    review_memos(spark, data_dir, output_dir)

    assert "Decision: APPROVE" in find_memo(spark, output_dir, 1)
    assert "DECLINE_SCORE" in find_memo(spark, output_dir, 2, "review_memos")
    assert find_memo(spark, output_dir, 1, "review_memos") is None
