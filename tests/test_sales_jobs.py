"""Customer, profit, backlog, SQL script and export tests with hand-calculated expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from lendwheel.jobs.customers import build_customer_master
from lendwheel.jobs.loading import order_files_round_trip
from lendwheel.jobs.scripts import StatementError, split_statements, sql_script_run
from lendwheel.operators.sales_movements import profit_bridge, shipping_backlog
from lendwheel.outputs import read_output, list_superseded_folders
from lendwheel.storage.exports import export
from lendwheel.storage.files import FILE_FORMATS
from tests.support import append_input_files, make_input_df, order


def test_customer_master_merges_name_variants_but_is_accent_sensitive(
    spark, tmp_path, output_dir
):
    composed, decomposed = "Zoë Li", " ZOË \tＬi"
    customers = {
        "W-10": (decomposed, None),
        "W-2": (composed, " "),
        "W-3": (composed, " "),
        "W-4": ("zoe li", None),
        "W-5": ("Zoe Li", None),
        "W-6": (" ", "Norland"),
        "W-7": (None, None),
    }
    orders = [
        order(order_id, customer_name=name, country=country)
        for order_id, (name, country) in customers.items()
    ]
    data_dir = append_input_files(tmp_path, bike_orders=orders)
    for _ in range(2):
        assert sorted(build_customer_master(spark, data_dir, output_dir).collect()) == [
            ("W-10", composed, " ", 2, 3, 300),
            ("W-4", "zoe li", None, 2, 2, 200),
        ]
    customer_orders = sorted(
        read_output(spark, output_dir, "customer_orders").collect()
    )
    assert [customer_key for _, customer_key in customer_orders] == ["W-10"] * 3 + [
        "W-4"
    ] * 2
    missing_name_df = read_output(spark, output_dir, "nameless_orders")
    assert sorted(missing_name_df.collect()) == [("W-6",), ("W-7",)]


def test_profit_bridge_requires_consecutive_years(spark):
    sales = [
        (2020, "X", 1, 1),
        (2022, "X", 10, 100),
        (2022, "Old", 10, 300),
        (2023, "X", 20, 260),
    ]
    sales += [(2023, "New", 10, 500), (2023, "New", None, 9), (2024, "X", 0, 5)]
    orders = [
        order(
            "A",
            order_date=f"{year}-06-01",
            model=model,
            order_qty=units,
            net_revenue=profit,
        )
        for year, model, units, profit in sales
    ]
    bridge_rows = profit_bridge(make_input_df(spark, "bike_orders", orders)).collect()
    assert bridge_rows == [("Norland", 2023, 400, 200, 100, 60, 760)]


def test_order_is_overdue_after_three_days_open(spark):
    ship_dates = [
        None,
        "2024-01-15",
        "2024-01-17",
        "2024-01-18",
        "2024-01-19",
        "2024-01-14",
        "soon",
    ]
    backlog_df = shipping_backlog(
        make_input_df(
            spark, "bike_orders", [order("A", ship_date=d) for d in ship_dates]
        )
    )
    assert sorted(row[1:] for row in backlog_df.collect()) == [
        (date(2024, 1, 15), 5, 1, 4, 0, 400),
        (date(2024, 1, 17), 0, 1, 3, 0, 300),
        (date(2024, 1, 18), 0, 1, 2, 2, 200),
        (date(2024, 1, 19), 0, 1, 1, 1, 100),
    ]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"SELECT 'a;\';', " + "\"b;\", r'\\' AS `c;`",
        "/* x; /* y; */ ' */ SELECT 2 -- z;\n+ 1",
    ]
    assert split_statements(";\n;".join([*statements, "-- the end;"])) == statements


def test_script_failure_identifies_statement_and_keeps_earlier_results(
    spark, tmp_path, output_dir
):
    data_dir = append_input_files(tmp_path, bike_orders=[order("A"), order("B")])
    script = "SELECT order_id FROM sales; SELECT revenue FROM sales WHERE false"
    for _ in range(2):
        summary_df = sql_script_run(spark, data_dir, output_dir, script, "csv")
        assert summary_df.collect() == [(1, 2, 1, 0), (2, 0, 1, 0)]
    with pytest.raises(StatementError, match="statement 3"):
        sql_script_run(
            spark,
            data_dir,
            output_dir,
            f"{script}; SELECT 1 / 0 AS x FROM sales",
            "csv",
        )
    assert spark.read.csv(f"{output_dir}/statement_1", header=True).count() == 2


def test_external_readers_see_no_duplicates_after_export_rerun(
    spark, tmp_path, output_dir
):
    data_dir = append_input_files(tmp_path, bike_orders=[order("A"), order("B")])
    for _ in range(2):
        order_files_round_trip(spark, data_dir, output_dir)
    assert len(pq.read_table(f"{output_dir}/orders_parquet")) == 2
    for file_format in FILE_FORMATS:
        export_dir = f"{output_dir}/orders_{file_format}"
        assert spark.read.load(export_dir, file_format, header=True).count() == 2
    assert len(list_superseded_folders(spark, output_dir)) == len(FILE_FORMATS)


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        export(spark.range(1), str(tmp_path), "notes")
