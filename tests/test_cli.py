import json
from datetime import date

import pytest

from lendwheel import cli
from lendwheel.catalog import discover_runnables
from lendwheel.storage.stored import StoredTable
from tests.support import append_input_files, order, request


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_accepts_policy_file_and_as_of_date(spark, tmp_path, output_dir):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"base_rate": 0.07}))
    io_args = [
        "--input",
        append_input_files(tmp_path, credit_requests=[request(1)]),
        "--output",
        output_dir,
    ]

    cli.main(
        [
            "underwrite_requests",
            *io_args,
            "--policy",
            str(policy_path),
            "--as-of",
            "2026-03-01",
        ]
    )

    (decision,) = StoredTable(spark, output_dir, "decisions").read().collect()
    assert (decision.rate, decision.decision_date) == (0.08, date(2026, 3, 1))


def test_query_prints_and_writes_result(tmp_path, output_dir, capsys):
    io_args = [
        "--input",
        append_input_files(tmp_path, bike_orders=[order("A")]),
        "--output",
        output_dir,
    ]

    cli.main(["order_countries", *io_args, "--format", "csv"])

    assert "Norland" in capsys.readouterr().out
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == [
        "country\nNorland\n"
    ]


def test_query_accepts_threshold_options(tmp_path, capsys):
    data_dir = append_input_files(
        tmp_path, bike_orders=[order("QUICK"), order("SLOW", days_to_ship=5)]
    )
    cli.main(["fast_shipments", "--input", data_dir, "--max-days", "4"])
    stdout = capsys.readouterr().out
    assert "QUICK" in stdout and "SLOW" not in stdout


def test_query_accepts_as_of_date(tmp_path, capsys):
    data_dir = append_input_files(tmp_path, credit_requests=[request(1)])
    cli.main(["price_requests", "--input", data_dir, "--as-of", "2026-03-01"])
    assert "|0.065|" in capsys.readouterr().out


def test_sql_command_queries_input_tables(tmp_path, capsys):
    data_dir = append_input_files(tmp_path, bike_orders=[order("A"), order("B")])
    cli.main(["sql", "SELECT sum(revenue) FROM bike_orders", "--input", data_dir])
    assert "200.0" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="applications"):
        cli.main(["sql", "SELECT * FROM applications", "--input", data_dir])


def test_exports_full_results_as_parquet_directories(spark, tmp_path, output_dir):
    data_dir = append_input_files(tmp_path, bike_orders=[order("A"), order("B")])
    (script := tmp_path / "script.sql").write_text("SELECT 1; SELECT * FROM sales;")
    StoredTable(spark, data_dir, "numbers").replace(spark.range(2))

    cli.main(
        ["sql", "SELECT * FROM sales", "--input", data_dir, "--export", output_dir]
    )
    cli.main(
        ["show", "numbers", "--output", data_dir, "--export", output_dir, "--rows", "1"]
    )
    cli.main(
        [
            "sql_script_run",
            "--script",
            str(script),
            "--input",
            data_dir,
            "--output",
            output_dir,
        ]
    )

    for name in ("result", "numbers", "statement_2"):
        assert spark.read.parquet(f"{output_dir}/{name}").count() == 2


def test_rate_sheet_accepts_terms_option(tmp_path, capsys):
    cli.main(
        [
            "rate_sheet",
            "--input",
            append_input_files(tmp_path, policy_scenarios=[]),
            "--terms",
            "24",
            "84",
        ]
    )
    assert "|rate_24|rate_84|" in capsys.readouterr().out


def test_superseded_command_lists_replaced_writes(spark, output_dir, capsys):
    table = StoredTable(spark, output_dir, "numbers")
    for label in ("old", "new"):
        table.replace(spark.range(1), label)
    cli.main(["superseded", "--output", output_dir])
    assert capsys.readouterr().out == f"{output_dir}/numbers/00000001-full-old\n"


def test_reports_missing_input_table(tmp_path):
    with pytest.raises(SystemExit, match="no table bike_orders"):
        cli.main(["top_customers", "--input", str(tmp_path)])


def test_stream_processes_available_input(tmp_path, output_dir, capsys):
    io_args = [
        "--input",
        append_input_files(tmp_path, credit_requests=[request(1)]),
        "--output",
        output_dir,
    ]
    cli.main(["stream_daily_decisions", *io_args, "--max-files", "1"])
    assert "Super Prime|APPROVE" in capsys.readouterr().out


def test_show_command_applies_where_filter(tmp_path, output_dir, capsys):
    data_dir = append_input_files(
        tmp_path, credit_requests=[request(1), request(2, credit_score=400)]
    )
    cli.main(
        [
            "underwrite_requests",
            "--input",
            data_dir,
            "--output",
            output_dir,
            "--show",
            "0",
        ]
    )

    cli.main(["show", "decisions", "--output", output_dir, "--where", "request_id = 2"])

    stdout = capsys.readouterr().out
    assert "LOW_SCORE" in stdout and "APPROVE" not in stdout
    with pytest.raises(SystemExit, match="--where.*request_number"):
        cli.main(
            [
                "show",
                "decisions",
                "--output",
                output_dir,
                "--where",
                "request_number = 2",
            ]
        )


def test_memo_command_prints_memo_lines(tmp_path, output_dir, capsys):
    data_dir = append_input_files(tmp_path, credit_requests=[request(1)])
    cli.main(
        ["credit_memos", "--input", data_dir, "--output", output_dir, "--show", "0"]
    )

    cli.main(["memo", "1", "--output", output_dir])

    assert "Decision: APPROVE" in capsys.readouterr().out.splitlines()
    with pytest.raises(SystemExit, match="request 2 is not in credit_memos"):
        cli.main(["memo", "2", "--output", output_dir])


def test_reports_missing_stored_table(output_dir):
    with pytest.raises(SystemExit, match="no table watchlist"):
        cli.main(["show", "watchlist", "--output", output_dir])


def test_reports_invalid_policy_file(tmp_path, capsys):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"base_rat": 0.07}))
    with pytest.raises(SystemExit):
        cli.main(
            [
                "credit_memos",
                "--input",
                "in",
                "--output",
                "out",
                "--policy",
                str(policy_path),
            ]
        )
    assert "base_rat" in capsys.readouterr().err


def test_reports_missing_input_directory(tmp_path):
    with pytest.raises(SystemExit, match="no input folder"):
        cli.main(["top_customers", "--input", str(tmp_path / "absent")])


def test_help_lists_all_runnables(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert discover_runnables().keys() <= set(capsys.readouterr().out.split())
