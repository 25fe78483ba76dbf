"""Command-line interface for running jobs and queries and inspecting their output."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lendwheel.catalog import Runnable, discover_runnables
from lendwheel.jobs.scripts import StatementError
from lendwheel.models.default_risk import ModelError
from lendwheel.outputs import find_memo, read_output, list_superseded_folders
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.session import build_session
from lendwheel.sources.tables import MissingColumnsError, register_views
from lendwheel.storage.exports import export
from lendwheel.storage.files import FILE_FORMATS
from lendwheel.storage.filesystem import Location
from lendwheel.streaming.runner import Pacing

_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    MissingColumnsError,
    ModelError,
    StatementError,
)
_NUMERIC_OPTIONS = {
    int: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lendwheel").setLevel(logging.INFO)
    try:
        options.command(options)
    except _USER_ERRORS as error:
        sys.exit(f"lendwheel: {error}")


def _run(options: argparse.Namespace) -> None:
    runnable = options.runnable
    output_dir = options.output_dir
    parameters = inspect.signature(runnable).parameters
    if "pacing" in parameters:
        options.pacing = Pacing(max_files=options.max_files, interval=options.every)

    spark = build_session(f"lendwheel {runnable.__name__}")
    if not Location(spark, options.data_dir).exists():
        raise FileNotFoundError(f"there is no input folder {options.data_dir}")
    result = runnable(
        spark, **{name: getattr(options, name) for name in list(parameters)[1:]}
    )
    if output_dir and "output_dir" not in parameters:
        result = export(result, output_dir, runnable.__name__, options.format)
    if options.show:
        result.show(options.show, truncate=False)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session("lendwheel sql")
    register_views(spark, options.data_dir)
    try:
        result = spark.sql(options.statement)
    except AnalysisException as error:
        sys.exit(f"lendwheel: {error.getMessage()}")
    _output_result(result, "result", options)


def _show(options: argparse.Namespace) -> None:
    df = read_output(build_session("lendwheel show"), options.output_dir, options.table)
    try:
        filtered_df = df.filter(options.where)
    except AnalysisException as error:
        sys.exit(f"lendwheel: --where: {error.getMessage()}")
    _output_result(filtered_df, options.table, options)


def _output_result(rows: DataFrame, name: str, options: argparse.Namespace) -> None:
    if options.export:
        rows = export(rows, options.export, name, options.format)
    rows.show(options.rows, truncate=False)


def _print_memo(options: argparse.Namespace) -> None:
    spark = build_session("lendwheel memo")
    table = "review_memos" if options.review else "credit_memos"
    memo = find_memo(spark, options.output_dir, options.request_id, table)
    if memo is None:
        sys.exit(f"lendwheel: request {options.request_id} is not in {table}")
    print(memo)


def _list_superseded(options: argparse.Namespace) -> None:
    for folder in list_superseded_folders(
        build_session("lendwheel superseded"), options.output_dir
    ):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lendwheel", description="Lending and sales analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME", title="commands")
    _add_utility_commands(subparsers.add_parser)
    for name, runnable in sorted(discover_runnables().items()):
        description = inspect.getdoc(runnable)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), runnable
        )
    return parser


def _add_utility_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    sql = add_parser(
        "sql", help="Run a Spark SQL statement of your own over the input tables."
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--input", dest="data_dir", required=True, help="the data folder")

    show = add_parser("show", help="Print rows of a table that a job has stored.")
    show.set_defaults(command=_show)
    show.add_argument("table", help="the table's name, such as decisions")
    show.add_argument(
        "--where", default="true", help="a SQL condition, such as 'request_id = 7'"
    )

    memo = add_parser("memo", help="Print a request's stored memo.")
    memo.set_defaults(command=_print_memo)
    memo.add_argument("request_id", type=int)
    memo.add_argument(
        "--review", action="store_true", help="the analyst's memo instead"
    )

    superseded = add_parser(
        "superseded", help="List the output folders that no table needs."
    )
    superseded.set_defaults(command=_list_superseded)

    for command in (sql, show):
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print (default 20)"
        )
        command.add_argument(
            "--export", metavar="FOLDER", help="where to write all rows as well"
        )
        command.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    for command in (show, memo, superseded):
        command.add_argument(
            "--output", dest="output_dir", required=True, help="a job's output"
        )


def _add_options(command: argparse.ArgumentParser, runnable: Runnable) -> None:
    parameters = inspect.signature(runnable).parameters
    is_job = "output_dir" in parameters
    add_option = command.add_argument
    command.set_defaults(command=_run, runnable=runnable)
    add_option("--input", dest="data_dir", required=True, help="the data folder")
    add_option(
        "--output",
        dest="output_dir",
        required=is_job,
        help="the folder for stored tables",
    )
    add_option(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default 20)",
    )
    if not is_job:
        add_option(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="how to store the result",
        )
    if "script" in parameters:
        add_option(
            "--script",
            type=_text_file,
            default=parameters["script"].default,
            help="a SQL file",
        )
        add_option(
            "--format", dest="file_format", choices=FILE_FORMATS, default="parquet"
        )
    if "model_dir" in parameters:
        add_option(
            "--model", dest="model_dir", help="the output folder of default_risk_scores"
        )
    if "policy" in parameters:
        add_option(
            "--policy",
            type=_policy_file,
            default=STANDARD_POLICY,
            help="a JSON policy file",
        )
    if "as_of" in parameters:
        add_option(
            "--as-of",
            type=date.fromisoformat,
            default=STANDARD_AS_OF,
            help=f"the decision date (default {STANDARD_AS_OF})",
        )
    if "pacing" in parameters:
        add_option(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as every '5 minutes'",
        )
        add_option("--max-files", type=int, help="the most files in one batch")
    for name, parameter in parameters.items():
        if option_kwargs := _NUMERIC_OPTIONS.get(parameter.annotation):
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            add_option(
                flag, default=default, help=f"(default {default})", **option_kwargs
            )


def _text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _policy_file(path: str) -> Policy:
    try:
        return Policy.from_settings(json.loads(_text_file(path)))
    except (ValueError, TypeError, KeyError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error
