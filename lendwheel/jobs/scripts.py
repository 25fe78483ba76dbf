"""Run an analyst's SQL script and export each result for use in other tools."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, INT, LONG, build_schema
from lendwheel.sources.tables import register_views
from lendwheel.storage.exports import export
from lendwheel.storage.scratch import create_scratch_dir

STANDARD_SCRIPT = """
-- Orders that took more than three days to ship.
SELECT order_id, customer_name, days_to_ship, revenue FROM sales WHERE days_to_ship > 3;

-- Units per region and kind of bicycle.
SELECT country, state_province, sub_category, sum(order_qty) AS units FROM sales GROUP BY ALL;

-- Every loan beside its application.
SELECT loan_id, status, state, term_months, remaining_balance
FROM applications JOIN loan_performance USING (application_id);
"""
SUMMARY_SCHEMA = build_schema(
    statement=INT, row_count=LONG, column_count=INT, control_total=DOUBLE
)

# Matches a raw string, a quoted string or identifier, a line comment, the start of a block comment,
# or any other word or character.
_SQL_TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:\\.|[^\\'])*'|"(?:\\.|[^\\"])*"|`[^`]*`|--[^\n]*|/\*|\w+|.""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


class StatementError(Exception):
    """Raised when a statement in a SQL script fails."""


def sql_script_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    script: str = STANDARD_SCRIPT,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a Spark SQL script and export the full result of each query as ``statement_<number>``.

    Returns the row and column counts of each export as read back, and the sum of its last column
    if that is numeric. A failing statement aborts the run with an error that gives its number;
    earlier exports are kept.
    """
    output_dir = output_dir or create_scratch_dir(spark, "script")
    register_views(spark, data_dir)
    summaries = []
    for number, statement in enumerate(split_statements(script), start=1):
        try:
            exported = export(
                spark.sql(statement), output_dir, f"statement_{number}", file_format
            )
            summaries.append((number, *_summary(exported)))
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(f"statement {number} failed: {error}") from error
    return create_literal_df(spark, summaries, SUMMARY_SCHEMA)


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements, ignoring semicolons inside comments and quotes."""
    statements = []
    start = 0
    pos = 0
    has_content = False
    while pos < len(script):
        token = _SQL_TOKEN_PATTERN.match(script, pos)[0]
        pos = _find_comment_end(script, pos) if token == "/*" else pos + len(token)
        if token == ";":
            statements += [script[start : pos - 1].strip()] * has_content
            start, has_content = pos, False
        elif token.strip() and not token.startswith(("--", "/*")):
            has_content = True
    return statements + [script[start:].strip()] * has_content


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise StatementError("the script has a comment that is never closed")


def _summary(df: DataFrame) -> tuple[int, int, float]:
    is_numeric = isinstance(df.schema[-1].dataType, NumericType)
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    last_column = (renamed[-1] if is_numeric else F.lit(None)).cast(DOUBLE)
    row_count, control_total = renamed.agg(
        F.count("*"), sum_or_zero(last_column)
    ).first()
    return row_count, len(df.columns), control_total
