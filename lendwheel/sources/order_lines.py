"""Strict parsing and validation of raw CSV lines from the order feed.

Spark's CSV reader is permissive: it accepts stray quotes, ``1e3`` or ``NaN`` as a price, and a
timestamp as a date. The feed is loaded by primary key, so each line must be explicitly accepted or
rejected.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lendwheel.functions.columns import first_match
from lendwheel.functions.dates import parse_strict_date
from lendwheel.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    ORDERS_SCHEMA,
    TEXT,
    build_schema,
)

DATE_COLUMNS = ("order_date", "ship_date")
# Order schema after validation, when both date columns are known to hold valid dates.
TYPED_ORDERS_SCHEMA = build_schema(
    **{field.name: field.dataType for field in ORDERS_SCHEMA}
    | dict.fromkeys(DATE_COLUMNS, DATE)
)
# Lines are ordered by arrival time, then by line ID.
LINE_ORDER_COLUMNS = ("received_at", "line_id")

# Matches a quoted or quote-free field and its comma, anchored at the end of the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_order_lines(feed: DataFrame) -> DataFrame:
    """Add the typed order columns and a ``fault`` error code, which is null for valid lines.

    The codes are ``BAD_QUOTING``, ``FIELD_COUNT``, ``MISSING_ORDER_ID`` and ``BAD_VALUE:<column>``.
    Whitespace is not trimmed, and empty fields are null whether quoted or not.
    """
    line = F.col("csv_line")
    raw_fields = F.col("_raw_fields")
    unquoted_fields = F.col("_fields")
    split_df = feed.withColumn(
        "_raw_fields",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)),
    ).withColumn("_fields", F.transform(raw_fields, _unquote_field))
    field_values = {
        field: F.get(unquoted_fields, i) for i, field in enumerate(TYPED_ORDERS_SCHEMA)
    }
    typed_df = split_df.withColumns(
        {
            field.name: _typed(field_values[field], field.dataType)
            for field in field_values
        }
    )
    error_code = first_match(
        [
            # Splitting stops at a misplaced quote, so the rejoined fields no longer match the line.
            (F.array_join(raw_fields, ",") != line, "BAD_QUOTING"),
            (
                line.isNull() | (F.size(unquoted_fields) != len(TYPED_ORDERS_SCHEMA)),
                "FIELD_COUNT",
            ),
            (F.isnull("order_id"), "MISSING_ORDER_ID"),
            *(
                (
                    F.isnull(field.name) & field_values[field].isNotNull(),
                    f"BAD_VALUE:{field.name}",
                )
                for field in field_values
                if field.dataType != TEXT
            ),
        ]
    )
    return typed_df.withColumn("fault", error_code).drop("_raw_fields", "_fields")


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _typed(text: Column, data_type: DataType) -> Column:
    """Cast a string field to ``data_type``, returning null if it is not valid for that type."""
    if data_type == DATE:
        return parse_strict_date(text)
    if data_type == INT:
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(INT))
    if data_type == DOUBLE:
        number = text.try_cast(DOUBLE)
        return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
    return text
