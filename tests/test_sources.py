"""Source parsing tests. The lines and messages are synthetic and most are deliberately invalid."""

import csv
import json
import random
from datetime import date

import pytest
from pyspark.errors import NumberFormatException

from lendwheel.sources.order_lines import parse_order_lines
from lendwheel.sources.request_messages import parse_request_messages
from lendwheel.sources.schemas import CREDIT_REQUESTS_SCHEMA, ORDERS_SCHEMA
from lendwheel.sources.tables import (
    MissingColumnsError,
    load_table,
    read_table,
    table_path,
)
from lendwheel.storage.files import (
    CSV_LINE_BREAKS_CONFIG_KEY,
    FILE_FORMATS,
    write_files,
)
from tests.by_hand import first_valid_requests, parse_order_line
from tests.support import (
    assert_same_rows,
    csv_line,
    make_feed_line,
    make_input_df,
    loan,
    message,
    order,
    records,
    settings,
    read_table_rows,
)

VALID_LINE = csv_line("A")
LINE_ERROR_CASES = {
    VALID_LINE: None,
    "A" + "," * 17: None,
    '" "' + ',""' * 17: None,
    csv_line("A", revenue="-007.50", order_qty="-2147483648"): None,
    csv_line("A", customer_name='"' * 20_000): None,
    VALID_LINE.replace("Northtown", "North\ntown"): None,
    "": "FIELD_COUNT",
    VALID_LINE + ",": "FIELD_COUNT",
    VALID_LINE.rpartition(",")[0]: "FIELD_COUNT",
    VALID_LINE.partition(" Red")[0]: "BAD_QUOTING",
    VALID_LINE.replace("Northtown", 'North"town'): "BAD_QUOTING",
    VALID_LINE.replace("Northtown", '"North"town'): "BAD_QUOTING",
    VALID_LINE.replace("Northtown", ' "Northtown"'): "BAD_QUOTING",
    VALID_LINE.replace("Northtown", '"North\\"town"'): "BAD_QUOTING",
    VALID_LINE + ',"': "BAD_QUOTING",
    csv_line(None): "MISSING_ORDER_ID",
    '""' + csv_line(None): "MISSING_ORDER_ID",
    ",".join(ORDERS_SCHEMA.names): "BAD_VALUE:item_cost",
    **{
        csv_line("A", **{column: value}): f"BAD_VALUE:{column}"
        for column, invalid_values in {
            "revenue": [
                "$5",
                "1e3",
                "NaN",
                "+1",
                ".5",
                "5.",
                " 5",
                "5\n",
                "5d",
                "٥",
                "9" * 400,
            ],
            "order_qty": ["two", "1.0", "2147483648", "+1", "-"],
            "ship_date": [
                "2023-02-29",
                "2024-1-05",
                "2024-01-05 00:00:00",
                "01/05/2024",
            ],
        }.items()
        for value in invalid_values
    },
}

PAYLOAD_ERROR_CASES = {
    ' {"request_id": 1}\n': None,
    '{"request_id": 1, "annual_income": 1e5}': None,
    '{"request_id": 1, "vehicle_value": 123456789012345678901234567890}': None,
    '{"request_id": "x", "request_id": 1}': None,
    '{"request_id": 1, "Credit_Score": "x", "more": {"a": 1, "a": [2]}, "_seal": 3}': None,
    '{"request_id": 1, "_seal": "x", "unreadable": "x"}': None,
    '{"request_id": 1, "submitted_at": false, "credit_score": null}': None,
    **dict.fromkeys(
        [
            "",
            "null",
            "7",
            '"text"',
            '[{"request_id": 1}]',
            '{"request_id": 1',
            '{"request_id": 1,}',
            "{'request_id': 1}",
            '{"request_id": 01}',
            '{"request_id": 1} and more',
            '{"request_id": 1}]',
            '{"request_id": 1}{"request_id": 2}',
            '{"request_id": 1},{"_seal": 0}]}',
            '{}],"parts":[{},{"request_id": 1}',
            '{"request_id": 1, "annual_income": NaN}',
        ],
        "NOT_A_JSON_OBJECT",
    ),
    "{}": "MISSING_REQUEST_ID",
    '{"Request_ID": 1}': "MISSING_REQUEST_ID",
    '{"request_id": 1, "request_id": null}': "MISSING_REQUEST_ID",
    **{
        f'{{"request_id": 1, "{field}": {value}}}': f"BAD_VALUE:{field}"
        for field, invalid_values in {
            "request_id": ['"1"', "1.0", "9223372036854775808"],
            "term_months": ["60.0", "6e1", '"60"', '""', "2147483648", "true", "[60]"],
            "annual_income": ['"52400"', '"NaN"', "1e999", "false", "{}"],
            "previous_repo": ['"true"', "0"],
            "applicant_name": ["5", "true", '["x"]'],
        }.items()
        for value in invalid_values
    },
}


def collect_parsed_lines(spark, lines):
    feed_df = make_input_df(
        spark,
        "order_feed",
        [make_feed_line(*indexed_line) for indexed_line in enumerate(lines)],
    )
    return parse_order_lines(feed_df).collect()


def collect_parsed_messages(spark, payloads):
    rows = [message(*indexed_payload) for indexed_payload in enumerate(payloads)]
    return parse_request_messages(
        make_input_df(spark, "request_messages", rows)
    ).collect()


def test_order_lines_get_expected_error_codes(spark):
    assert {
        row.csv_line: row.fault for row in collect_parsed_lines(spark, LINE_ERROR_CASES)
    } == LINE_ERROR_CASES


def test_order_line_parsing_preserves_values(spark):
    values = {
        "customer_name": ' "Jo", \\n\n',
        "city": " x\\",
        "color": None,
        "revenue": -0.1,
    }
    (row,) = collect_parsed_lines(spark, [csv_line(" A", **values)])
    dates = {"order_date": date(2024, 1, 15), "ship_date": date(2024, 1, 19)}
    assert {name: row[name] for name in ORDERS_SCHEMA.names} == order(
        " A", **values, **dates
    )


def test_messages_get_expected_error_codes(spark):
    error_codes = {
        row.payload: row.fault
        for row in collect_parsed_messages(spark, PAYLOAD_ERROR_CASES)
    }
    assert error_codes == PAYLOAD_ERROR_CASES


def test_missing_and_null_fields_use_defaults(spark):
    null_fields_payload = '{"request_id": 1, "term_months": null, "previous_repo": null, "income_type": null}'
    for row in collect_parsed_messages(
        spark, ['{"request_id": 1}', null_fields_payload]
    ):
        assert (row.term_months, row.previous_repo, row.income_type) == (
            60,
            False,
            "W2",
        )
        assert (row.credit_score, row.submitted_at) == (None, row.received_at)


def test_message_parsing_preserves_values(spark):
    payload = {
        "request_id": 2**63 - 1,
        "applicant_name": ' 🚲 "Å"\n\\',
        "annual_income": 0.1 + 0.2,
        "vehicle_value": -5,
        "savings_balance": 1.5e-300,
        "term_months": 0,
        "previous_repo": True,
        "income_type": "",
    }
    (row,) = collect_parsed_messages(spark, [json.dumps(payload)])
    assert {name: row[name] for name in payload} == payload


def fuzz_texts(texts, snippets, count=20_000):
    """Yield copies of the texts with snippets inserted or substituted at random positions."""
    rng = random.Random(12)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(snippets) + text[pos + rng.randrange(3) :]
        yield text


def test_fuzzed_lines_match_reference_parser(spark, small_data):
    lines = [row["csv_line"] for row in read_table_rows(small_data, "order_feed")]
    snippets = [
        "",
        '"',
        '""',
        ",",
        '","',
        "\\",
        "\n",
        "\r",
        "\0",
        " ",
        "-",
        ".",
        "0",
        "9",
        "e",
        "🚲",
    ]
    for row in collect_parsed_lines(spark, fuzz_texts(lines, snippets)):
        parsed = (
            None if row.fault else {name: row[name] for name in ORDERS_SCHEMA.names}
        )
        assert parsed == parse_order_line(row.csv_line), row.csv_line


def test_fuzzed_messages_match_reference_parser(spark, small_data):
    payloads = [
        row["payload"] for row in read_table_rows(small_data, "request_messages")
    ]
    snippets = [
        *'"{}[],:\\\n\t\0 -+.09e/',
        "",
        "null",
        '"x"',
        ',"term_months":1',
        '"term_months":[],',
    ]
    messages = [
        message(*indexed_payload)
        for indexed_payload in enumerate(fuzz_texts(payloads, snippets))
    ]
    for row in records(
        parse_request_messages(make_input_df(spark, "request_messages", messages))
    ):
        parsed = (
            None
            if row["fault"]
            else {name: row[name] for name in CREDIT_REQUESTS_SCHEMA.names}
        )
        assert parsed == first_valid_requests([row]).get(row["message_id"]), row[
            "payload"
        ]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " a ",
        "\r",
        "a\r\nb",
        "\\",
        '\\"',
        '""',
        ",",
        "#",
        "\0",
        "\ufeff",
        "\\N",
        "null",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e23]
    rows = [
        order(
            text, customer_name=text, order_qty=i, margin_pct=numbers[i % len(numbers)]
        )
        for i, text in enumerate([*texts, "long " * 50_000])
    ] + [dict.fromkeys(ORDERS_SCHEMA.names) | {"order_qty": 99}]
    path = str(tmp_path / file_format)

    write_files(make_input_df(spark, "bike_orders", rows), path, file_format)

    loaded_df = load_table(spark, "bike_orders", path, file_format)
    assert records(loaded_df.orderBy("order_qty")) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_export_columns_are_resolved_by_header(spark, tmp_path, line_end):
    row = loan(1, 2, status="two\r\nlines", funded_date=None, days_past_due=None)
    exported_row = {"note": "x"} | dict(reversed(row.items()))
    with (tmp_path / "loan_performance.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [exported_row, *[exported_row.values()] * 2]
        )

    assert records(read_table(spark, str(tmp_path), "loan_performance")) == [row, row]


def test_csv_preserves_leading_carriage_return_in_first_value(spark, tmp_path):
    rows = [order("\rA"), order("B")]
    path = str(tmp_path / "orders")
    write_files(make_input_df(spark, "bike_orders", rows).coalesce(1), path, "csv")
    assert records(load_table(spark, "bike_orders", path, "csv")) == rows


def test_csv_read_fails_on_type_mismatch(spark, tmp_path):
    lines = [",".join(ORDERS_SCHEMA.names), csv_line("A", order_qty="two")]
    (tmp_path / "bike_orders.csv").write_text("\n".join(lines))
    with pytest.raises(NumberFormatException, match="two"):
        read_table(spark, str(tmp_path), "bike_orders").collect()


def test_read_table_raises_on_missing_column(spark, tmp_path):
    orders_df = make_input_df(spark, "bike_orders", [order("A")])
    orders_df.drop("revenue").write.parquet(table_path(str(tmp_path), "bike_orders"))
    with pytest.raises(MissingColumnsError, match="revenue"):
        read_table(spark, str(tmp_path), "bike_orders")


def test_partitioned_table_with_extra_columns_uses_declared_schema(spark, tmp_path):
    orders_df = make_input_df(spark, "bike_orders", [order("A")]).selectExpr(
        "1 AS extra", "*"
    )
    orders_df.write.partitionBy("order_date").parquet(
        table_path(str(tmp_path), "bike_orders")
    )
    assert_same_rows(
        records(read_table(spark, str(tmp_path), "bike_orders")), [order("A")]
    )


def test_long_numeric_strings_parse_unless_they_overflow(spark):
    expected_values = {
        "1" + "0" * 308: 1e308,
        "0" * 400 + "7." + "0" * 400: 7.0,
        "-2" + "0" * 308: None,
    }
    lines = [
        make_feed_line(i, csv_line("A", revenue=digits))
        for i, digits in enumerate(expected_values)
    ]
    parsed = (
        parse_order_lines(make_input_df(spark, "order_feed", lines))
        .orderBy("line_id")
        .collect()
    )
    assert [row.revenue for row in parsed] == list(expected_values.values())
    assert [row.fault for row in parsed] == [None, None, "BAD_VALUE:revenue"]


def test_csv_without_multiline_values_is_splittable(spark, small_data, tmp_path):
    loans_df = read_table(spark, small_data, "loan_performance")
    write_files(loans_df, table_path(str(tmp_path), "loan_performance", "csv"), "csv")
    with settings(
        spark,
        {
            CSV_LINE_BREAKS_CONFIG_KEY: "false",
            "spark.sql.files.maxPartitionBytes": "1k",
        },
    ):
        loaded_df = read_table(spark, str(tmp_path), "loan_performance")
        assert loaded_df.rdd.getNumPartitions() > 5
        assert_same_rows(records(loaded_df), records(loans_df))
