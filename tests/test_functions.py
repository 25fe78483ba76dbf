import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest

from lendwheel.functions.aggregates import mean_threshold, total, sum_or_zero
from lendwheel.functions.dates import (
    format_month_index,
    to_month_index,
    parse_strict_date,
    to_utc_date,
)
from lendwheel.functions.rounding import round_binary, round_half_away, round_half_even
from lendwheel.functions.text import format_dollars, format_template, format_percentage
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DATE, DOUBLE, TEXT, TIMESTAMP, build_schema


def make_single_column_df(spark, values, data_type=DOUBLE):
    return create_literal_df(
        spark, [(value,) for value in values], build_schema(x=data_type)
    )


def evaluate(spark, expression, values, data_type=DOUBLE):
    return [
        row[0]
        for row in make_single_column_df(spark, values, data_type)
        .select(expression)
        .collect()
    ]


def make_rounding_boundary_decimals(places):
    rng = random.Random(places)
    bases = [*range(-300, 300), *(rng.randrange(10**11) for _ in range(500))]
    return [
        Decimal(base * 100 + offset).scaleb(-places - 2)
        for base in bases
        for offset in (49, 50, 51)
    ]


@pytest.mark.parametrize("places", [0, 1, 2, 3])
@pytest.mark.parametrize(
    ("function", "mode"),
    [(round_half_away, ROUND_HALF_UP), (round_half_even, ROUND_HALF_EVEN)],
)
def test_decimal_rounding_matches_decimal_quantize(spark, function, mode, places):
    decimals = make_rounding_boundary_decimals(places)
    expected = [
        float(value.quantize(Decimal(1).scaleb(-places), mode)) for value in decimals
    ]
    assert evaluate(spark, function("x", places), map(float, decimals)) == expected


@pytest.mark.parametrize("places", [0, 1, 2, 3, 4])
def test_binary_rounding_matches_python_round(spark, places):
    boundaries = [float(value) for value in make_rounding_boundary_decimals(places)]
    values = boundaries + [
        math.nextafter(x, direction)
        for x in boundaries
        for direction in (-math.inf, math.inf)
    ]
    assert evaluate(spark, round_binary("x", places), values) == [
        round(x, places) for x in values
    ]


def test_rounding_detects_ties_despite_floating_point_error(spark):
    inexact_tie = 0.9674999999999999
    below_tie = 0.967499
    assert evaluate(spark, round_half_away("x", 3), [inexact_tie, below_tie]) == [
        0.968,
        0.967,
    ]


@pytest.mark.parametrize("function", [round_half_away, round_half_even, round_binary])
def test_rounding_preserves_nulls_and_large_values_and_avoids_negative_zero(
    spark, function
):
    unchanged = [None, 1.7e308, -1e300, 2.0**60, 12_345_678_901_234.56]
    *rounded, zero = evaluate(spark, function("x", 2), [*unchanged, -0.001])
    assert rounded == unchanged
    assert str(zero) == "0.0"


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_is_exact_to_the_cent_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**11), 10**11) for _ in range(20_000)]
    df = make_single_column_df(spark, [amount / 100 for amount in cents]).repartition(
        partitions
    )
    assert df.agg(total("x")).first()[0] == sum(cents) / 100


def test_total_handles_extreme_amounts(spark):
    assert (
        make_single_column_df(spark, [0.1, 1e308, 0.2, -1e308])
        .agg(total("x"))
        .first()[0]
        == 0.3
    )


def test_sums_of_all_null_column(spark):
    assert make_single_column_df(spark, [None]).agg(
        total("x"), sum_or_zero("x")
    ).first() == (None, 0.0)


@pytest.mark.parametrize("values", [[0.1] * 3, [0.7, 0.8, 0.9], [0.123456789] * 999])
def test_value_equal_to_mean_does_not_exceed_mean_threshold(spark, values):
    mean = values[1]
    assert (
        mean
        <= make_single_column_df(spark, values).agg(mean_threshold("x")).first()[0]
        < mean + 1e-12
    )


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09\n",
        " 2024-02-09",
        "2024-02-09T",
        "0000-01-01",
    ]
    parsed = evaluate(
        spark,
        parse_strict_date("x"),
        ["2024-02-29", "0001-01-01", *invalid, "", None],
        TEXT,
    )
    assert parsed == [date(2024, 2, 29), date(1, 1, 1)] + [None] * 8


def test_month_index_is_continuous_across_years(spark):
    next_month = format_month_index(to_month_index("x") + 1)
    assert evaluate(spark, next_month, [date(2024, 12, 31), date(999, 1, 1)], DATE) == [
        "2025-01",
        "0999-02",
    ]


def test_timestamps_convert_to_dates_in_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    assert evaluate(spark, to_utc_date("x"), timestamps, TIMESTAMP) == [
        ts.date() for ts in timestamps
    ]


def test_text_formats(spark):
    text = format_template(
        "{} | {} | {}",
        format_dollars("x"),
        format_dollars("x", 2),
        format_percentage("x"),
    )
    assert evaluate(spark, text, [31_500.5, 1_203.5, 0.875, None]) == [
        "$31,500 | $31,500.50 | 3150050.0%",
        "$1,204 | $1,203.50 | 120350.0%",
        "$1 | $0.88 | 87.5%",
        "N/A | N/A | N/A",
    ]
