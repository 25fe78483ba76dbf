import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwheel.relational import joins, ordered
from lendwheel.relational.boxplot import compute_boxplot_stats
from lendwheel.relational.histogram import compute_histograms
from lendwheel.relational.joins import join_lookup, skew_join_many_to_many, skew_join
from lendwheel.relational.key_filter import KeyFilter
from lendwheel.relational.ordered import descending, add_running_totals
from lendwheel.relational.rows import (
    first_per_key,
    last_per_key,
    create_literal_df,
    sort_spreading_ties,
)
from lendwheel.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from tests.support import (
    assert_same_rows,
    index_by_key,
    largest_partition_share,
    get_query_plan,
    records,
    settings,
)

POINTS_SCHEMA = build_schema(team=TEXT, x=DOUBLE, amount=DOUBLE)


def make_points_df(spark, num_teams, hot_share, num_rows=3_000):
    rng = random.Random(num_teams)
    team_names = [None, "", "🚲", "￮", '"\n', *map(str, range(num_teams))]
    rows = [
        (
            "hot" if rng.random() < 0.4 else rng.choice(team_names),
            (
                7.0
                if rng.random() < hot_share
                else rng.choice([None, -0.0, rng.randrange(500)])
            ),
            rng.choice([None, rng.randrange(-400, 4_000) / 4]),
        )
        for _ in range(num_rows)
    ]
    return create_literal_df(spark, rows, POINTS_SCHEMA)


@pytest.mark.parametrize("within", [None, "team"])
@pytest.mark.parametrize(
    ("teams", "hot_share"), [(2, 0.0), (2, 0.5), (900, 0.3), (1, 1.0)]
)
def test_running_totals_match_window_functions(
    spark, monkeypatch, within, teams, hot_share
):
    monkeypatch.setattr(ordered, "TARGET_ROWS_PER_SLOT", 130)
    df = make_points_df(spark, teams, hot_share)
    partition_columns = [within] if within else []
    window = Window.partitionBy(*partition_columns).orderBy(F.desc("x"))
    expected_df = df.withColumns(
        {"sum": F.sum("amount").over(window), "rank": F.rank().over(window)}
    )

    actual = records(
        add_running_totals(
            df, descending("x"), within=within, sums={"sum": "amount"}, rank="rank"
        )
    )

    assert_same_rows(actual, records(expected_df))
    sort_columns = [*partition_columns, "rank"]
    expected_order = records(expected_df.select(sort_columns).orderBy(sort_columns))
    assert [
        {name: row[name] for name in sort_columns} for row in actual
    ] == expected_order


def test_running_sum_is_null_until_first_non_null_value(spark):
    df = spark.range(2_000).withColumn(
        "amount", F.when(F.col("id") % 1_000 == 900, 0.1)
    )
    sums = [
        row.sum
        for row in add_running_totals(df, ["id"], sums={"sum": "amount"}).collect()
    ]
    assert sums == [None] * 900 + [0.1] * 1_000 + [0.2] * 100


def test_rank_spreads_tied_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TARGET_ROWS_PER_SLOT", 2_500)
    df = spark.range(0, 40_000, 1, 32).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).alias("x")
    )
    assert largest_partition_share(add_running_totals(df, ["x"], rank="rank")) < 0.15


def test_sort_spreads_identical_rows_across_partitions(spark):
    df = spark.range(0, 40_000, 1, 32).select((F.col("id") % 1).alias("x"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert largest_partition_share(sort_spreading_ties(df, "x")) < 0.25


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_literal_df(
        spark,
        [("a", 1, 5), ("a", 2, None), (None, 1, None), (None, 3, 8)],
        POINTS_SCHEMA,
    )
    assert set(last_per_key(df, ["team"], ["x"]).collect()) == {
        ("a", 2, None),
        (None, 3, 8),
    }
    assert set(first_per_key(df, ["team"], ["x"]).collect()) == {
        ("a", 1, 5),
        (None, 1, None),
    }


def make_skewed_df(spark, value_column, num_rows):
    """Build a DataFrame whose keys range from heavily skewed to unique, with some nulls."""
    key = F.when(F.col("id") % 17 > 0, F.floor(F.try_divide(F.lit(num_rows), "id")))
    return spark.range(0, num_rows, 1, 7).select(
        key.alias("key"), F.col("id").alias(value_column)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "pairs"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    left_df = make_skewed_df(spark, "a", 300)
    right_df = make_skewed_df(spark, "b", 90).filter(~F.expr("key <=> 2"))
    if how == "pairs":
        salted_df = skew_join_many_to_many(left_df, right_df, ["key"])
        expected_df = left_df.join(right_df, "key")
    else:
        salted_df = skew_join(left_df, right_df, ["key"], how)
        expected_df = left_df.join(right_df, "key", how)
    assert "_lane" in get_query_plan(salted_df)
    assert_same_rows(records(salted_df), records(expected_df))


@pytest.mark.parametrize("max_bytes", [10, 10_000])
def test_join_lookup_broadcasts_only_below_size_threshold(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", max_bytes)
    df = create_literal_df(
        spark, [("a", 1, 2), ("a", 1, 4), (None, 1, 9)], POINTS_SCHEMA
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(
            df, df.groupBy("team").agg(F.avg("amount").alias("mean")), "team"
        )
        assert {(row.amount, row.mean) for row in joined_df.collect()} == {
            (2, 3),
            (4, 3),
            (9, 9),
        }
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == (max_bytes == 10_000)


@pytest.mark.parametrize("max_bytes", [10, 10_000])
def test_key_filter_broadcasts_only_below_size_threshold(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", max_bytes)
    keys_df = create_literal_df(
        spark, [(3,), (7,), (None,), (500,)], build_schema(id=LONG)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = KeyFilter(keys_df)(spark.range(100))
        assert sorted(row.id for row in filtered_df.collect()) == [3, 7]
    assert ("BroadcastHashJoin" in get_query_plan(filtered_df)) == (max_bytes == 10_000)


def test_empty_key_filter_returns_no_rows(spark):
    assert KeyFilter(spark.range(0))(spark.range(100)).isEmpty()


@pytest.mark.parametrize(
    "values",
    [[number / 1000 * 100 for number in range(150, 651)], [4.0] * 3, [-1e9, 0.0, 1e-9]],
)
def test_histogram_matches_numpy(spark, values):
    df = create_literal_df(
        spark, [("a", value, None) for value in [*values, None]], POINTS_SCHEMA
    )
    series = {("x",): F.col("x"), ("no values",): F.col("amount")}
    counts, edges = np.histogram(values, 25)

    assert compute_histograms(df, ["name"], series, 25).collect() == [
        ("x", i, edges[i], edges[i + 1], counts[i]) for i in range(25)
    ]


def test_boxplot_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    samples = {
        "heavy tails": rng.standard_t(2, 2_502),
        "ties": rng.poisson(0.3, 1_001).astype(float),
        "whisker inside the box": np.array([0.0, 0.0, 0.0, 100.0]),
        "single": np.array([5.0]),
    }
    rows = [
        (team, value, None)
        for team, values in samples.items()
        for value in [*values, None]
    ]
    stats_by_team = index_by_key(
        compute_boxplot_stats(
            create_literal_df(spark, rows, POINTS_SCHEMA), "team", list(samples), "x"
        ),
        "team",
    )

    for team, values in samples.items():
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected = len(values), q1, median, q3, *whiskers, len(values) - len(inliers)
        assert stats_by_team[team][1:] == pytest.approx(expected, rel=1e-12)
