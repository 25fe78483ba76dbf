"""Physical plan checks, since the plan determines how a query performs on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from lendwheel.catalog import discover_runnables
from lendwheel.operators import loan_book, memos, portfolio, review, risk, servicing
from lendwheel.operators.underwriting import underwrite
from lendwheel.relational import ordered
from lendwheel.relational.rows import last_per_key
from lendwheel.sources.order_lines import parse_order_lines
from lendwheel.sources.request_messages import parse_request_messages
from lendwheel.sources.tables import read_table
from tests.support import (
    application,
    make_input_df,
    largest_partition_share,
    loan,
    get_query_plan,
    settings,
    update,
)

QUERIES = {
    name: query
    for name, query in discover_runnables().items()
    if ".plans." in query.__module__
}
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_BYTECODE_LIMIT = 8_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def get_max_method_size(df):
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", get_query_plan(df, "codegen"))
    assert "-1" not in sizes, "generated code failed to compile"
    return max(map(int, sizes), default=0)


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_slow_operators_and_oversized_codegen(spark, small_data, name):
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        result_df = QUERIES[name](spark, small_data)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_query_plan(result_df)
        )
        assert not re.search(
            r"Sort .*\n.*Exchange SinglePartition", get_query_plan(result_df)
        )
        assert get_max_method_size(result_df) < JIT_BYTECODE_LIMIT


@pytest.mark.parametrize(
    ("table", "steps"),
    [
        ("order_feed", [parse_order_lines]),
        ("request_messages", [parse_request_messages, underwrite]),
        ("credit_requests", [underwrite]),
        ("credit_requests", [underwrite, memos.credit_memos]),
        ("credit_requests", [underwrite, review.review_queue]),
        ("credit_requests", [underwrite, review.review_queue, memos.review_memos]),
    ],
)
def test_narrow_transformations_compile_and_do_not_shuffle(
    spark, small_data, table, steps
):
    result_df = read_table(spark, small_data, table)
    for step in steps:
        result_df = step(result_df)
    assert not re.search("Exchange|Python", get_query_plan(result_df))
    assert get_max_method_size(result_df) < JIT_BYTECODE_LIMIT


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("fast_shipments", "LessThanOrEqual(days_to_ship,3)"),
        ("high_risk_applications", "GreaterThan(dti_ratio,0.4)"),
        ("loan_rank_in_tier", "EqualTo(decision,Approved)"),
        (
            "delinquent_loans",
            "Or(GreaterThanOrEqual(days_past_due,30),EqualTo(status,Default))",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, small_data), "formatted")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("order_countries", {"country"}),
        ("shipping_by_country", {"country", "days_to_ship"}),
        ("running_revenue", {"order_id", "order_date", "revenue"}),
        ("tier_default_report", {"application_id", "credit_tier", "status"}),
        ("assign_credit_tiers", {"request_id", "credit_score"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_data, name, columns):
    schemas = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(QUERIES[name](spark, small_data), "formatted"),
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("revenue_by_country", 1),
        ("above_average_countries", 1),
        ("status_breakdown", 1),
        ("status_report", 1),
        ("decision_mix", 1),
        ("tier_funnel", 2),
    ],
)
def test_share_of_total_scans_each_table_once(spark, small_data, name, tables):
    with settings(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        assert (
            get_query_plan(QUERIES[name](spark, small_data)).count("FileScan") == tables
        )


def test_audit_sample_applies_group_limit_before_shuffle(spark, small_data):
    plan = get_query_plan(QUERIES["decision_audit_sample"](spark, small_data))
    assert re.search(r"Exchange .*lane.*\n.*WindowGroupLimit .*Partial", plan)


def replicate_row(spark, table, row, count, **column_overrides):
    row_struct = make_input_df(spark, table, [row]).select(F.struct("*")).scalar()
    df = (
        spark.range(0, count, 1, 16).withColumn("row", row_struct).select("id", "row.*")
    )
    return df.withColumns(column_overrides).drop("id")


@pytest.mark.parametrize(
    ("link", "hot_table"),
    [
        (loan_book.funded_loans, "applications"),
        (loan_book.funded_loans, "loan_performance"),
        (loan_book.funded_applications, "applications"),
        (loan_book.with_outcomes, "applications"),
    ],
)
def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, link, hot_table):
    row_id = F.col("id")

    def make_table_df(name, row):
        join_key = (
            F.when(row_id % 3 == 0, 0).otherwise(row_id)
            if name == hot_table
            else row_id
        )
        return replicate_row(spark, name, row, 90_000, application_id=join_key)

    with settings(
        spark, NO_BROADCAST_CONF | NO_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = link(
            make_table_df("applications", application(0)),
            make_table_df("loan_performance", loan(0, 0)),
        )
        assert joined_df.count() == 90_000
        assert largest_partition_share(joined_df) < 0.1


def test_hot_key_in_both_tables_is_counted_without_join_explosion(spark):
    applications_df = replicate_row(spark, "applications", application(1), 1_000_000)
    loans_df = replicate_row(spark, "loan_performance", loan(1, 1), 1_000_000)
    funded_df = loan_book.funded_applications(applications_df, loans_df)
    assert portfolio.default_by_tier(funded_df).first().funded_loans == 10**12
    assert risk.exposure_cube(applications_df, loans_df).first().loans == 10**12


def test_bucket_lookup_grows_logarithmically_with_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TARGET_ROWS_PER_SLOT", 1)
    df = spark.range(ordered.MAX_BUCKETS * ordered.MIN_ROWS_PER_BUCKET).withColumn(
        "team", F.col("id") % 3
    )
    with settings(spark, NO_AQE_CONF):
        ranked_df = ordered.add_running_totals(df, ["id"], within="team", rank="rank")
        assert f"{ordered.MAX_BUCKETS}), REPARTITION" in get_query_plan(ranked_df)
        assert get_query_plan(ranked_df).count("CASE WHEN") < 50


def test_last_per_key_deduplicates_before_shuffle(spark, small_data):
    updates_df = read_table(spark, small_data, "loan_updates")
    latest_df = last_per_key(updates_df, ["loan_id"], servicing.UPDATE_ORDER_COLUMNS)
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_query_plan(latest_df)
    )


def test_loan_status_periods_uses_one_shuffle_and_one_sort(spark, small_data):
    plan = get_query_plan(
        servicing.loan_status_periods(read_table(spark, small_data, "loan_updates"))
    )
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_skewed_loan_updates_are_deduplicated_before_shuffle(spark):
    row_id = F.col("id")
    id_columns = {
        "update_id": row_id,
        "loan_id": F.when(row_id % 3 == 0, 0).otherwise(row_id),
    }
    updates_df = replicate_row(
        spark, "loan_updates", update(0, 0, 1), 90_000, **id_columns
    )
    latest_df = servicing.get_latest_reports(updates_df)

    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_query_plan(latest_df)
    )
    assert latest_df.count() == 60_001
    assert [row.update_id for row in latest_df.filter("loan_id = 0").collect()] == [
        89_997
    ]
