"""Check that every query with a reference SQL statement matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from unittest import mock

import pytest

from lendwheel.catalog import discover_runnables
from lendwheel.relational import joins
from lendwheel.statements import get_query_sql
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, records, run_sql

QUERIES = discover_runnables()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# For each sorted report, the columns whose row order must match the reference SQL result.
SORT_KEYS = {
    "above_average_countries": ["country"],
    "above_average_ltv": ["loan_id"],
    "applications_by_state": ["state"],
    "approval_by_score_band": ["score_bucket"],
    "approval_by_tier": ["credit_tier"],
    "decision_matrix": ["tier"],
    "decision_mix": ["decision"],
    "decision_report_run": ["tier"],
    "default_by_ltv": ["ltv_bucket"],
    "default_by_tier": ["credit_tier"],
    "delinquent_loans": ["days_past_due", "loan_id"],
    "fast_shipments": ["order_id"],
    "funded_by_state": ["state"],
    "high_risk_applications": ["application_id"],
    "loan_rank_in_tier": ["credit_tier", "rank_in_tier"],
    "ltv_default_report": ["ltv_bucket"],
    "margin_by_model": ["model"],
    "monthly_decisions": ["month"],
    "monthly_sales": ["year_month"],
    "order_countries": ["country"],
    "order_vs_country_average": ["order_id"],
    "projected_interest": ["credit_tier"],
    "rate_box_stats": ["credit_tier"],
    "revenue_by_country": ["country"],
    "revenue_by_model": ["model"],
    "risk_exposure_by_tier": ["credit_tier"],
    "running_funded_total": ["funded_date", "loan_id"],
    "running_revenue": ["order_id"],
    "shipping_by_country": ["country"],
    "status_breakdown": ["status"],
    "status_report": ["status"],
    "tier_approval_report": ["credit_tier"],
    "tier_decision_summary": ["tier"],
    "tier_default_report": ["credit_tier"],
    "top_customers": ["customer_name", "country"],
}
EDGE_CASE_SIZES = {"awkward": 400, "as if huge": 400, "sparse": 7, "empty": 0}
# Force small tables through the large-table code paths: salted joins and no broadcasts.
LOW_THRESHOLDS = {
    "SAMPLE_SHARE": 0.5,
    "ROWS_PER_LANE": 5,
    "BROADCAST_MAX_BYTES": 1,
}


@pytest.fixture(scope="module", params=["sample", *EDGE_CASE_SIZES])
def data_dir(request, medium_data, tmp_path_factory):
    if request.param == "sample":
        yield medium_data
        return
    with (
        mock.patch.multiple(joins, **LOW_THRESHOLDS)
        if "huge" in request.param
        else nullcontext()
    ):
        tmp_dir = tmp_path_factory.mktemp("data")
        yield write_edge_case_tables(tmp_dir, EDGE_CASE_SIZES[request.param], seed=1)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future per query. Queries run concurrently, since each leaves most cores idle."""

    def run_query(name):
        return records(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in QUERIES_WITH_SQL}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, get_query_sql(QUERIES[name]))

    assert_same_rows(actual, expected)
    for column in SORT_KEYS.get(name, []):
        assert [row[column] for row in actual] == [row[column] for row in expected]
