"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from lendwheel.operators.distributions import PERCENTILES, RISK_METRICS
from lendwheel.plans.applications import approx_risk_quantiles
from lendwheel.plans.sales import approx_active_customers
from tests.awkward_tables import write_edge_case_tables
from tests.support import read_table_rows


@pytest.fixture(scope="module", params=[None, 300, 3, 0])
def data_dir(request, large_data, tmp_path_factory):
    if request.param is None:
        return large_data
    return write_edge_case_tables(
        tmp_path_factory.mktemp("data"), request.param, seed=4
    )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, "applications"):
        for metric in RISK_METRICS:
            if row[metric] is not None:
                values_by_group[row["credit_tier"], metric].append(row[metric])

    estimates = {
        row[:3]: row for row in approx_risk_quantiles(spark, data_dir).collect()
    }

    assert len(estimates) == len(values_by_group) * len(PERCENTILES)
    for key, values in values_by_group.items():
        values.sort()
        rows = [estimates[*key, percentile] for percentile in PERCENTILES]
        assert [row.estimate for row in rows] == sorted(row.estimate for row in rows)
        for row in rows:
            min_rank = bisect_left(values, row.estimate) + 1
            max_rank = bisect_right(values, row.estimate)
            target_rank = len(values) * row.percentile / 100
            tolerance = len(values) * 0.002 + 1
            assert row.value_count == len(values)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    customers_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, "bike_orders"):
        country = row["country"]
        month = row["order_date"] and row["order_date"][:7]
        for group in [
            ("country_month", country, month),
            ("country", country, None),
            ("month", None, month),
            ("all", None, None),
        ]:
            customers_by_group[group].append((row["customer_name"], country))

    estimates = approx_active_customers(spark, data_dir).collect()

    assert {row[:3]: row.orders for row in estimates} == {
        key: len(customers_by_group[key]) for key in customers_by_group
    }
    for row in estimates:
        exact_count = len(
            {
                customer
                for customer in customers_by_group[row[:3]]
                if customer[0] is not None
            }
        )
        assert row.customers == pytest.approx(exact_count, rel=0.05)
