"""Synthetic extreme values must not fail a job that processes millions of valid rows."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from lendwheel.catalog import discover_runnables
from lendwheel.sources.schemas import DATE, DOUBLE, INT, LONG, SCHEMAS, TEXT, TIMESTAMP
from tests.support import append_input_files, read_table_rows

QUERIES = discover_runnables()
EXTREME_VALUES = {
    DOUBLE: [1.7e308, -1.7e308, 1e200, 1e30, -1e19, 1e-30, 5e-324, -0.0],
    INT: [2**31 - 1, -(2**31), -1],
    LONG: [2**63 - 1, -(2**63)],
    TEXT: ["0001-01-01", "1582-10-10", "9999-12-31", "\0", "%s{}$0\\"],
    DATE: [date.min, date.max],
    TIMESTAMP: [datetime(1, 1, 1, tzinfo=UTC), datetime(9999, 12, 31, tzinfo=UTC)],
}


@pytest.fixture(scope="module")
def outcomes(spark, medium_data, tmp_path_factory):
    rng = random.Random(13)

    def inject_extremes(name, row):
        fields = [
            field for field in SCHEMAS[name][1:] if field.dataType in EXTREME_VALUES
        ]
        sampled = [field for field in fields if rng.random() < 0.15]
        return row | {
            field.name: rng.choice(EXTREME_VALUES[field.dataType]) for field in sampled
        }

    tables = {
        name: [inject_extremes(name, row) for row in read_table_rows(medium_data, name)]
        for name in SCHEMAS
    }
    data_dir = append_input_files(tmp_path_factory.mktemp("data"), **tables)

    def run_query(name):
        QUERIES[name](spark, data_dir).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in QUERIES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_extreme_values_of_every_type(outcomes, name):
    outcomes[name].result(timeout=600)
