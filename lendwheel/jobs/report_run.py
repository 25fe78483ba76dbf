"""Resumable report runs that skip completed reports after a restart."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.concurrency import run_concurrently
from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, INT, TEXT, build_schema
from lendwheel.sources.tables import find_table
from lendwheel.storage.scratch import create_scratch_dir
from lendwheel.storage.stored import StoredTable

type Report = Callable[[], DataFrame]

_log = logging.getLogger(__name__)


class ReportRun:
    """A single run of a report job, which is complete once its summary table is written.

    Writes are labelled with a fingerprint of the input files, the settings and the previous run.
    A restarted run therefore skips reports that are already written, while a run that follows a
    completed one or has different inputs recomputes them all.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        input_tables: Sequence[str],
        summary_name: str,
        settings: object = None,
    ):
        self._spark = spark
        self._output_dir = output_dir or create_scratch_dir(spark, "reports")
        self._summary = StoredTable(spark, self._output_dir, summary_name)
        input_signatures = [
            find_table(spark, data_dir, name).location.signature()
            for name in input_tables
        ]
        run_key = repr(
            (summary_name, self._summary.labels(), input_signatures, settings)
        )
        self._label = hashlib.sha256(run_key.encode()).hexdigest()[:16]

    def publish(self, name: str, build_report: Report) -> DataFrame:
        """Compute and write a report unless this run already has, and return the persisted data."""
        table = StoredTable(self._spark, self._output_dir, name)
        if self._label in table.labels():
            _log.info("keeping %s, which was complete before the restart", name)
            return table.read()
        return table.replace(build_report(), self._label)

    def publish_all(self, reports: Mapping[str, Report]) -> dict[str, DataFrame]:
        """Publish independent reports concurrently."""
        writes = (
            partial(self.publish, name, report) for name, report in reports.items()
        )
        return dict(zip(reports, run_concurrently(self._spark, writes)))

    def finish(self, summary: DataFrame) -> DataFrame:
        """Write the summary to mark the run as complete, and return the persisted data."""
        return self._summary.replace(summary, self._label)


def control_totals(
    reports: Mapping[str, DataFrame], control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return each report's ``row_count`` and control column sum (zero if it has none)."""
    spark = next(iter(reports.values())).sparkSession
    # Seed each report with a zero row so that empty reports still appear in the result.
    seed_df = create_literal_df(
        spark,
        [(name, 0, 0.0) for name in control_columns],
        build_schema(report=TEXT, rows=INT, figure=DOUBLE),
    )
    control_dfs = (
        reports[name].select(F.lit(name), F.lit(1), column or F.lit(0.0))
        for name, column in control_columns.items()
    )
    return (
        reduce(DataFrame.union, control_dfs, seed_df)
        .groupBy("report")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero("figure").alias("control_total"),
        )
    )
