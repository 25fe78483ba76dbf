"""Accounting jobs: recovery posting and month-end close."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwheel.jobs.report_run import ReportRun
from lendwheel.operators import month_end, recoveries
from lendwheel.operators.loan_book import build_loan_positions
from lendwheel.sources.tables import read_table
from lendwheel.storage.scratch import materialize, create_scratch_dir
from lendwheel.storage.stored import StoredTable


def post_recoveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post recoveries against defaulted loans and return every entry with its outcome.

    Posted entries are written to ``recovery_ledger`` and rejected ones to ``recovery_quarantine``
    with a reason. ``defaulted_balances`` holds the outstanding balance of each defaulted loan.
    """
    output_table = partial(
        StoredTable, spark, output_dir or create_scratch_dir(spark, "recoveries")
    )
    loans = materialize(
        build_loan_positions(read_table(spark, data_dir, "loan_performance"))
    )
    entries = read_table(spark, data_dir, "loan_recoveries")
    validated = materialize(recoveries.validate_recovery_entries(entries, loans))

    ledger = output_table("recovery_ledger").replace(
        recoveries.build_recovery_ledger(validated)
    )
    rejected = validated.filter(F.col("outcome") != recoveries.POSTED).drop("debt")
    quarantine = output_table("recovery_quarantine").replace(
        rejected.withColumnRenamed("outcome", "reason")
    )
    output_table("defaulted_balances").replace(
        recoveries.compute_outstanding_balances(loans, ledger)
    )
    unposted = quarantine.withColumnRenamed("reason", "outcome")
    return ledger.unionByName(unposted, allowMissingColumns=True)


def month_end_close_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each month's open loans to ``closing_books``, then write ``monthly_movements``.

    The movements are written only if they reconcile with the persisted closing books.
    """
    input_tables = ["loan_performance", "loan_updates"]
    run = ReportRun(spark, data_dir, output_dir, input_tables, "monthly_movements")
    loans, updates = (read_table(spark, data_dir, name) for name in input_tables)
    states = materialize(
        month_end.build_loan_states(build_loan_positions(loans), updates)
    )
    closing_books = run.publish(
        "closing_books", partial(month_end.closing_books, states)
    )
    movements = materialize(month_end.monthly_movements(states, closing_books))
    if mismatch := month_end.find_unreconciled_months(movements).first():
        raise ArithmeticError(
            f"the movements of {mismatch.year_month} do not match its book"
        )
    return run.finish(movements).orderBy("year_month")
