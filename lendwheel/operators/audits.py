"""Data quality checks on the input tables.

The sources do not enforce primary keys, referential integrity or derived-column formulas.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.concurrency import run_concurrently
from lendwheel.functions.columns import is_true
from lendwheel.functions.dates import parse_strict_date
from lendwheel.operators.loan_book import APPLICATION_JOIN_KEY, is_approved
from lendwheel.operators.pricing import assign_tiers
from lendwheel.policy import STANDARD_POLICY, Policy
from lendwheel.relational.joins import join_lookup, skew_join
from lendwheel.storage.scratch import materialize

PREVIEW_ROWS = 5
# Maximum difference between stored and recomputed values: one rounding unit plus a small epsilon.
ORDER_COLUMN_TOLERANCES = {
    "days_to_ship": 0.0,
    "revenue": 0.011,
    "net_revenue": 0.011,
    "margin_pct": 0.00011,
}


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def preview_table(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` rows of a table for inspection."""
    return df.limit(num_rows)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate or null values in each key column. The columns must have the same type.

    ``distinct_rows`` counts the distinct full rows with that value, so 1 means exact duplicates.
    Keys are counted first, so full rows are only compared for keys with a violation.
    """

    def check_key(key: str) -> DataFrame:
        key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
        invalid_keys = key_counts.filter((F.col("row_count") > 1) | F.isnull(key))
        return (
            join_lookup(df, invalid_keys, key)
            .filter(F.isnotnull("row_count"))
            .distinct()
            .groupBy(F.col(key).alias("key_value"), "row_count")
            .agg(F.count("*").alias("distinct_rows"))
            .select(F.lit(key).alias("key_column"), "*")
        )

    violations = run_concurrently(
        df.sparkSession, (partial(check_key, key) for key in keys)
    )
    return reduce(DataFrame.union, violations)


def find_loan_book_key_violations(
    applications: DataFrame, loans: DataFrame
) -> DataFrame:
    """Run ``find_key_violations`` on the three ids that reports assume are unique and non-null."""
    violations = {
        "applications": find_key_violations(applications, ["application_id"]),
        "loan_performance": find_key_violations(loans, ["loan_id", "application_id"]),
    }
    labelled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in violations.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def tier_mismatches(
    applications: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count applications whose stored tier, used by reports, differs from the score-based tier."""
    return (
        assign_tiers(
            applications.withColumnRenamed("credit_tier", "stored_tier"), policy
        )
        .groupBy("stored_tier", F.col("credit_tier").alias("score_tier"))
        .agg(
            F.count("*").alias("applications"),
            F.count_if(is_approved()).alias("approved"),
        )
        .filter(~F.equal_null("stored_tier", "score_tier"))
    )


def order_discrepancies(orders: DataFrame) -> DataFrame:
    """Return one row per order and ``figure`` whose ``stored`` value differs from ``expected``.

    The sales reports rely on the stored shipping days, revenue, profit and margin. Each is validated
    against the order's dates, prices and quantity, unless those are null or cannot be parsed.
    """
    quantity = F.col("order_qty")
    formulas = {
        "days_to_ship": F.datediff(
            parse_strict_date("ship_date"), parse_strict_date("order_date")
        ),
        "revenue": F.col("item_price") * quantity,
        "net_revenue": F.col("revenue") - F.col("item_cost") * quantity,
        "margin_pct": F.try_divide("net_revenue", "revenue"),
    }
    checks = [
        F.struct(
            F.lit(col_name).alias("figure"),
            F.col(col_name).cast("double").alias("stored"),
            formula.cast("double").alias("expected"),
            F.lit(ORDER_COLUMN_TOLERANCES[col_name]).alias("tolerance"),
        )
        for col_name, formula in formulas.items()
    ]
    return (
        orders.select("order_id", F.inline(F.array(*checks)))
        .filter(F.abs(F.col("stored") - F.col("expected")) > F.col("tolerance"))
        .drop("tolerance")
    )


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Find duplicate requests (identical inputs under different ids), keyed by their lowest id.

    The decision reports count every id, so duplicate submissions inflate their totals.
    """
    input_cols = requests.drop("request_id", "submitted_at").columns
    agg_exprs = {
        "submissions": F.count("*"),
        "first_submitted_at": F.min("submitted_at"),
        "last_submitted_at": F.max("submitted_at"),
    }
    return (
        requests.groupBy(*input_cols)
        .agg(
            F.min("request_id").alias("request_id"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .filter(F.col("submissions") > 1)
        .select("request_id", "applicant_name", "loan_amount_requested", *agg_exprs)
    )


def funding_reconciliation(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Reconcile approvals with loans, returning one row per ``issue``, application and loan.

    The issues are ``APPROVED_NOT_FUNDED``, ``NO_APPLICATION``, ``FUNDED_NOT_APPROVED`` and
    ``FUNDED_TWICE``. An id counts as approved if any of its application rows is approved.
    """
    issues = materialize(_find_application_issues(applications, loans))
    is_unfunded = F.col("issue") == "APPROVED_NOT_FUNDED"
    loan_keys = loans.select("application_id", "loan_id")
    null_key_loans = loan_keys.filter(F.isnull("application_id")).withColumn(
        "issue", F.lit("NO_APPLICATION")
    )
    return (
        skew_join(loan_keys, issues.filter(~is_unfunded), APPLICATION_JOIN_KEY)
        .unionByName(null_key_loans)
        .distinct()
        .unionByName(issues.filter(is_unfunded), allowMissingColumns=True)
        .select("issue", "application_id", "loan_id")
    )


def _find_application_issues(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row per application id and issue, using a single aggregation over both tables."""
    combined = applications.select(
        "application_id", is_true(is_approved()).alias("approved")
    ).unionByName(loans.select("application_id", "loan_id"), allowMissingColumns=True)
    status_by_id = (
        combined.filter(F.isnotnull("application_id"))
        .groupBy("application_id")
        .agg(
            F.max("approved").alias("approved"),
            F.min("loan_id").alias("first_loan"),
            F.max("loan_id").alias("last_loan"),
        )
    )
    approved = F.col("approved")
    funded = F.isnotnull("first_loan")
    issues = F.array(
        F.when(approved & ~funded, "APPROVED_NOT_FUNDED")
        .when(approved.isNull(), "NO_APPLICATION")
        .when(funded & ~approved, "FUNDED_NOT_APPROVED"),
        F.when(F.col("first_loan") != F.col("last_loan"), "FUNDED_TWICE"),
    )
    return status_by_id.select(
        "application_id", F.explode(issues).alias("issue")
    ).dropna()
