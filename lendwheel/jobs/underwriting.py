"""Jobs that underwrite pending requests and write the decisions, review queue and memos."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendwheel.operators import memos, review
from lendwheel.operators.underwriting import (
    OUTCOME_COLUMNS,
    decide_requests,
    underwrite,
)
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.sources.tables import read_table
from lendwheel.storage.scratch import materialize, create_scratch_dir
from lendwheel.storage.stored import StoredTable


def underwrite_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Write each request's full decision record to ``decisions`` and return the outcomes."""
    decisions = underwrite(
        read_table(spark, data_dir, "credit_requests"), policy, as_of
    )
    return _write_table(decisions, output_dir, "decisions").select(
        "request_id", *OUTCOME_COLUMNS
    )


def credit_memos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Write a human-readable memo per request to ``credit_memos``, keyed by ``request_id``."""
    decisions = underwrite(_load_requests_sorted_by_id(spark, data_dir), policy, as_of)
    return _write_table(memos.credit_memos(decisions), output_dir, "credit_memos")


def manual_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Write the analysts' ``review_queue`` and return every request with its recommendation."""
    requests = read_table(spark, data_dir, "credit_requests")
    decision_columns = [*requests.columns, *OUTCOME_COLUMNS]
    decisions = materialize(
        decide_requests(requests, policy, as_of).selectExpr(
            *decision_columns, "exact_ltv"
        )
    )
    queue = review.review_queue(decisions, policy.review).select(
        *decision_columns, *review.REVIEW_COLUMNS
    )
    return review.build_review_recommendations(
        decisions, _write_table(queue, output_dir, "review_queue")
    )


def review_memos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Write an analyst memo per reviewed request to ``review_memos``, keyed by ``request_id``."""
    decisions = underwrite(_load_requests_sorted_by_id(spark, data_dir), policy, as_of)
    queue = review.review_queue(decisions, policy.review)
    return _write_table(memos.review_memos(queue), output_dir, "review_memos")


def _load_requests_sorted_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests sorted within partitions, so memo lookups can use the Parquet page index."""
    requests = read_table(spark, data_dir, "credit_requests")
    return requests.sortWithinPartitions("request_id")


def _write_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    return StoredTable(
        spark, output_dir or create_scratch_dir(spark, name), name
    ).replace(df)
