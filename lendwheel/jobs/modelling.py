"""Jobs that train and persist loan-book models, then score with the persisted models."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendwheel.models import credit_loss, default_risk, segments, usual_rate
from lendwheel.operators import recoveries
from lendwheel.operators.loan_book import build_loan_positions
from lendwheel.operators.underwriting import decide_requests
from lendwheel.policy import STANDARD_AS_OF, STANDARD_POLICY, Policy
from lendwheel.sources.tables import read_loan_book, read_table
from lendwheel.storage.scratch import materialize, create_scratch_dir
from lendwheel.storage.stored import StoredTable

DEFAULT_MODEL = "default_risk_model"


def default_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a default-risk model on older funded applications and score every application.

    Writes the model to ``default_risk_model``. ``default_risk_quality`` compares its AUC on the
    newer holdout loans with a credit-score-only baseline.
    """
    output_table = partial(
        StoredTable, spark, output_dir or create_scratch_dir(spark, "default-risk")
    )
    split_df = default_risk.assign_split_roles(*read_loan_book(spark, data_dir))
    dataset = materialize(split_df, partition_by="role")
    model = output_table(DEFAULT_MODEL).replace(default_risk.train(dataset))
    scored = default_risk.score(dataset, model)
    output_table("default_risk_quality").replace(
        default_risk.evaluate_holdout_auc(scored)
    )
    return scored.select("application_id", "role", "defaulted", "default_probability")


def score_new_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
    as_of: date = STANDARD_AS_OF,
) -> DataFrame:
    """Write each pending request's decision and default probability to ``request_scores``.

    ``model_dir`` is the output directory of ``default_risk_scores``. If given, only that model and
    the requests are read. Otherwise, a model is first trained on the loan book and persisted.
    """
    output_dir = output_dir or create_scratch_dir(spark, "request-scores")
    decisions = decide_requests(
        read_table(spark, data_dir, "credit_requests"), policy, as_of
    )
    model = _load_default_model(spark, data_dir, output_dir, model_dir)
    scores = default_risk.score_requests(decisions, model)
    return (
        StoredTable(spark, output_dir, "request_scores")
        .replace(scores)
        .drop("model_id")
    )


def expected_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    recovery_rate: float | None = None,
) -> DataFrame:
    """Write expected loss per open loan to ``loan_losses`` and per tier to ``expected_loss``.

    ``recovery_rate`` is the fraction of a defaulted balance that is recovered. If omitted, it is
    estimated from the defaulted loans. See ``score_new_requests`` for ``model_dir``.
    """
    if recovery_rate is not None and not 0 <= recovery_rate <= 1:
        raise ValueError("the recovery rate must lie between 0 and 1")
    output_dir = output_dir or create_scratch_dir(spark, "expected-loss")
    output_table = partial(StoredTable, spark, output_dir)
    applications, loans = read_loan_book(spark, data_dir)
    positions = materialize(build_loan_positions(loans))
    if recovery_rate is None:
        entries = read_table(spark, data_dir, "loan_recoveries")
        recovery_rate = recoveries.recovery_rate(positions, entries)

    model = _load_default_model(spark, data_dir, output_dir, model_dir)
    scored = default_risk.score(applications, model)
    losses = output_table("loan_losses").replace(
        credit_loss.loan_losses(positions, scored, recovery_rate)
    )
    return output_table("expected_loss").replace(
        credit_loss.loss_by_tier(losses, recovery_rate)
    )


def rate_model_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write ``rate_model``, then flag approved loans priced far from the predicted rate."""
    table = StoredTable(
        spark, output_dir or create_scratch_dir(spark, "rate-model"), "rate_model"
    )
    priced_loans = usual_rate.filter_priced_loans(
        read_table(spark, data_dir, "applications")
    )
    return usual_rate.flag_rate_outliers(
        priced_loans, table.replace(usual_rate.fit(priced_loans))
    )


def borrower_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each applicant to one of five risk segments and write ``segment_profiles``."""
    table = StoredTable(
        spark, output_dir or create_scratch_dir(spark, "segments"), "segment_profiles"
    )
    segmented = segments.segment_borrowers(read_table(spark, data_dir, "applications"))
    table.replace(segments.segment_profiles(segmented))
    return segmented


def _load_default_model(
    spark: SparkSession, data_dir: str, output_dir: str, model_dir: str | None
) -> DataFrame:
    table = StoredTable(spark, model_dir or output_dir, DEFAULT_MODEL)
    if model_dir is None:
        split_df = default_risk.assign_split_roles(*read_loan_book(spark, data_dir))
        table.replace(
            default_risk.train(
                materialize(split_df.filter(split_df.role == default_risk.TRAIN))
            )
        )
    return default_risk.load(table)
