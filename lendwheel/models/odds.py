"""Approval and default odds ratios for credit score, LTV and DTI."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.concurrency import run_concurrently
from lendwheel.models.logistic import fit_logistic
from lendwheel.models.scaling import compute_column_stats
from lendwheel.operators.loan_book import (
    RISK_PROFILE_COLUMNS,
    has_plausible_profile,
    outcome_targets,
    with_outcomes,
)
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from lendwheel.storage.scratch import materialize

_SCHEMA = build_schema(target=TEXT, factor=TEXT, rows_used=LONG, odds_ratio=DOUBLE)


def compute_odds_ratios(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each target's odds ratio for a one-standard-deviation increase in each feature.

    Fits an unregularised logistic regression on rows with plausible values. Ratios are null for a
    target with no unique finite solution. The intercept row holds the odds at the feature means.
    """
    targets = outcome_targets()
    labelled = materialize(
        with_outcomes(applications.filter(has_plausible_profile()), loans).select(
            *RISK_PROFILE_COLUMNS,
            *(outcome.cast("int").alias(name) for name, outcome in targets.items())
        )
    )
    spark = applications.sparkSession
    results = run_concurrently(
        spark, (partial(_fit_target, labelled, target) for target in targets)
    )
    return create_literal_df(spark, [row for rows in results for row in rows], _SCHEMA)


def _fit_target(labelled: DataFrame, target: str) -> list[tuple]:
    train_df = labelled.filter(F.isnotnull(target))
    stats = compute_column_stats(train_df, [target, *RISK_PROFILE_COLUMNS])
    features = [stats[name].standardise(F.col(name)) for name in RISK_PROFILE_COLUMNS]
    coefficients = fit_logistic(train_df, target, stats[target].mean, features)
    return [
        (
            target,
            factor,
            stats[target].count,
            None if coefficients is None else _to_odds_ratio(coefficients[i]),
        )
        for i, factor in enumerate(("intercept", *RISK_PROFILE_COLUMNS))
    ]


def _to_odds_ratio(log_odds: float) -> float:
    try:
        return math.exp(log_odds)
    except OverflowError:
        return math.inf
