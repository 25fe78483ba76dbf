"""Probability-of-default model, trained on older funded applications and tested on newer ones."""

import hashlib
import math
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendwheel.functions.columns import clamp, first_match
from lendwheel.functions.dates import parse_strict_date
from lendwheel.models.logistic import fit_logistic, sigmoid
from lendwheel.models.scaling import ColumnStats, compute_column_stats, linear_predictor
from lendwheel.operators.loan_book import (
    has_plausible_ratio,
    has_plausible_score,
    with_outcomes,
)
from lendwheel.operators.risk import compute_auc_and_gini
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, TEXT, build_schema
from lendwheel.storage.stored import StoredTable

TRAIN = "train"
TEST = "test"
UNFUNDED = "unfunded"
TRAIN_CUTOFF_DATE = date(2024, 1, 1)
INPUT_COLUMNS = (
    "credit_score",
    "annual_income",
    "loan_amount",
    "ltv_ratio",
    "dti_ratio",
    "term_months",
)
MODEL_SCHEMA = build_schema(feature=TEXT, mean=DOUBLE, deviation=DOUBLE, weight=DOUBLE)

_INTERCEPT = "intercept"
# Light regularisation keeps weights finite on small or separable data and barely affects large data.
_L2_PENALTY = 5.0
_MAX_Z_SCORE = 4.0
# Floating-point sums vary slightly between runs, so round the stored model for reproducibility.
_STORED_DECIMALS = 9


class ModelError(ValueError):
    """Raised when a stored model is unreadable or is not a valid default-risk model."""


def assign_split_roles(
    applications: DataFrame, loans: DataFrame, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Return each application's inputs, split ``role`` and ``defaulted`` label (null if unfunded)."""
    funded = F.col("funded")
    role = first_match(
        [
            (~funded, UNFUNDED),
            (parse_strict_date("application_date") < F.lit(train_before), TRAIN),
        ],
        TEST,
    )
    return with_outcomes(applications, loans).select(
        "application_id",
        role.alias("role"),
        F.when(funded, F.col("defaulted")).alias("defaulted"),
        *INPUT_COLUMNS,
    )


def train(df: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and return one row per feature and intercept."""
    features = _feature_columns()
    train_df = df.filter(F.col("role") == TRAIN).select(
        F.col("defaulted").cast("int").alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    stats = compute_column_stats(train_df, train_df.columns)
    label_stats = stats["label"]
    scaled_features = [
        _preprocess_feature(F.col(name), stats[name]) for name in features
    ]
    coefficients = fit_logistic(
        train_df, "label", label_stats.mean, scaled_features, _L2_PENALTY
    )
    if coefficients is None:
        # With only one class, fall back to an intercept-only model of the smoothed default rate.
        num_defaults = label_stats.mean * label_stats.count
        coefficients = [
            math.log((num_defaults + 0.5) / (label_stats.count - num_defaults + 0.5))
        ] + [0] * len(features)

    terms = [(_INTERCEPT, 0, 0, coefficients[0])] + [
        (name, stats[name].mean, stats[name].deviation, weight)
        for name, weight in zip(features, coefficients[1:])
    ]
    rounded_terms = [
        (name, *(float(f"{value:.{_STORED_DECIMALS}g}") for value in values))
        for name, *values in terms
    ]
    return create_literal_df(df.sparkSession, rounded_terms, MODEL_SCHEMA)


def load(table: StoredTable) -> DataFrame:
    """Load a stored model, raising ``ModelError`` if it is unreadable or incomplete."""
    try:
        return create_literal_df(
            table.spark, _collect_model_terms(table.read()).values(), MODEL_SCHEMA
        )
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        raise ModelError(
            f"there is no readable default model at {table.location}"
        ) from error


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted ``default_probability`` to a DataFrame with the model's input columns."""
    terms = _collect_model_terms(model)
    features = _feature_columns()
    scaled_features = [
        _preprocess_feature(
            feature, ColumnStats(0, terms[name].mean, terms[name].deviation)
        )
        for name, feature in features.items()
    ]
    weights = [terms[name].weight for name in features]
    log_odds = linear_predictor(terms[_INTERCEPT].weight, weights, scaled_features)
    return df.withColumn("default_probability", sigmoid(log_odds))


def score_requests(decisions: DataFrame, model: DataFrame) -> DataFrame:
    """Score each decided request and tag it with ``model_id``, a hash of the model's terms."""
    column_mapping = {
        "loan_amount": F.col("loan_amount_requested"),
        "ltv_ratio": F.col("ltv"),
        "dti_ratio": F.col("back_end_dti"),
        "term_months": F.col("term"),
    }
    model_hash = hashlib.sha256(
        repr(sorted(map(tuple, _collect_model_terms(model).values()))).encode()
    )
    return (
        score(decisions.withColumns(column_mapping), model)
        .select("request_id", "decision", "credit_tier", "default_probability")
        .withColumn("model_id", F.lit(model_hash.hexdigest()[:16]))
    )


def evaluate_holdout_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test split for the model and a credit-score-only baseline."""
    rankings = {
        "model": F.col("default_probability"),
        "credit_score_alone": F.coalesce(
            -F.col("credit_score").cast("double"), F.lit(math.inf)
        ),
    }
    test_df = scored_df.filter(F.col("role") == TEST).withColumns(rankings)
    return compute_auc_and_gini(
        test_df, {"default": F.col("defaulted")}, list(rankings)
    ).select(
        F.col("factor").alias("ranking"),
        F.col("positives").alias("defaults"),
        F.col("negatives").alias("other_loans"),
        "auc",
    )


def _collect_model_terms(model: DataFrame) -> dict[str, Row]:
    expected = sorted([_INTERCEPT, *_feature_columns()])
    terms = model.select(*MODEL_SCHEMA.names).dropna().take(len(expected) + 1)
    if sorted(term.feature for term in terms) != expected:
        raise ModelError(
            f"a default model has one whole row for each of {', '.join(expected)}"
        )
    return {term.feature: term for term in terms}


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. Implausible values are treated as missing."""
    return {
        "score": F.when(has_plausible_score(), F.col("credit_score")),
        "ltv": F.when(has_plausible_ratio("ltv_ratio"), F.col("ltv_ratio")),
        "dti": F.when(has_plausible_ratio("dti_ratio"), F.col("dti_ratio")),
        "log_income": F.log("annual_income"),
        "log_amount": F.log("loan_amount"),
        "log_term": F.log("term_months"),
    }


def _preprocess_feature(feature: Column, stats: ColumnStats) -> Column:
    """Standardise a feature, clip outliers and impute missing values with the mean."""
    clipped = clamp(stats.standardise(feature), -_MAX_Z_SCORE, _MAX_Z_SCORE)
    return F.coalesce(clipped, F.lit(0.0))
