"""Linear regression of interest rate on score, LTV and term, used to detect pricing outliers."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.models.scaling import linear_predictor
from lendwheel.operators.loan_book import (
    has_plausible_ratio,
    has_plausible_score,
    is_approved,
)
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, LONG, build_schema

PREDICTORS = ("credit_score", "ltv_ratio", "term_months")
MODEL_SCHEMA = build_schema(
    rows_used=LONG,
    intercept=DOUBLE,
    **dict.fromkeys(PREDICTORS, DOUBLE),
    rms_error=DOUBLE
)
# An outlier's absolute residual exceeds both this RMSE multiple and this many percentage points.
OUTLIER_RMSE_MULTIPLIER = 3
OUTLIER_MIN_RESIDUAL = 0.01
_COLLINEARITY_TOLERANCE = 1e-11


def filter_priced_loans(applications: DataFrame) -> DataFrame:
    """Return approved applications with a non-null rate and plausible predictor values."""
    is_plausible = has_plausible_score() & has_plausible_ratio("ltv_ratio")
    has_terms = F.isnotnull("interest_rate") & (F.col("term_months") > 0)
    return applications.filter(is_approved() & has_terms & is_plausible)


def fit(priced_loans: DataFrame) -> DataFrame:
    """Fit a least-squares model from a single-pass covariance matrix and return it as one row.

    Constant or collinear predictors are supported, since the fitted values remain unique.
    """
    columns = [*PREDICTORS, "interest_rate"]
    upper_indices = np.triu_indices(len(columns))
    count, means, covariances = priced_loans.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
    ).first()
    if not count:
        return create_literal_df(
            priced_loans.sparkSession, [[0] * len(MODEL_SCHEMA)], MODEL_SCHEMA
        )

    cov_matrix = np.zeros((len(columns), len(columns)))
    cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]
    std = np.sqrt(np.diag(cov_xx))
    std[std == 0] = 1.0
    correlation = cov_xx / np.outer(std, std)
    slopes = (
        np.linalg.lstsq(correlation, cov_xy / std, rcond=_COLLINEARITY_TOLERANCE)[0]
        / std
    )

    intercept = means[-1] - slopes @ means[:-1]
    rms_error = math.sqrt(max(cov_matrix[-1, -1] - slopes @ cov_xy, 0.0))
    model_row = count, intercept, *slopes, rms_error
    return create_literal_df(priced_loans.sparkSession, [model_row], MODEL_SCHEMA)


def flag_rate_outliers(priced_loans: DataFrame, model: DataFrame) -> DataFrame:
    """Return each loan with its predicted ``expected_rate`` and an ``unusual`` outlier flag."""
    model_row = model.first()
    slopes = [model_row[name] for name in PREDICTORS]
    expected = linear_predictor(
        model_row.intercept, slopes, [F.col(name) for name in PREDICTORS]
    )
    tolerance = max(OUTLIER_MIN_RESIDUAL, OUTLIER_RMSE_MULTIPLIER * model_row.rms_error)
    return priced_loans.select(
        "application_id",
        "interest_rate",
        expected.alias("expected_rate"),
        (F.abs(F.col("interest_rate") - expected) > tolerance).alias("unusual"),
    )
