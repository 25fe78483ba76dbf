"""Gini-optimal credit score bands for separating defaults, used to validate the policy tiers."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.operators.loan_book import funded_applications, has_plausible_score
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, INT, LONG, build_schema

_SCHEMA = build_schema(
    band=INT,
    min_score=INT,
    max_score=INT,
    loans=LONG,
    defaults=LONG,
    default_rate_pct=DOUBLE,
)


def learned_tier_cutoffs(
    applications: DataFrame, loans: DataFrame, num_bands: int = 5, min_percent: int = 5
) -> DataFrame:
    """Split funded applications into contiguous score bands that minimise Gini impurity.

    Bands are returned highest score first. Each holds at least ``min_percent`` of the rows; the
    result is empty if no split meets that constraint. Spark aggregates loan and default counts for
    each of the 551 possible scores, and the exact optimal split is then computed on the driver.
    """
    score_counts = sorted(
        funded_applications(applications.filter(has_plausible_score()), loans)
        .groupBy("credit_score")
        .agg(
            F.count("*").alias("funded"),
            F.count_if(F.col("defaults") > 0).alias("defaulted"),
        )
        .collect()
    )
    cum_funded = np.cumsum([0] + [row.funded for row in score_counts])
    cum_defaulted = np.cumsum([0] + [row.defaulted for row in score_counts])
    min_band_size = max(1, math.ceil(Fraction(int(cum_funded[-1]) * min_percent, 100)))
    splits = _find_optimal_splits(cum_funded, cum_defaulted, num_bands, min_band_size)

    rows = []
    for i, (start, end) in enumerate(pairwise(splits)):
        size = int(cum_funded[end] - cum_funded[start])
        defaults = int(cum_defaulted[end] - cum_defaulted[start])
        score_range = (
            score_counts[start].credit_score,
            score_counts[end - 1].credit_score,
        )
        rows.append(
            (num_bands - i, *score_range, size, defaults, 100 * defaults / size)
        )
    return create_literal_df(applications.sparkSession, sorted(rows), _SCHEMA)


def _find_optimal_splits(
    cum_funded: np.ndarray,
    cum_defaulted: np.ndarray,
    num_bands: int,
    min_band_size: int,
) -> tuple[int, ...]:
    """Return the optimal band boundaries as indices into the cumulative counts.

    Uses dynamic programming from the highest score down. Candidate band ends are selected in
    floating point and then compared as exact fractions, so rounding error cannot hide a tie. Ties
    resolve to the lowest indices.
    """
    num_scores = len(cum_funded) - 1
    best_by_start = {num_scores: (Fraction(0), (num_scores,))}
    for _ in range(num_bands):
        ends = np.array(list(best_by_start), dtype=int)
        suffix_impurity = np.array(
            [float(impurity) for impurity, _ in best_by_start.values()]
        )
        next_best_by_start = {}
        for start in range(num_scores):
            sizes = cum_funded[ends] - cum_funded[start]
            defaults = cum_defaulted[ends] - cum_defaulted[start]
            feasible = sizes >= min_band_size
            if not feasible.any():
                continue
            approx_impurity = suffix_impurity + defaults / np.maximum(sizes, 1) * (
                sizes - defaults
            )
            near_min = feasible & (
                approx_impurity <= approx_impurity[feasible].min() * (1 + 1e-12)
            )
            candidates = zip(
                ends[near_min].tolist(),
                sizes[near_min].tolist(),
                defaults[near_min].tolist(),
            )
            impurity, best_end = min(
                (
                    Fraction(num_defaults * (size - num_defaults), size)
                    + best_by_start[end][0],
                    end,
                )
                for end, size, num_defaults in candidates
            )
            next_best_by_start[start] = impurity, (start, *best_by_start[best_end][1])
        best_by_start = next_best_by_start
    return best_by_start[0][1] if 0 in best_by_start else ()
