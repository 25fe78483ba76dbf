"""Markov chain projection of the loan book from observed roll rates between delinquency stages.

Defaulted and paid-off are absorbing states, as is any stage with no observed outgoing transitions.
One pass over the servicing updates counts both the transitions and the current stages. The
transition matrix is 7x7.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwheel.functions.aggregates import sum_or_zero
from lendwheel.operators.servicing import (
    TERMINAL_STAGES,
    STAGES,
    build_stage_transitions,
)
from lendwheel.relational.rows import create_literal_df
from lendwheel.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema

_PROJECTION_SCHEMA = build_schema(months_ahead=INT, stage=TEXT, expected_loans=DOUBLE)
_OUTLOOK_SCHEMA = build_schema(
    stage=TEXT, loans=LONG, balance=DOUBLE, default_probability=DOUBLE
)


class _MarkovChain(NamedTuple):
    """Current loan count and balance per stage, and the monthly transition matrix."""

    loans: np.ndarray
    balances: np.ndarray
    roll_rates: np.ndarray

    def after(self, months: int) -> np.ndarray:
        return np.linalg.matrix_power(self.roll_rates, months)


def delinquency_projection(updates: DataFrame, months: int = 24) -> DataFrame:
    """Project the expected loan count per stage for each month from now to ``months`` ahead."""
    chain = _estimate_markov_chain(updates)
    rows = [
        (months_ahead, stage, expected_loans)
        for months_ahead in range(months + 1)
        for stage, expected_loans in zip(
            STAGES, chain.loans @ chain.after(months_ahead)
        )
    ]
    return create_literal_df(updates.sparkSession, rows, _PROJECTION_SCHEMA)


def balance_at_risk(updates: DataFrame, months: int = 12) -> DataFrame:
    """Compute each open stage's probability of default within ``months`` and its balance at risk.

    ``balance_at_risk`` is the current balance times that probability. It is the basis for a loss
    allowance and does not account for interim repayments or post-default recoveries.
    """
    chain = _estimate_markov_chain(updates)
    default_probabilities = chain.after(months)[:, STAGES.index("DEFAULT")]
    stage_rows = zip(STAGES, chain.loans, chain.balances, default_probabilities)
    open_stage_rows = [row for row in stage_rows if row[0] not in TERMINAL_STAGES]
    return create_literal_df(
        updates.sparkSession, open_stage_rows, _OUTLOOK_SCHEMA
    ).withColumn("balance_at_risk", F.col("balance") * F.col("default_probability"))


def _estimate_markov_chain(updates: DataFrame) -> _MarkovChain:
    # Safe to collect: at most one row per pair of stages, plus two per stage.
    transition_stats = (
        build_stage_transitions(updates)
        .groupBy("from_stage", "to_stage", F.isnull("next_month"))
        .agg(F.count("*"), sum_or_zero("remaining_balance"))
    )
    num_stages = len(STAGES)
    loan_counts = np.zeros(num_stages, dtype=np.int64)
    balances = np.zeros(num_stages)
    transition_counts = np.zeros((num_stages, num_stages))
    for from_stage, to_stage, is_latest, count, balance in transition_stats.collect():
        from_index = STAGES.index(from_stage)
        if is_latest:
            loan_counts[from_index], balances[from_index] = count, balance
        elif to_stage and from_stage not in TERMINAL_STAGES:
            transition_counts[from_index, STAGES.index(to_stage)] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    return _MarkovChain(
        loan_counts,
        balances,
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
    )
