"""Detect calm and turbulent market regimes with a two-state hidden Markov model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, signum, when, zeroifnull

from quotemill.functions.numbers import is_positive
from quotemill.jobs import job
from quotemill.plans.warehouse.daily import (
    CLASS_DAY_KEY,
    read_daily,
    filter_valid_returns,
)

_EM_ITERATIONS = 50

# Pseudocounts for staying in and leaving a regime. They keep a short history from switching regime every day.
_PRIOR_TRANSITIONS = np.array([[4.0, 1.0], [1.0, 4.0]])


@job
def market_regimes(spark: SparkSession, source: str) -> DataFrame:
    """Label each asset class and day ``calm`` or ``turbulent``, with the probability and the input metrics.

    The labels are not point-in-time: each uses the class's full history, including later days.
    """
    return label_regimes(
        compute_market_conditions(
            filter_valid_returns(read_daily(spark, source, "asset_type"))
        )
    )


def compute_market_conditions(returns_df: DataFrame) -> DataFrame:
    """Compute mean absolute return, breadth (net share of advancers) and relative turnover per class and day.

    Turnover is normalized by each asset's own geometric mean, so listings and delistings do not shift it.
    """
    log_turnover = when(is_positive("volume_usd"), log("volume_usd"))
    normalized_df = returns_df.withColumn(
        "excess", log_turnover - avg(log_turnover).over(Window.partitionBy("asset_id"))
    )
    return normalized_df.groupBy(*CLASS_DAY_KEY).agg(
        count("*").alias("assets"),
        avg(F.abs("return_1d")).alias("mean_abs_return"),
        avg(signum("return_1d")).alias("breadth"),
        exp(zeroifnull(avg("excess"))).alias("relative_turnover"),
    )


def label_regimes(conditions_df: DataFrame) -> DataFrame:
    """Fit one model per asset class and label each day. Each group holds only one row per day."""
    schema = f"{conditions_df.schema.toDDL()}, turbulent_probability DOUBLE"
    scored_df = conditions_df.groupBy("asset_type").applyInPandas(
        _fit_regime_hmm, schema
    )
    return scored_df.withColumn(
        "regime",
        when(col("turbulent_probability") > 0.5, "turbulent").otherwise("calm"),
    )


def _fit_regime_hmm(days: pd.DataFrame) -> pd.DataFrame:
    """Fit a Gaussian HMM with tied variances using Baum-Welch. The state with larger absolute returns is turbulent."""
    days = days.sort_values("price_date")
    raw_features = np.column_stack(
        [
            np.log(days.mean_abs_return + 1e-6),
            days.breadth.abs(),
            np.log(days.relative_turnover),
        ]
    )
    features = (raw_features - raw_features.mean(axis=0)) / raw_features.std(
        axis=0
    ).clip(1e-6)
    if np.ptp(raw_features[:, 0]) < 1e-9:
        return days.assign(turbulent_probability=0.0)

    state_probs = np.eye(2)[(features[:, 0] > 0).astype(int)]
    transition_counts = state_probs[:-1].T @ state_probs[1:]
    for _ in range(_EM_ITERATIONS):
        means = state_probs.T @ features / state_probs.sum(axis=0).clip(1e-9)[:, None]
        squared_errors = (features[:, None, :] - means) ** 2
        variances = (
            (state_probs[:, :, None] * squared_errors)
            .sum(axis=1)
            .mean(axis=0)
            .clip(0.05)
        )
        neg_log_likelihoods = 0.5 * (squared_errors / variances).sum(axis=2)
        smoothed_counts = transition_counts + _PRIOR_TRANSITIONS
        likelihoods = np.exp(
            neg_log_likelihoods.min(axis=1, keepdims=True) - neg_log_likelihoods
        )
        state_probs, transition_counts = _forward_backward(
            likelihoods, smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
    return days.assign(turbulent_probability=state_probs[:, means[:, 0].argmax()])


def _forward_backward(
    likelihoods: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior state probabilities and the expected transition counts."""
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    for day in range(1, len(likelihoods)):
        forward[day] *= forward[day - 1] @ transition_matrix / forward[day - 1].sum()
        backward[-day - 1] = (
            transition_matrix
            @ (likelihoods[-day] * backward[-day])
            / backward[-day].sum()
        )
    state_probs = forward * backward
    joint_probs = (
        forward[:-1, :, None]
        * transition_matrix
        * (likelihoods * backward)[1:, None, :]
    )
    return state_probs / state_probs.sum(axis=1, keepdims=True), (
        joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
