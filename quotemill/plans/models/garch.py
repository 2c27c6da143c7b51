"""Per-asset GARCH(1,1) model with variance targeting: the long-run variance is fixed at the mean squared return."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exists

from quotemill.jobs import job
from quotemill.operators.skew import repartition_for_parallelism
from quotemill.plans.models.series import build_return_series
from quotemill.plans.warehouse.daily import read_daily

# Keep alpha + beta below 1 so that the variance reverts to its long-run level.
MAX_PERSISTENCE = 0.99

_GRID_STEP = 0.05
_REFINEMENT_ROUNDS = 6
_ASSETS_PER_CHUNK = 128
_FIT_SCHEMA = "asset_id long, days long, alpha double, beta double, log_likelihood double, next_volatility double"


@job
def volatility_model_per_asset(spark: SparkSession, source: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each asset's daily returns and forecast its next-day volatility."""
    return fit_garch(build_return_series(read_daily(spark, source)))


def fit_garch(series_df: DataFrame) -> DataFrame:
    """Fit each asset by Gaussian maximum likelihood, skipping assets whose returns are all zero."""
    nonzero_series_df = series_df.filter(exists("returns", lambda x: x != 0)).select(
        "asset_id", "returns"
    )
    return repartition_for_parallelism(nonzero_series_df, ["asset_id"]).mapInArrow(
        _fit_batches, _FIT_SCHEMA
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ASSETS_PER_CHUNK):
            yield _fit_by_grid_search(batch.slice(start, _ASSETS_PER_CHUNK))


def _fit_by_grid_search(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Search a coarse grid first, since the likelihood may have local maxima, then refine around the best point."""
    lengths = pc.list_value_length(batch["returns"]).to_numpy().astype(np.int64)
    observed_mask = np.arange(lengths.max()) < lengths[:, None]
    squared_returns = np.zeros(observed_mask.shape)
    squared_returns[observed_mask] = pc.list_flatten(batch["returns"]).to_numpy() ** 2

    coarse_grid = np.mgrid[0:1:_GRID_STEP, 0:1:_GRID_STEP].reshape(2, -1)
    fine_grids = (
        np.mgrid[-2:3, -2:3].reshape(2, -1) * _GRID_STEP / 2**level
        for level in range(1, _REFINEMENT_ROUNDS + 1)
    )
    grids = [coarse_grid[:, coarse_grid.sum(axis=0) <= MAX_PERSISTENCE], *fine_grids]
    alpha = beta = np.zeros(len(batch))
    for alpha_steps, beta_steps in grids:
        alphas = (alpha[:, None] + alpha_steps).clip(0)
        betas = (beta[:, None] + beta_steps).clip(0)
        is_feasible = alphas + betas <= MAX_PERSISTENCE
        alphas = np.where(is_feasible, alphas, alpha[:, None])
        betas = np.where(is_feasible, betas, beta[:, None])
        log_likelihoods, variances = _run_garch_filter(
            squared_returns, observed_mask, alphas, betas
        )
        best_idx = np.arange(len(batch)), log_likelihoods.argmax(axis=1)
        alpha, beta = alphas[best_idx], betas[best_idx]
    arrays = [
        batch["asset_id"],
        lengths,
        alpha,
        beta,
        log_likelihoods[best_idx],
        np.sqrt(variances[best_idx]),
    ]
    return pa.record_batch(
        arrays,
        names=[
            "asset_id",
            "days",
            "alpha",
            "beta",
            "log_likelihood",
            "next_volatility",
        ],
    )


def _run_garch_filter(
    squared_returns: np.ndarray,
    observed_mask: np.ndarray,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and one-step-ahead variance for each asset and candidate (alpha, beta) pair."""
    long_run_variance = (squared_returns.sum(axis=1) / observed_mask.sum(axis=1))[
        :, None
    ]
    omega = (1 - alphas - betas) * long_run_variance
    variance = np.broadcast_to(long_run_variance, alphas.shape)
    loss = np.zeros(alphas.shape)
    for squared_return, is_observed in zip(
        squared_returns.T[:, :, None], observed_mask.T[:, :, None]
    ):
        loss += is_observed * (np.log(variance) + squared_return / variance)
        variance = np.where(
            is_observed, omega + alphas * squared_return + betas * variance, variance
        )
    return -0.5 * loss, variance
