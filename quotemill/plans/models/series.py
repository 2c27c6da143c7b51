"""Collect each asset's daily returns into one row of arrays, and convert those rows to a matrix within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, size, sort_array, struct, unix_date

from quotemill.plans.warehouse.assets import with_asset_columns
from quotemill.plans.warehouse.daily import read_daily, filter_valid_returns
from quotemill.schemas import ASSET_DIM
from quotemill.sources.inputs import read_table

# Minimum number of returns needed for meaningful statistics on an asset or a pair of assets.
MIN_DAYS = 30


def build_return_series(daily_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return date-ordered ``days`` (since the epoch) and ``returns`` arrays for each asset with enough history."""
    entry = struct(unix_date("price_date").alias("day"), "return_1d")
    collected_df = (
        filter_valid_returns(daily_df)
        .groupBy("asset_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return collected_df.filter(size("entries") >= min_days).select(
        "asset_id",
        col("entries.day").alias("days"),
        col("entries.return_1d").alias("returns"),
    )


def read_class_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the output of ``build_return_series`` for ``source``, with each asset's ``asset_type`` added."""
    return with_asset_columns(
        build_return_series(read_daily(spark, source)),
        read_table(spark, source, ASSET_DIM),
        "asset_type",
    )


def to_return_matrix(
    series: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and an asset-by-day matrix of returns, with NaN for missing days."""
    days = pc.list_flatten(series["days"])
    calendar = np.sort(days.unique().to_numpy())
    row_idx = np.repeat(
        np.arange(len(series)),
        pc.list_value_length(series["days"]).fill_null(0).to_numpy(),
    )
    returns = np.full((len(series), len(calendar)), np.nan)
    returns[row_idx, np.searchsorted(calendar, days.to_numpy())] = pc.list_flatten(
        series["returns"]
    ).to_numpy()
    return calendar, returns


def centre_rows(returns: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and replace NaN with 0."""
    # Subtract the row minimum first so that a constant row becomes exactly zero, without rounding error.
    shifted = returns - np.fmin.reduce(returns, axis=1, keepdims=True, initial=np.inf)
    counts = (~np.isnan(returns)).sum(axis=1, keepdims=True)
    return np.nan_to_num(
        shifted - np.nansum(shifted, axis=1, keepdims=True) / counts.clip(1)
    )
