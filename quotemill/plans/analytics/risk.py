"""Volatility, drawdown and market beta of each asset. Metrics are not annualized."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from quotemill.functions.aggregates import pearson_correlation, has_distinct_values
from quotemill.jobs import job
from quotemill.plans.warehouse.daily import (
    ASSET_DAY_KEY,
    CLASS_DAY_KEY,
    asset_date_window,
    read_daily,
    filter_valid_closes,
    filter_valid_returns,
)

# The standard daily decay factor for an exponentially weighted variance.
DEFAULT_DECAY = 0.94

# Relative tolerance, well above the floating-point error from summing the same returns in a different order.
_SUMMATION_TOLERANCE = 1e-12


@job
def rolling_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute each asset's volatility of daily returns over the trailing 7 and 30 calendar days."""
    returns_df = filter_valid_returns(read_daily(spark, source))
    return returns_df.select(
        *ASSET_DAY_KEY, "return_1d", *trailing_volatility(7), *trailing_volatility(30)
    )


@job
def ewma_volatility(
    spark: SparkSession, source: str, *, decay: float = DEFAULT_DECAY
) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) volatility per asset and day."""
    return with_ewma_volatility(
        filter_valid_returns(read_daily(spark, source)).select(
            *ASSET_DAY_KEY, "return_1d"
        ),
        decay,
    )


@job
def max_drawdown(spark: SparkSession, source: str) -> DataFrame:
    """Find each asset's largest peak-to-trough decline and its recovery date."""
    return compute_max_drawdowns(filter_valid_closes(read_daily(spark, source)))


@job
def asset_beta(spark: SparkSession, source: str, *, min_days: int = 20) -> DataFrame:
    """Estimate each asset's beta against the equal-weight market return of its asset class."""
    return fit_market_regressions(
        filter_valid_returns(read_daily(spark, source, "asset_type"))
    ).filter(col("days") >= min_days)


def trailing_volatility(window_days: int) -> tuple[Column, Column]:
    """Return the count and sample standard deviation of returns over the last ``window_days`` calendar days."""
    trailing_window = (
        Window.partitionBy("asset_id")
        .orderBy(unix_date("price_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        count("*").over(trailing_window).alias(f"days_{window_days}"),
        stddev_samp("return_1d")
        .over(trailing_window)
        .alias(f"volatility_{window_days}"),
    )


def with_ewma_volatility(
    returns_df: DataFrame, decay: float = DEFAULT_DECAY
) -> DataFrame:
    """Add ``volatility``, the square root of ``v = decay * v + (1 - decay) * r^2``, seeded with the first ``r^2``.

    Dividing each term by ``decay ^ offset`` turns the recurrence into a running sum. That factor would overflow
    on a long history, so the offset resets in fixed-size blocks and the variance is carried over between them.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_length = max(1, int(-100 / math.log10(decay)))
    index = col("_index")
    offset = col("_index") % block_length
    block_window = (
        Window.partitionBy("asset_id", index - offset)
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    variance_term = (
        when(index == 0, 1.0).otherwise(1 - decay) * col("return_1d") * col("return_1d")
    )
    block_variance = F.sum(variance_term * F.pow(decay, -offset)).over(
        block_window
    ) * F.pow(decay, offset)

    preceding_window = asset_date_window().rowsBetween(Window.unboundedPreceding, -1)
    block_end_variances = collect_list(
        when(offset == block_length - 1, col("_own"))
    ).over(preceding_window)
    carried_variance = aggregate(
        "_ends", lit(0.0), lambda acc, x: acc * decay**block_length + x
    )
    return (
        returns_df.withColumn("_index", row_number().over(asset_date_window()) - 1)
        .withColumn("_own", block_variance)
        .withColumn("_ends", block_end_variances)
        .select(
            *returns_df.columns,
            sqrt(col("_own") + carried_variance * F.pow(decay, offset + 1)).alias(
                "volatility"
            ),
        )
    )


def compute_max_drawdowns(closes_df: DataFrame) -> DataFrame:
    """Return each asset's maximum drawdown. Ties resolve to the earliest date; dates are null if there is no drawdown."""
    date = col("price_date")
    close = col("close_price")
    peaks_df = closes_df.withColumn("peak", F.max(close).over(asset_date_window()))
    drawdown = struct(
        (1 - close / col("peak")).alias("depth"),
        -unix_date(date),
        date.alias("date"),
        "peak",
    )
    drawdowns_df = peaks_df.withColumn(
        "worst", F.max(drawdown).over(Window.partitionBy("asset_id"))
    )
    has_drawdown = col("worst.depth") > 0
    peak = col("worst.peak")
    trough_date = col("worst.date")
    return drawdowns_df.groupBy("asset_id").agg(
        F.max("worst.depth").alias("max_drawdown"),
        F.min(when(has_drawdown & (close == peak), date)).alias("peak_date"),
        F.min(when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(when(has_drawdown & (date > trough_date) & (close >= peak), date)).alias(
            "recovery_date"
        ),
    )


def fit_market_regressions(returns_df: DataFrame) -> DataFrame:
    """Regress each asset's returns on its class's mean return (OLS). Estimates are null if that mean is constant."""
    market_df = returns_df.groupBy(*CLASS_DAY_KEY).agg(avg("return_1d").alias("market"))
    market_varies = F.max("market") - F.min("market") > _SUMMATION_TOLERANCE * F.max(
        F.abs("market")
    )
    slope = try_divide(covar_pop("return_1d", "market"), var_pop("market"))
    beta = when(
        market_varies, when(has_distinct_values("return_1d"), slope).otherwise(0.0)
    )
    # Safe to broadcast: the market table has one row per asset class and day.
    joined_df = returns_df.join(broadcast(market_df), list(CLASS_DAY_KEY))
    return joined_df.groupBy("asset_id").agg(
        count("*").alias("days"),
        beta.alias("beta"),
        (avg("return_1d") - beta * avg("market")).alias("alpha"),
        when(market_varies, pearson_correlation("return_1d", "market")).alias(
            "correlation"
        ),
    )
