"""Price bars: cleaned from provider downloads, built from trades, and rolled up to trading days."""

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    max_by,
    min_by,
    nanvl,
    sqrt,
    struct,
)

from quotemill.functions.aggregates import weighted_mean
from quotemill.functions.instants import floor_time, utc_date
from quotemill.functions.numbers import is_finite, is_positive
from quotemill.jobs import job
from quotemill.operators.constraints import any_null
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.operators.reshape import unpivot_fields
from quotemill.operators.skew import find_hot_keys
from quotemill.operators.timeline import with_timeline_columns
from quotemill.schemas import PROVIDER_BARS, TRADE_PRINTS
from quotemill.settings import BAR_WIDTH
from quotemill.sources.inputs import read_table

BAR_KEY = ("symbol", "bar_ts")
BAR_VALUES = ("open", "high", "low", "close", "volume")

# Volume accumulates while a bar is open, so the version with the highest volume is the final one.
BAR_PRECEDENCE = ("volume", "close", "high", "low", "open")


@job
def trade_bars(
    spark: SparkSession, source: str, *, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Build five-minute OHLCV bars from individual trades."""
    return aggregate_trades_to_bars(
        get_valid_trades(read_table(spark, source, TRADE_PRINTS)), width
    ).drop("weighted_price")


@job
def session_bar_summary(spark: SparkSession, source: str) -> DataFrame:
    """Roll five-minute bars up to trading days, with volume-weighted price and realized volatility."""
    return summarize_sessions(read_table(spark, source, PROVIDER_BARS))


def is_complete_bar() -> Column:
    """Check that all OHLCV values are non-null and finite. A provider's latest bar is often incomplete."""
    return reduce(operator.and_, map(is_finite, BAR_VALUES))


def unpivot_download(
    wide_df: DataFrame, id_cols: Sequence[str] = ("bar_ts",), label_col: str = "symbol"
) -> DataFrame:
    """Unpivot a download with columns such as ``BRK.B:Open`` into one row per symbol and bar.

    NaN is replaced with null, and ``complete`` flags bars that have all five OHLCV values.
    """
    bars = unpivot_fields(wide_df, id_cols, label_col, BAR_VALUES)
    cleaned_bars = bars.withColumns(
        {name: nanvl(name, lit(None)) for name in BAR_VALUES}
    )
    return cleaned_bars.withColumn("complete", ~any_null(BAR_VALUES))


def unpivot_downloads(wide_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Unpivot multiple downloads stored in one table with a shared schema.

    Columns are named by slot, such as ``3:Open``. ``manifest`` maps each ``download`` and ``slot``
    to a ``symbol``; slots missing from the manifest are unused and dropped.
    """
    slot_bars = unpivot_download(wide_df, ["download", "bar_ts"], "slot")
    bars = slot_bars.join(
        manifest.withColumn("slot", col("slot").cast("string")), ["download", "slot"]
    )
    return bars.select(*BAR_KEY, "download", *BAR_VALUES, "complete")


def get_valid_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated trades with a positive price and quantity."""
    return trades.filter(is_positive("price") & (col("quantity") > 0)).distinct()


def aggregate_trades_to_bars(
    trades: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Build one bar per symbol and interval that has trades. Timestamp ties are broken by trade ID."""
    sort_key = struct("trade_ts", "trade_id")
    return trades.groupBy("symbol", floor_time("trade_ts", width).alias("bar_ts")).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
        count("*").alias("trades"),
        weighted_mean("price", "quantity").alias("weighted_price"),
    )


def summarize_sessions(bars: DataFrame) -> DataFrame:
    """Aggregate by symbol and UTC date, using the final version of each complete bar with a positive close.

    Realized volatility is the square root of the day's sum of squared bar-to-bar log returns.
    """
    session_key = ["symbol", "price_date"]
    valid_bars = bars.filter(is_complete_bar() & (col("close") > 0)).withColumn(
        "price_date", utc_date("bar_ts")
    )
    deduped_bars = deduplicate_by_max(
        valid_bars, [*session_key, "bar_ts"], BAR_PRECEDENCE
    )
    lagged_bars = with_timeline_columns(
        deduped_bars,
        session_key,
        ["bar_ts"],
        previous={"before": "close"},
        hot=find_hot_keys(valid_bars, session_key),
    )
    log_return = log(col("close") / col("before"))
    return lagged_bars.groupBy(*session_key).agg(
        count("*").alias("bars"),
        min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "bar_ts").alias("close"),
        F.sum("volume").alias("volume"),
        weighted_mean("close", "volume").alias("weighted_price"),
        sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
    )
