"""Detect stock splits by comparing unadjusted closes with the feed's adjusted returns.

The *level* is the log close minus the cumulative log return. A real price move, even a crash, leaves it
unchanged. A bad tick shifts it for one day, and a split shifts it permanently. A rolling median
distinguishes the two.

When a return is missing, a crash shifts the level just as a split does. Adjusting away a real crash is worse
than missing a split, so such a step is flagged but not adjusted.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    pmod,
    product,
    rint,
    row_number,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from quotemill.functions.market import rebase_100
from quotemill.functions.numbers import is_finite, is_positive
from quotemill.jobs import job
from quotemill.plans.warehouse.assets import filter_by_asset_type
from quotemill.plans.warehouse.daily import (
    asset_date_window,
    class_date_window,
    read_daily,
)
from quotemill.schemas import ASSET_KEY
from quotemill.settings import STOCK

# Recognized split ratios up to 3-for-1. Larger ratios are assumed to be integers.
SMALL_SPLIT_RATIOS = (5 / 4, 4 / 3, 3 / 2, 5 / 3, 2.0, 5 / 2, 3.0)

# A day's last snapshot only approximates its close, so a step may deviate from the split ratio. In log space,
# the deviation must be within both the absolute tolerance and the relative one, which is tighter for small ratios.
RATIO_TOLERANCE, RELATIVE_TOLERANCE = 0.08, 0.2

# A close is treated as a bad tick if its level deviates from the rolling median by more than this factor.
BAD_TICK_FACTOR = 1.4


@job
def split_adjusted_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Adjust each stock's daily closes for splits and rebase them to 100, so that charts show no false crashes.

    ``split_ratio`` is new shares per old share on a split's effective date, and null on other days.
    ``adjusted_close`` is on the current share basis. When ``repaired`` is true, the stored close was a bad
    tick and the adjusted close is implied from the returns. ``uncertain`` flags a step that looks like a
    split but is left unadjusted, because a return since the previous close is missing.
    """
    return adjust_for_splits(detect_splits(_read_daily_stock_prices(spark, source)))


@job
def share_splits(spark: SparkSession, source: str) -> DataFrame:
    """List the detected stock splits with their effective date and ratio of new shares to old."""
    splits_df = detect_splits(_read_daily_stock_prices(spark, source)).filter(
        col("split_ratio").isNotNull()
    )
    return splits_df.select("asset_id", "symbol", "price_date", "split_ratio")


def detect_splits(daily_df: DataFrame) -> DataFrame:
    """Return the days with a valid close, adding ``split_ratio``, ``uncertain`` and the log ``error`` of bad ticks.

    Two closes are required to confirm a split. Days without a close still contribute to the cumulative return.
    """
    log_return = when(is_finite("return_1d"), log1p("return_1d"))
    cumulative_df = _with_gap_flag(daily_df).withColumns(
        {
            "growth": F.sum(zeroifnull(log_return)).over(asset_date_window()),
            "unknowns": count_if(log_return.isNull() | col("follows_gap")).over(
                asset_date_window()
            ),
        }
    )
    levels_df = cumulative_df.filter(is_positive("close_price")).withColumns(
        {
            "level": log("close_price") - col("growth"),
            "unexplained": col("unknowns") > lag("unknowns").over(asset_date_window()),
        }
    )
    windowed_df = levels_df.withColumn(
        "nearby", collect_list("level").over(asset_date_window().rowsBetween(-2, 2))
    )
    # The second and second-to-last windows hold four levels. Use the three centred on the row to keep the size odd.
    slice_start = when(row_number().over(asset_date_window()) == 2, 1).otherwise(2)
    window_levels = when(
        size("nearby") == 4, F.slice("nearby", slice_start, 3)
    ).otherwise(col("nearby"))
    smoothed_df = windowed_df.withColumn(
        "median", sort_array(window_levels)[shiftright(size(window_levels), 1)]
    )

    # The first and last closes have only one neighbour, so they cannot be validated if a return in between is missing.
    has_gap_before = col("unexplained")
    has_gap_after = lead("unexplained").over(asset_date_window())
    is_unverifiable = (has_gap_before.isNull() | has_gap_after.isNull()) & coalesce(
        has_gap_before, has_gap_after, lit(True)
    )
    error = col("level") - col("median")
    ratio = col("ratio")
    steps_df = smoothed_df.withColumn(
        "step", lag("median").over(asset_date_window()) - col("median")
    )
    return steps_df.withColumn("ratio", _infer_split_ratio(col("step"))).select(
        *daily_df.columns,
        when(~has_gap_before, ratio).alias("split_ratio"),
        (ratio.isNotNull() & has_gap_before).alias("uncertain"),
        when(
            (F.abs(error) > math.log(BAD_TICK_FACTOR)) & ~is_unverifiable, error
        ).alias("error"),
    )


def adjust_for_splits(closes_df: DataFrame) -> DataFrame:
    """Correct bad ticks, divide each close by all later split ratios, and rebase to 100 at the stock's first close."""
    ratio = coalesce("split_ratio", lit(1.0))
    adjustment_factor = product(ratio).over(Window.partitionBy("asset_id")) / product(
        ratio
    ).over(asset_date_window())
    adjusted_df = closes_df.withColumn(
        "adjusted_close",
        col("close_price") / exp(zeroifnull("error")) / adjustment_factor,
    )
    return adjusted_df.select(
        "asset_id",
        "symbol",
        "price_date",
        "close_price",
        "split_ratio",
        "adjusted_close",
        col("error").isNotNull().alias("repaired"),
        "uncertain",
        rebase_100(
            "adjusted_close", first("adjusted_close").over(asset_date_window())
        ).alias("value"),
    )


def _read_daily_stock_prices(spark: SparkSession, source: str) -> DataFrame:
    return filter_by_asset_type(read_daily(spark, source, *ASSET_KEY), STOCK)


def _with_gap_flag(daily_df: DataFrame) -> DataFrame:
    """Add ``follows_gap``: true if the stock missed a day on which others traded, or more than one weekday (a holiday)."""
    market_days_df = daily_df.select("asset_type", "price_date").distinct()
    # The calendar has only one row per day, so it is small enough to broadcast.
    calendar_df = broadcast(
        market_days_df.withColumn("market_day", row_number().over(class_date_window()))
    )
    days_since_epoch_monday = unix_date("price_date") + 3
    weekday_index = 5 * floor(days_since_epoch_monday / 7) + least(
        pmod(days_since_epoch_monday, lit(7)), lit(4)
    )
    market_days_elapsed, weekdays_elapsed = (
        index - lag(index).over(asset_date_window())
        for index in (col("market_day"), weekday_index)
    )
    joined_df = daily_df.join(calendar_df, ["asset_type", "price_date"])
    return joined_df.withColumn(
        "follows_gap", (market_days_elapsed > 1) | (weekdays_elapsed > 2)
    )


def _infer_split_ratio(step: Column) -> Column:
    """Match a drop in the level to the nearest split ratio, or return null if none is within tolerance.

    The ratio is one of ``SMALL_SPLIT_RATIOS``, a larger integer, or the reciprocal of either for a reverse split.
    """
    observed_ratio = exp(F.abs(step))
    candidates = (
        *map(lit, SMALL_SPLIT_RATIOS),
        greatest(rint(observed_ratio), lit(SMALL_SPLIT_RATIOS[-1])),
    )
    nearest = least(
        *(
            struct(
                F.abs(log(observed_ratio / ratio)).alias("miss"), ratio.alias("ratio")
            )
            for ratio in candidates
        )
    )
    is_split = nearest["miss"] <= least(
        lit(RATIO_TOLERANCE), RELATIVE_TOLERANCE * log(nearest["ratio"])
    )
    return when(is_split, F.pow(nearest["ratio"], signum(step)))
