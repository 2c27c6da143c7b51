"""Gap and outlier detection for the price fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    when,
)

from quotemill.functions.numbers import is_finite, is_positive
from quotemill.jobs import job
from quotemill.operators.timeline import with_timeline_columns
from quotemill.plans.warehouse.daily import (
    CLASS_DAY_KEY,
    asset_date_window,
    class_date_window,
    read_daily,
)
from quotemill.schemas import PRICE_FACT
from quotemill.sources.inputs import read_table


@job
def snapshot_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find consecutive market days on which an asset has no prices but other assets in its class do."""
    return find_market_day_gaps(read_daily(spark, source, "asset_type"))


@job
def bad_price_ticks(
    spark: SparkSession, source: str, *, spike_factor: float = 5.0
) -> DataFrame:
    """Flag stored snapshots whose price is missing, non-positive or an isolated spike."""
    return flag_bad_prices(read_table(spark, source, PRICE_FACT), spike_factor)


def find_market_day_gaps(daily: DataFrame) -> DataFrame:
    """Return one row per gap after an asset's first day, marked ``ongoing`` if it reaches the last market day.

    Market days are the days on which the asset class has any data, so weekends and feed outages are not gaps.
    Gaps are detected by comparing the day indexes of consecutive rows, which avoids generating the missing dates.
    """
    asset_type_window = Window.partitionBy("asset_type")
    calendar = (
        daily.select(*CLASS_DAY_KEY)
        .distinct()
        .select(
            *CLASS_DAY_KEY,
            row_number().over(class_date_window()).alias("day"),
            lag("price_date").over(class_date_window()).alias("date_before"),
            lead("price_date").over(class_date_window()).alias("date_after"),
            count("*").over(asset_type_window).alias("last_day"),
            F.max("price_date").over(asset_type_window).alias("last_date"),
        )
    )
    next_day_index = lead("day").over(asset_date_window())
    # The calendar has one row per asset class and day, so it is small enough to broadcast.
    gaps = daily.join(broadcast(calendar), list(CLASS_DAY_KEY)).select(
        "asset_id",
        col("date_after").alias("gap_start"),
        coalesce(lead("date_before").over(asset_date_window()), "last_date").alias(
            "gap_end"
        ),
        (coalesce(next_day_index - 1, "last_day") - col("day")).alias("missing_days"),
        next_day_index.isNull().alias("ongoing"),
    )
    return gaps.filter(col("missing_days") > 0)


def flag_bad_prices(fact: DataFrame, spike_factor: float) -> DataFrame:
    """Return the snapshots with a bad price, along with the ``reason`` and the previous and next valid closes.

    A spike must be more than ``spike_factor`` times above or below both neighbours, so a level shift is not flagged.
    """
    close = col("close_price")
    previous_close = col("previous_close")
    next_close = col("next_close")
    is_up_spike = (close > spike_factor * previous_close) & (
        close > spike_factor * next_close
    )
    is_down_spike = (previous_close > spike_factor * close) & (
        next_close > spike_factor * close
    )
    is_missing = close.isNull() | ~is_finite(close)
    reason = (
        when(is_missing, "missing")
        .when(close <= 0, "not_positive")
        .when(is_up_spike | is_down_spike, "spike")
    )
    flagged = with_neighbouring_closes(fact).select(
        *PRICE_FACT.keys, reason.alias("reason"), close, previous_close, next_close
    )
    return flagged.filter(col("reason").isNotNull())


def with_neighbouring_closes(fact: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``next_close``: the asset's nearest finite, positive closes."""
    with_valid_close = fact.withColumn(
        "usable", when(is_positive("close_price"), col("close_price"))
    )
    return with_timeline_columns(
        with_valid_close,
        ["asset_id"],
        ["snapshot_ts"],
        previous={"previous_close": "usable"},
        following={"next_close": "usable"},
    ).drop("usable")
