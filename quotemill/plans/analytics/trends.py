"""Price trends per asset: OHLC candles, moving averages, return streaks and performance rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    signum,
    struct,
    trunc,
    when,
)

from quotemill.functions.instants import utc_date
from quotemill.functions.numbers import is_positive
from quotemill.jobs import job
from quotemill.operators.ranking import with_descending_rank
from quotemill.plans.warehouse.assets import with_asset_columns
from quotemill.plans.warehouse.daily import (
    ASSET_DAY_KEY,
    asset_date_window,
    read_daily,
    filter_valid_closes,
    filter_valid_returns,
)
from quotemill.schemas import ASSET_DIM, PRICE_FACT
from quotemill.session import checkpointed
from quotemill.sources.inputs import read_table

# The ratio of the short to the long moving average must be outside this band to count as a trend.
TREND_BAND = (0.999, 1.001)


@job
def price_candles(spark: SparkSession, source: str) -> DataFrame:
    """Build daily, weekly and monthly price candles for every asset from its snapshots."""
    return build_candles(read_table(spark, source, PRICE_FACT))


@job
def moving_averages(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 5- and 20-period moving averages, their trend signal and the days on which it changes."""
    return compute_moving_average_crossovers(
        filter_valid_closes(read_daily(spark, source))
    )


@job
def momentum_streaks(
    spark: SparkSession, source: str, *, min_days: int = 3
) -> DataFrame:
    """Find every streak of ``min_days`` or more rising or falling days, with its compounded return."""
    return find_return_streaks(filter_valid_returns(read_daily(spark, source))).filter(
        col("days") >= min_days
    )


@job
def period_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each asset's 7-day, 30-day and all-time price change, ranked by 30-day change within its class."""
    changes_df = compute_price_changes(filter_valid_closes(read_daily(spark, source)))
    enriched_df = checkpointed(
        with_asset_columns(
            changes_df, read_table(spark, source, ASSET_DIM), "asset_type"
        )
    )
    ranked_df = with_descending_rank(
        enriched_df, ["asset_type"], "change_30d", "rank_30d"
    )
    return ranked_df.select(
        "asset_id", "asset_type", *changes_df.drop("asset_id").columns, "rank_30d"
    )


def build_candles(fact_df: DataFrame) -> DataFrame:
    """Build OHLC candles from positive closes. Weeks start on Monday; weeks and months are rolled up from days."""
    daily_candles_df = (
        fact_df.filter(is_positive("close_price"))
        .groupBy("asset_id", utc_date("snapshot_ts").alias("day"))
        .agg(
            min_by("close_price", "snapshot_ts").alias("open"),
            F.max("close_price").alias("high"),
            F.min("close_price").alias("low"),
            max_by("close_price", "snapshot_ts").alias("close"),
            count("*").alias("snapshots"),
        )
    )
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_candles_df.select("*", inline(array(*periods)))
        .groupBy("asset_id", "grain", "period_start")
        .agg(
            min_by("open", "day").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "day").alias("close"),
            F.sum("snapshots").alias("snapshots"),
        )
    )


def compute_moving_average_crossovers(closes_df: DataFrame) -> DataFrame:
    """Compute moving averages and trend changes. Windows count closes, not calendar days, and give null until full."""

    def moving_average(window_size: int) -> Column:
        mean = avg("close_price").over(
            asset_date_window().rowsBetween(1 - window_size, 0)
        )
        return when(row_number().over(asset_date_window()) >= window_size, mean).alias(
            f"average_{window_size}"
        )

    short_ma, long_ma, (lower, upper) = col("average_5"), col("average_20"), TREND_BAND
    trend = (
        when(short_ma > upper * long_ma, "up")
        .when(short_ma < lower * long_ma, "down")
        .when(long_ma.isNotNull(), "flat")
    )
    trend_changed = coalesce(
        col("trend") != lag("trend").over(asset_date_window()), lit(False)
    )
    averages_df = closes_df.select(
        *ASSET_DAY_KEY, "close_price", moving_average(5), moving_average(20)
    )
    return averages_df.withColumn("trend", trend).withColumn("turned", trend_changed)


def find_return_streaks(returns_df: DataFrame) -> DataFrame:
    """Find every maximal streak of same-sign returns. A zero return ends a streak; a day with no return does not."""
    sign = signum("return_1d")
    flagged_df = returns_df.withColumn(
        "starts", ~sign.eqNullSafe(lag(sign).over(asset_date_window()))
    )
    streaks_df = flagged_df.withColumn(
        "streak", count_if("starts").over(asset_date_window())
    )
    return (
        streaks_df.filter(col("return_1d") != 0)
        .groupBy("asset_id", "streak")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            when(F.min("return_1d") > 0, "up").otherwise("down").alias("direction"),
            count("*").alias("days"),
            (product(1 + col("return_1d")) - 1).alias("total_return"),
        )
        .drop("streak")
    )


def compute_price_changes(closes_df: DataFrame) -> DataFrame:
    """Compare each asset's last close with its latest closes at least 7 and 30 days older, and with its first close."""
    date = col("price_date")
    last_close = max_by("close_price", "price_date")

    def price_change(lookback_days: int) -> Column:
        base_close = max_by("close_price", when(col("age") >= lookback_days, date))
        return (last_close / base_close - 1).alias(f"change_{lookback_days}d")

    with_age_df = closes_df.withColumn(
        "age", datediff(F.max(date).over(Window.partitionBy("asset_id")), date)
    )
    return with_age_df.groupBy("asset_id").agg(
        F.max(date).alias("last_date"),
        last_close.alias("last_close"),
        price_change(7),
        price_change(30),
        (last_close / min_by("close_price", date) - 1).alias("change_all"),
    )
