"""Dollar turnover metrics: concentration, spikes and the relationship with returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from quotemill.jobs import job
from quotemill.operators.ranking import with_running_totals, with_quantile_band
from quotemill.plans.warehouse.daily import (
    ASSET_DAY_KEY,
    CLASS_DAY_KEY,
    asset_date_window,
    read_daily,
    filter_valid_returns,
    filter_valid_turnover,
)
from quotemill.session import checkpointed

# An asset's baseline turnover is the median of this many preceding days; days with too little history are skipped.
BASELINE_DAYS = 20
MIN_BASELINE_DAYS = 10


@job
def turnover_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute each asset class's daily dollar turnover and its concentration in the most traded assets."""
    return compute_concentration(
        filter_valid_turnover(read_daily(spark, source, "asset_type"))
    )


@job
def volume_spikes(
    spark: SparkSession, source: str, *, factor: float = 3.0
) -> DataFrame:
    """Find the days on which an asset traded more than ``factor`` times its baseline dollar volume."""
    return detect_turnover_spikes(
        filter_valid_turnover(read_daily(spark, source)), factor
    )


@job
def liquidity_momentum_bands(
    spark: SparkSession, source: str, *, bands: int = 10
) -> DataFrame:
    """Compare the daily returns of thinly and heavily traded assets across equal-sized turnover bands."""
    return assign_turnover_bands(
        filter_valid_returns(
            filter_valid_turnover(read_daily(spark, source, "asset_type"))
        ),
        bands,
    )


def compute_concentration(turnover_df: DataFrame) -> DataFrame:
    """Compute the top-10 share, the Herfindahl index and the number of assets needed to reach 80% of turnover.

    Assets with equal turnover are grouped into one row before the cumulative sums, which run in descending order.
    """
    volume = col("volume_usd")
    tie_count = col("copies")
    tie_volume = col("dollars")
    distribution_df = (
        turnover_df.groupBy(*CLASS_DAY_KEY, volume)
        .agg(count("*").alias("copies"))
        .withColumns({"dollars": volume * tie_count, "descending": -volume})
    )
    cumulative_df = with_running_totals(
        distribution_df, CLASS_DAY_KEY, "descending", ["copies", "dollars"]
    )

    total_volume = col("dollars_total")
    preceding_count = col("copies_through") - tie_count
    top_ten_count = greatest(least(10 - preceding_count, tie_count), lit(0))
    # Scale by 5 and 4 rather than 0.8, so that whole-dollar totals at exactly 80% compare as equal.
    scaled_excess = 5 * col("dollars_through") - 4 * total_volume
    excess_assets = least(floor(scaled_excess / (5 * volume)), tie_count - 1)
    return cumulative_df.groupBy(*CLASS_DAY_KEY).agg(
        F.sum(tie_count).alias("assets"),
        F.sum(tie_volume).alias("total_usd"),
        (F.sum(volume * top_ten_count) / F.sum(tie_volume)).alias("top10_share"),
        F.sum((volume / total_volume) * (tie_volume / total_volume)).alias(
            "herfindahl"
        ),
        F.min(when(scaled_excess >= 0, col("copies_through") - excess_assets)).alias(
            "assets_for_80"
        ),
    )


def detect_turnover_spikes(turnover_df: DataFrame, factor: float) -> DataFrame:
    """Return the days whose turnover exceeds ``factor`` times the exact trailing median, which is robust to earlier spikes."""
    prior_volumes = sort_array(
        collect_list("volume_usd").over(
            asset_date_window().rowsBetween(-BASELINE_DAYS, -1)
        )
    )
    prior_count = size("earlier")
    lower_median, upper_median = (
        get("earlier", shiftright(index, 1)) for index in (prior_count - 1, prior_count)
    )
    baseline_df = turnover_df.withColumn("earlier", prior_volumes).withColumn(
        "usual_usd",
        when(prior_count >= MIN_BASELINE_DAYS, (lower_median + upper_median) / 2),
    )
    volume = col("volume_usd")
    baseline = col("usual_usd")
    spikes_df = baseline_df.filter(volume > factor * baseline)
    return spikes_df.select(
        *ASSET_DAY_KEY,
        volume,
        baseline,
        (volume / baseline).alias("ratio"),
        "return_1d"
    )


def assign_turnover_bands(daily_df: DataFrame, bands: int) -> DataFrame:
    """Aggregate each asset class and day into ``bands`` turnover quantiles; the last band is the most traded."""
    assets_df = checkpointed(
        daily_df.select(*CLASS_DAY_KEY, "asset_id", "volume_usd", "return_1d")
    )
    banded_df = with_quantile_band(
        assets_df, CLASS_DAY_KEY, "volume_usd", "asset_id", bands
    )
    return banded_df.groupBy(*CLASS_DAY_KEY, "band").agg(
        count("*").alias("assets"),
        F.min("volume_usd").alias("min_volume_usd"),
        F.max("volume_usd").alias("max_volume_usd"),
        avg(F.abs("return_1d")).alias("mean_abs_return"),
        count_if(col("return_1d") > 0).alias("rising"),
    )
