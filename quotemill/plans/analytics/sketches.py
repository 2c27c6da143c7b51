"""Approximate aggregations using mergeable sketches, which avoid sorting or rescanning the fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from quotemill.functions import ColumnLike
from quotemill.functions.instants import utc_date
from quotemill.functions.numbers import is_finite, is_positive
from quotemill.jobs import job
from quotemill.plans.warehouse.assets import with_asset_columns
from quotemill.plans.warehouse.daily import CLASS_DAY_KEY
from quotemill.schemas import (
    ASSET_DIM,
    BYTES,
    DATE,
    LONG,
    PRICE_FACT,
    TEXT,
    TableSpec,
    columns,
)
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import Warehouse

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
DEFAULT_RANK_ERROR = 0.0002
ACTIVITY_WINDOWS = (1, 7, 30)

# A theta sketch of 2^14 entries is exact up to that many assets, and has a standard error of 0.8% above that.
SKETCH_BITS = 14

ACTIVITY_SUMMARIES = TableSpec(
    "asset_activity_summaries",
    columns(asset_type=TEXT, price_date=DATE, snapshots=LONG, sketch=BYTES),
    keys=CLASS_DAY_KEY,
)


@job
def approx_return_quantiles(
    spark: SparkSession, source: str, *, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Estimate daily return quantiles, including the tails, over all snapshots of each asset class."""
    fact_df = with_asset_columns(
        read_table(spark, source, PRICE_FACT),
        read_table(spark, source, ASSET_DIM),
        "asset_type",
    )
    return estimate_return_quantiles(fact_df, rank_error)


@job
def approx_active_assets(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate the number of distinct assets priced in each day, trailing week and trailing month.

    The daily summaries are persisted, so ``estimate_active_assets`` can query other ranges without the fact table.
    """
    summary_table = Warehouse(spark, warehouse).table(ACTIVITY_SUMMARIES)
    summary_table.replace(
        build_activity_summaries(
            read_table(spark, source, ASSET_DIM), read_table(spark, source, PRICE_FACT)
        )
    )
    return estimate_trailing_activity(summary_table.read())


def estimate_return_quantiles(fact_df: DataFrame, rank_error: float) -> DataFrame:
    """Estimate return quantiles per asset class and day.

    Each estimate is an observed return whose rank is off by at most ``rank_error`` times the day's snapshot count.
    """
    estimates = percentile_approx(
        "return_24h", list(QUANTILES.values()), round(1 / rank_error)
    )
    daily_df = (
        fact_df.filter(is_finite("return_24h"))
        .groupBy("asset_type", utc_date("snapshot_ts").alias("price_date"))
        .agg(count("*").alias("snapshots"), estimates.alias("estimates"))
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return daily_df.select(*CLASS_DAY_KEY, "snapshots", *quantile_cols)


def build_activity_summaries(assets_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Build a sketch of the assets with a positive close, and count those snapshots, per asset class and day.

    A theta sketch keeps the smallest hashes of its ids, so it is unaffected by row order and duplicates.
    """
    asset_day_groups = fact_df.filter(is_positive("close_price")).groupBy(
        "asset_id", utc_date("snapshot_ts").alias("price_date")
    )
    return (
        with_asset_columns(asset_day_groups.count(), assets_df, "asset_type")
        .groupBy(*CLASS_DAY_KEY)
        .agg(
            F.sum("count").alias("snapshots"),
            theta_sketch_agg("asset_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_trailing_activity(summaries_df: DataFrame) -> DataFrame:
    """Estimate active assets per trailing window by replicating each sketch to the dates it counts toward and merging."""
    age = col("age")
    exploded_df = summaries_df.withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOWS) - 1)))
    )
    activity_df = exploded_df.groupBy(
        "asset_type", date_add("price_date", age).alias("price_date")
    ).agg(
        F.max(when(age == 0, col("snapshots"))).alias("snapshots"),
        *(
            _estimate_distinct_assets(when(age < days, col("sketch"))).alias(
                f"active_{days}d"
            )
            for days in ACTIVITY_WINDOWS
        ),
    )
    return activity_df.filter(col("snapshots").isNotNull())


def estimate_active_assets(
    summaries_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of ``active`` assets per asset class from ``start_date`` to ``end_date``, inclusive."""
    in_range_df = summaries_df.filter(col("price_date").between(start_date, end_date))
    return in_range_df.groupBy("asset_type").agg(
        _estimate_distinct_assets("sketch").alias("active")
    )


def _estimate_distinct_assets(sketch: ColumnLike) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))
