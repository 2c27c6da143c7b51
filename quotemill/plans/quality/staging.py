"""Data quality reports on the staging tables: fact reconciliation, asset name history and ingestion lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when, zeroifnull

from quotemill.functions.instants import HOUR, floor_time, seconds_between, utc_date
from quotemill.functions.numbers import ceil_div
from quotemill.jobs import job
from quotemill.operators.ranking import value_at_rank, value_distribution
from quotemill.operators.skew import find_hot_keys
from quotemill.operators.timeline import with_timeline_columns
from quotemill.plans.warehouse.assets import with_asset_ids
from quotemill.plans.warehouse.load import DEFAULT_LOOKBACK
from quotemill.plans.warehouse.staged import (
    SNAPSHOT_KEY,
    read_staged,
    select_timestamped_snapshots,
)
from quotemill.schemas import ASSET_DIM, ASSET_KEY, PRICE_FACT, STOCK_OHLCV
from quotemill.session import checkpointed
from quotemill.sources.inputs import open_table, read_table


@job
def reconcile_staging_with_fact(spark: SparkSession, source: str) -> DataFrame:
    """Report staged snapshots that are missing from the fact table, and price mismatches, per asset and day."""
    staged = select_timestamped_snapshots(read_staged(spark, source))
    fact = open_table(spark, source, PRICE_FACT)
    return reconcile(
        staged, read_table(spark, source, ASSET_DIM), fact.read(fact.days_of(staged))
    )


@job
def asset_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild asset names and their validity periods from staging, since the dimension overwrites old names."""
    return build_name_history(read_staged(spark, source))


@job
def ingestion_lag_profile(
    spark: SparkSession, source: str, *, late_after: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute hourly statistics on the lag, in seconds, between a stock bar's timestamp and its first ingestion."""
    return compute_arrival_lag_stats(read_table(spark, source, STOCK_OHLCV), late_after)


def reconcile(staged: DataFrame, assets: DataFrame, fact: DataFrame) -> DataFrame:
    """Count staging-only, fact-only, matching and mismatched snapshots for each staged asset and day.

    A snapshot matches if any of its staged versions has the stored price; null equals null and NaN equals
    NaN. The fact-only count is derived from the daily row count to avoid a full outer join.
    """
    price_date = utc_date("snapshot_ts").alias("price_date")
    staged_prices = with_asset_ids(
        staged.select(*SNAPSHOT_KEY, "close_price").distinct(), assets, "left"
    )
    stored_prices = fact.select(*PRICE_FACT.keys, struct("close_price").alias("stored"))
    price_matches = when(
        col("stored").isNotNull(),
        col("close_price").eqNullSafe(col("stored.close_price")),
    )
    daily_counts = (
        staged_prices.join(stored_prices, list(PRICE_FACT.keys), "left")
        .groupBy("asset_id", *SNAPSHOT_KEY)
        .agg(bool_or(price_matches).alias("agrees"))
        .groupBy("asset_id", *ASSET_KEY, price_date)
        .agg(
            count_if(col("agrees").isNull()).alias("staged_only"),
            count_if("agrees").alias("agreeing"),
            count_if(~col("agrees")).alias("differing"),
        )
    )
    stored_only = zeroifnull("count") - col("agreeing") - col("differing")
    return daily_counts.join(
        fact.groupBy("asset_id", price_date).count(), ["asset_id", "price_date"], "left"
    ).select(
        *ASSET_KEY,
        "price_date",
        "staged_only",
        stored_only.alias("stored_only"),
        "agreeing",
        "differing"
    )


def build_name_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of asset names. Reverting to an earlier name creates a new version."""
    named_rows = staged.filter(
        col("name").isNotNull() & col("ingestion_time").isNotNull()
    )
    names = named_rows.groupBy(
        *ASSET_KEY, col("ingestion_time").alias("valid_from")
    ).agg(F.max("name").alias("name"))
    with_previous_name = with_timeline_columns(
        names,
        ASSET_KEY,
        ["valid_from"],
        previous={"old_name": "name"},
        hot=find_hot_keys(named_rows, ASSET_KEY),
    )
    name_changes = checkpointed(
        with_previous_name.filter(~col("name").eqNullSafe(col("old_name"))).drop(
            "old_name"
        )
    )
    # Two coins sharing a symbol can alternate names on every tick, so even the name changes may be skewed.
    versions = with_timeline_columns(
        name_changes.withColumn("step", lit(1)),
        ASSET_KEY,
        ["valid_from"],
        following={"valid_to": "valid_from"},
        running={"version": "step"},
    )
    return versions.select(
        *ASSET_KEY, col("version").cast("int"), "name", "valid_from", "valid_to"
    )


def compute_arrival_lag_stats(bars: DataFrame, late_after: timedelta) -> DataFrame:
    """Return the total and late bar counts and the exact median, p95 and maximum lag per hour of first arrival."""
    arrivals = (
        bars.filter(col("ingestion_time").isNotNull())
        .groupBy("symbol", "datetime")
        .agg(F.min("ingestion_time").alias("arrival"))
        .select(
            floor_time("arrival", HOUR).alias("hour_start"),
            seconds_between("datetime", "arrival").alias("lag"),
        )
    )
    total = col("ranked_total")
    is_late = col("lag") > late_after.total_seconds()
    return (
        value_distribution(arrivals, ["hour_start"], "lag")
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("bars"),
            F.sum(when(is_late, col("copies")).otherwise(0)).alias("late_bars"),
            value_at_rank("lag", ceil_div(total, 2)).alias("median_lag"),
            value_at_rank("lag", ceil_div(total * 95, 100)).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
