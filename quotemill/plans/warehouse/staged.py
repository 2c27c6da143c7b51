"""Conform both staging tables to a common schema based on the price fact table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.functions.instants import as_utc
from quotemill.functions.market import percent_to_fraction, unit_volume
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.schemas import (
    ASSET_KEY,
    CRYPTO_TICKERS,
    TIMESTAMP,
    MEASURE_TYPES,
    MEASURES,
    STOCK_OHLCV,
    TEXT,
    columns,
)
from quotemill.settings import CRYPTO, STOCK
from quotemill.sources.inputs import read_table, read_table_between

STAGING_TABLES = (CRYPTO_TICKERS, STOCK_OHLCV)
SNAPSHOT_KEY = (*ASSET_KEY, "snapshot_ts")
STAGED_SNAPSHOT_SCHEMA = columns(
    asset_type=TEXT,
    symbol=TEXT,
    snapshot_ts=TIMESTAMP,
    ingestion_time=TIMESTAMP,
    **MEASURE_TYPES,
)

# Deduplication keeps the latest delivery of a snapshot. The measures are only deterministic tie-breakers.
DELIVERY_PRECEDENCE = ("ingestion_time", *MEASURES)


def conform_crypto(tickers: DataFrame) -> DataFrame:
    """Convert crypto tickers to snapshots. The feed has no event time, so ``snapshot_ts`` is the ingestion time."""
    return tickers.select(
        lit(CRYPTO).alias("asset_type"),
        "symbol",
        "name",
        col("ingestion_time").alias("snapshot_ts"),
        "ingestion_time",
        col("price_usd").alias("close_price"),
        unit_volume("volume_24h_usd", "price_usd").alias("volume"),
        col("volume_24h_usd").alias("volume_usd"),
        percent_to_fraction("percent_change_24h").alias("return_24h"),
    )


def conform_stock(bars: DataFrame) -> DataFrame:
    """Convert staged stock bars to snapshots, using the bar's start time as ``snapshot_ts``."""
    return bars.select(
        lit(STOCK).alias("asset_type"),
        "symbol",
        "name",
        col("datetime").alias("snapshot_ts"),
        "ingestion_time",
        *(col(name).cast("double") for name in MEASURES),
    )


def conform(tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Union crypto and stock snapshots into one batch or streaming DataFrame. ``asset_type`` prevents key collisions."""
    return conform_crypto(tickers).unionByName(conform_stock(bars))


def read_staged(spark: SparkSession, source: str) -> DataFrame:
    """Read and conform all staged rows from ``source``."""
    return conform(*(read_table(spark, source, spec) for spec in STAGING_TABLES))


def read_recent_staged(
    spark: SparkSession, source: str, now: datetime, lookback: timedelta
) -> DataFrame:
    """Read and conform rows ingested strictly after ``now - lookback``, including any timestamped after ``now``."""
    start = as_utc(now) - lookback + timedelta(microseconds=1)
    return conform(
        *(read_table_between(spark, source, spec, start) for spec in STAGING_TABLES)
    )


def select_timestamped_snapshots(staged: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``snapshot_ts`` and drop the ``name`` column."""
    return staged.filter(col("snapshot_ts").isNotNull()).select(
        *STAGED_SNAPSHOT_SCHEMA.names
    )


def deduplicate_snapshots(staged: DataFrame) -> DataFrame:
    """Keep the latest delivery for each asset and timestamp."""
    return deduplicate_by_max(
        select_timestamped_snapshots(staged), SNAPSHOT_KEY, DELIVERY_PRECEDENCE
    )
