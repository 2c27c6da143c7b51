"""Table maintenance: compaction, downsampling of old data, and exports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from quotemill.functions.instants import as_utc, timestamp_literal, utc_date
from quotemill.functions.numbers import is_finite
from quotemill.jobs import job
from quotemill.plans.warehouse.assets import filter_by_asset_type, with_asset_columns
from quotemill.plans.warehouse.daily import closing_snapshots
from quotemill.plans.warehouse.staged import DELIVERY_PRECEDENCE
from quotemill.schemas import (
    ASSET_DIM,
    ASSET_KEY,
    TIMESTAMP,
    LONG,
    MEASURES,
    PRICE_FACT,
    STOCK_OHLCV,
    columns,
)
from quotemill.settings import CRYPTO, DEFAULT_NOW, DEFAULT_RANGE
from quotemill.sources.inputs import read_table, read_table_between
from quotemill.sources.json_files import read_json_records, write_json_records
from quotemill.sources.warehouse import Warehouse

COMPACT_STAGING = STOCK_OHLCV.extended(
    columns(deliveries=LONG, distinct_closes=LONG, first_ingestion_time=TIMESTAMP),
    name="stock_ohlcv_compact",
    keys=("symbol", "datetime"),
)


@job
def compact_stock_staging(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compact stock staging to the latest delivery of each bar, with counts of deliveries and distinct closes.

    The result is written to a separate table, so staging stays intact for downstream streaming readers.
    """
    table = Warehouse(spark, warehouse).table(COMPACT_STAGING)
    table.replace(compact_bars(read_table(spark, source, STOCK_OHLCV)))
    return table.read().select(
        *COMPACT_STAGING.keys,
        *DELIVERY_PRECEDENCE,
        "deliveries",
        "distinct_closes",
        "first_ingestion_time",
    )


@job
def thin_old_snapshots(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    now: datetime = DEFAULT_NOW,
    keep_days: int = 30,
) -> DataFrame:
    """Downsample history older than ``keep_days`` full days to daily closes, and return the updated fact table.

    Only old date partitions that still contain multiple snapshots for an asset are rewritten.
    """
    cutoff = as_utc(now).replace(hour=0, minute=0, second=0, microsecond=0) - timedelta(
        days=keep_days
    )
    table = Warehouse(spark, warehouse, source=source, adopt=[PRICE_FACT]).table(
        PRICE_FACT
    )
    days_to_downsample = (
        table.read_between(None, cutoff - timedelta(microseconds=1))
        .groupBy("asset_id", utc_date("snapshot_ts"))
        .agg(F.max("snapshot_ts").alias("snapshot_ts"), count("*").alias("snapshots"))
        .filter(col("snapshots") > 1)
    )
    table.rewrite(
        lambda existing: downsample_before(existing, cutoff),
        touching=days_to_downsample,
    )
    return table.read()


@job
def export_price_history(
    spark: SparkSession,
    source: str,
    *,
    asset_type: str = CRYPTO,
    start: datetime | None = None,
    end: datetime = DEFAULT_NOW,
    warehouse: str | None = None,
) -> DataFrame:
    """Export one asset type's snapshots from ``start`` to ``end`` as JSON Lines, then read them back and return them.

    The range defaults to one week. The files overwrite the previous export in the warehouse's
    ``price_export`` directory. JSON does not support NaN or infinity, so those are written as null.
    """
    assets = filter_by_asset_type(read_table(spark, source, ASSET_DIM), asset_type)
    snapshots = read_table_between(
        spark, source, PRICE_FACT, start or as_utc(end) - DEFAULT_RANGE, end
    )
    records = with_asset_columns(snapshots, assets, *ASSET_KEY, "name").select(
        "symbol",
        "snapshot_ts",
        "asset_type",
        "name",
        *(when(is_finite(name), col(name)).alias(name) for name in MEASURES),
    )
    export_dir = Warehouse(spark, warehouse).root / "price_export"
    write_json_records(records, export_dir)
    return read_json_records(export_dir, records.schema)


def compact_bars(staged: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar with all its columns, plus statistics across all its deliveries."""
    other_columns = [
        name
        for name in staged.columns
        if name not in (*COMPACT_STAGING.keys, *DELIVERY_PRECEDENCE)
    ]
    bars = staged.groupBy(*COMPACT_STAGING.keys).agg(
        F.max(struct(*DELIVERY_PRECEDENCE, *other_columns)).alias("kept"),
        count("*").alias("deliveries"),
        count_distinct("close_price").alias("distinct_closes"),
        F.min("ingestion_time").alias("first_ingestion_time"),
    )
    return bars.select("*", "kept.*").drop("kept")


def downsample_before(fact: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep only the last snapshot per asset and UTC day before ``cutoff``, and all snapshots at or after it."""
    is_before_cutoff = col("snapshot_ts") < timestamp_literal(cutoff)
    return fact.filter(~is_before_cutoff).unionByName(
        closing_snapshots(fact.filter(is_before_cutoff)).drop("price_date")
    )
