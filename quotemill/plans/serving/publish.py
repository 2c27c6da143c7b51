"""Publish the latest batches and the mover lists to the snapshot store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring_index

from quotemill.jobs import job
from quotemill.plans.serving.movers import current_movers
from quotemill.plans.warehouse.staged import STAGING_TABLES
from quotemill.schemas import CRYPTO_TICKERS, INT, MOVER_RECORD, STOCK_OHLCV, columns
from quotemill.settings import CRYPTO, SCOPES, STOCK
from quotemill.sources.inputs import open_table
from quotemill.sources.snapshots import LATEST_BATCH_PREFIX, TOP_MOVERS, SnapshotStore
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse

_MOVER_CACHE_KEYS = [TOP_MOVERS + scope for scope in SCOPES]
_RANKED_MOVER_SCHEMA = columns(
    position=INT, **{field.name: field.dataType for field in MOVER_RECORD}
)


@job
def publish_latest_batches(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the latest staged batch of each asset class, then read back the main columns of both."""
    store = Warehouse(spark, warehouse).snapshots
    publish_newest_batches(
        store, *(open_table(spark, source, spec) for spec in STAGING_TABLES)
    )
    return read_published_batches(store)


@job
def publish_top_movers(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rank the current movers, publish the three lists, then read them back from the store."""
    store = Warehouse(spark, warehouse).snapshots
    publish_movers(store, current_movers(spark, source))
    return read_published_movers(store)


def get_latest_batch(staged: DataFrame) -> DataFrame:
    """Return all rows with the latest ingestion time, including duplicates."""
    return staged.filter(
        col("ingestion_time") == staged.agg(F.max("ingestion_time")).scalar()
    )


def publish_newest_batches(store: SnapshotStore, tickers: Table, bars: Table) -> None:
    """Overwrite both published batches with the latest batch from each staging table."""
    publish_batches(
        store,
        get_latest_batch(_read_latest_partition(tickers)),
        get_latest_batch(_read_latest_partition(bars)),
    )


def publish_batches(store: SnapshotStore, tickers: DataFrame, bars: DataFrame) -> None:
    """Overwrite both published batches with the given rows, keeping all columns."""
    store.publish_records(
        {LATEST_BATCH_PREFIX + CRYPTO: tickers, LATEST_BATCH_PREFIX + STOCK: bars}
    )


def read_published_batches(store: SnapshotStore) -> DataFrame:
    """Read both published batches into a common schema. ``bar_time`` is null for crypto."""
    crypto = store.read(
        [LATEST_BATCH_PREFIX + CRYPTO], CRYPTO_TICKERS.schema
    ).withColumnsRenamed({"price_usd": "price", "volume_24h_usd": "volume_usd"})
    stocks = store.read(
        [LATEST_BATCH_PREFIX + STOCK], STOCK_OHLCV.schema
    ).withColumnsRenamed({"close_price": "price", "datetime": "bar_time"})
    combined = crypto.unionByName(stocks, allowMissingColumns=True)
    return combined.select(
        "cache_key",
        "ingestion_time",
        "symbol",
        "name",
        "bar_time",
        "price",
        "volume_usd",
    )


def publish_movers(store: SnapshotStore, ranked: DataFrame) -> None:
    """Overwrite the three mover lists with the output of ``rank_movers``."""
    entries = ranked.select(
        concat(lit(TOP_MOVERS), "scope").alias("cache_key"), *_RANKED_MOVER_SCHEMA.names
    )
    store.publish_lists(_MOVER_CACHE_KEYS, entries)


def read_published_movers(store: SnapshotStore) -> DataFrame:
    """Read the three published mover lists, with one row per scope and position."""
    movers = store.read(_MOVER_CACHE_KEYS, _RANKED_MOVER_SCHEMA)
    return movers.select(
        substring_index("cache_key", ":", -1).alias("scope"),
        *_RANKED_MOVER_SCHEMA.names
    )


def _read_latest_partition(staging: Table) -> DataFrame:
    """Read the latest date partition, which holds the latest batch, or the whole table if it has no date partitions."""
    partition_dates = staging.days()
    return staging.read({max(partition_dates)} if partition_dates else None)
