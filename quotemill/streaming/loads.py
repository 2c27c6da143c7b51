"""Streaming jobs that stage feed payloads and load the warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from quotemill.jobs import job
from quotemill.operators.constraints import find_missing_values
from quotemill.plans.ingest.feeds import LEDGER, stage_payloads
from quotemill.plans.warehouse.assets import (
    NAME_PRECEDENCE,
    upsert_assets,
    filter_by_asset_type,
    with_asset_ids,
)
from quotemill.plans.warehouse.load import (
    UNTIMED_TICKERS,
    upsert_snapshots,
    read_snapshots_by_symbol,
    upsert_facts,
)
from quotemill.plans.warehouse.staged import (
    DELIVERY_PRECEDENCE,
    SNAPSHOT_KEY,
    STAGED_SNAPSHOT_SCHEMA,
    STAGING_TABLES,
    conform,
    conform_stock,
    select_timestamped_snapshots,
)
from quotemill.schemas import (
    ASSET_DIM,
    ASSET_KEY,
    DOUBLE,
    TIMESTAMP,
    LONG,
    MEASURE_TYPES,
    PRICE_FACT,
    RAW_PAYLOADS,
    STOCK_OHLCV,
    TEXT,
    TableSpec,
    columns,
)
from quotemill.session import run_together
from quotemill.settings import STOCK
from quotemill.sources.inputs import stream_table
from quotemill.sources.warehouse import STAR_SCHEMA, Warehouse
from quotemill.streaming.runner import (
    run_foreach_batch,
    multiplex_streams,
    demultiplex_stream,
)

# The dimension and fact tables do not store ingestion times, so late rows are compared against these two state tables.
LOADED_NAMES = TableSpec(
    "streamed_names",
    columns(asset_type=TEXT, symbol=TEXT, ingestion_time=TIMESTAMP, name=TEXT),
    keys=ASSET_KEY,
)
LOADED_DELIVERIES = TableSpec("streamed_deliveries", STAGED_SNAPSHOT_SCHEMA).extended(
    columns(batch_id=LONG), keys=SNAPSHOT_KEY, dated_by="snapshot_ts"
)

UNTIMED = UNTIMED_TICKERS.extended(
    columns(batch_id=LONG), name="streamed_untimed_tickers", keys=("batch_id",)
)
CORRECTABLE_BARS = TableSpec(
    "correctable_bars",
    columns(asset_id=LONG, snapshot_ts=TIMESTAMP, old_close_price=DOUBLE),
    keys=PRICE_FACT.keys,
    dated_by="snapshot_ts",
)
CORRECTIONS = TableSpec(
    "bar_corrections",
    columns(
        asset_id=LONG,
        snapshot_ts=TIMESTAMP,
        old_close_price=DOUBLE,
        ingestion_time=TIMESTAMP,
        **MEASURE_TYPES,
        deliveries=LONG,
        batch_id=LONG,
    ),
    keys=PRICE_FACT.keys,
    dated_by="snapshot_ts",
)


@job
def stream_feed_staging(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Parse incoming payloads into both staging tables and the quarantine table, and return the payload ledger."""
    house = Warehouse(spark, warehouse)
    run_foreach_batch(
        stream_table(spark, source, RAW_PAYLOADS),
        stage_batch,
        house,
        "feed_staging",
        every,
    )
    return house.table(LEDGER).read().drop("received_at")


@job
def stream_intraday_load(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Upsert both staging streams into the dimension and fact tables, however late rows arrive, and return the facts."""
    house = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    run_foreach_batch(
        multiplex_streams(spark, source, STAGING_TABLES),
        load_batch,
        house,
        "intraday_load",
        every,
    )
    return read_snapshots_by_symbol(house)


@job
def stream_bar_corrections(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Apply redelivered stock bars to the fact table, and return the corrections with the close prices they replaced.

    Only bars that existed when the stream first started can be corrected. They are recorded at that point,
    so that a bar added later by a loader is not mistaken for a correction of itself.
    """
    house = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    house.table(ASSET_DIM).create()
    if not house.table(CORRECTABLE_BARS).exists():
        stocks = filter_by_asset_type(house.table(ASSET_DIM).read(), STOCK)
        existing_bars = (
            house.table(PRICE_FACT).read().join(stocks, "asset_id", "left_semi")
        )
        house.table(CORRECTABLE_BARS).replace(
            existing_bars.withColumnRenamed("close_price", "old_close_price")
        )
    bars = conform_stock(stream_table(spark, source, STOCK_OHLCV))
    run_foreach_batch(bars, correct_batch, house, "bar_corrections", every)
    return house.table(CORRECTIONS).read().drop("batch_id")


def stage_batch(house: Warehouse, payloads: DataFrame, _batch_id: int) -> None:
    """Stage a micro-batch of payloads. The ledger already makes replays idempotent."""
    stage_payloads(house, payloads)


def load_batch(house: Warehouse, arrived: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch of both staging tables: assets first, then deliveries that supersede all earlier ones."""
    untimed_table, names_table, deliveries_table = (
        house.table(spec) for spec in (UNTIMED, LOADED_NAMES, LOADED_DELIVERIES)
    )
    tickers, bars = demultiplex_stream(arrived)
    staged = conform(tickers, bars)
    batch_metadata = {"batch_id": lit(batch_id)}

    def merge_names() -> None:
        names_table.merge_greatest(staged, NAME_PRECEDENCE)
        upsert_assets(house, names_table.read())

    # Run this step alone to materialize the batch's cache. Concurrent steps would each try to populate it.
    untimed_table.upsert(
        find_missing_values(tickers, ["ingestion_time"]).withColumns(batch_metadata)
    )
    run_together(
        house.spark,
        merge_names,
        lambda: deliveries_table.merge_greatest(
            select_timestamped_snapshots(staged).withColumns(batch_metadata),
            DELIVERY_PRECEDENCE,
        ),
    )
    upsert_snapshots(
        house,
        deliveries_table.read_near(staged, "snapshot_ts").filter(
            col("batch_id") == batch_id
        ),
    )


def correct_batch(house: Warehouse, bars: DataFrame, batch_id: int) -> None:
    """Record a micro-batch's corrections, then upsert the latest version of each corrected bar into the fact table."""
    latest_deliveries = bars.groupBy(*SNAPSHOT_KEY).agg(
        F.max(struct(*DELIVERY_PRECEDENCE)).alias("winner"),
        count("*").alias("deliveries"),
    )
    correctable_bars = house.table(CORRECTABLE_BARS).read_near(bars, "snapshot_ts")
    corrections = (
        with_asset_ids(latest_deliveries, house.table(ASSET_DIM).read())
        .join(correctable_bars, list(PRICE_FACT.keys))
        .select(
            *PRICE_FACT.keys,
            "old_close_price",
            "winner.*",
            "deliveries",
            lit(batch_id).alias("batch_id"),
        )
    )
    corrections_table = house.table(CORRECTIONS)
    corrections_table.rewrite(
        lambda existing: merge_corrections(existing, corrections), touching=bars
    )
    upsert_facts(
        house,
        corrections_table.read_near(bars, "snapshot_ts").filter(
            col("batch_id") == batch_id
        ),
    )


def merge_corrections(existing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge a batch into the existing corrections. Bars already recorded with that batch ID are not counted again."""
    new_corrections = corrections.join(
        existing, [*CORRECTIONS.keys, "batch_id"], "left_anti"
    )
    return (
        existing.unionByName(new_corrections)
        .groupBy(*CORRECTIONS.keys)
        .agg(
            min_by("old_close_price", "batch_id").alias("old_close_price"),
            F.max(struct(*DELIVERY_PRECEDENCE)).alias("winner"),
            F.sum("deliveries").alias("deliveries"),
            F.max("batch_id").alias("batch_id"),
        )
        .select("*", "winner.*")
    )
