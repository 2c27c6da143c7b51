"""End-to-end refresh from raw payloads to the published snapshots and panels.

Every step is idempotent and publishing runs last. If a load fails, readers keep seeing the
previous snapshots and panels, and a rerun completes the refresh.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from quotemill.jobs import job
from quotemill.plans.ingest.feeds import FEEDS, stage_payloads
from quotemill.plans.serving.dashboard import write_panels
from quotemill.plans.serving.movers import rank_latest_snapshots
from quotemill.plans.serving.publish import (
    publish_movers,
    publish_newest_batches,
    read_published_movers,
)
from quotemill.plans.warehouse.assets import with_asset_columns
from quotemill.plans.warehouse.daily import get_last_snapshots
from quotemill.plans.warehouse.load import upsert_staged
from quotemill.plans.warehouse.staged import conform
from quotemill.schemas import ASSET_DIM, ASSET_KEY, MEASURES, PRICE_FACT, RAW_PAYLOADS
from quotemill.session import checkpointed, run_together
from quotemill.settings import ALL
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import STAR_SCHEMA, Warehouse


@job
def market_refresh_cycle(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Archive, stage and load all raw payloads, then republish the latest batches, mover lists and panels.

    Returns the ``snapshots`` count, latest snapshot and mover list positions of each asset in the fact table.
    """
    wh = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    load_payloads(wh, read_table(spark, source, RAW_PAYLOADS))
    latest = checkpointed(get_latest_by_asset(wh))
    return with_mover_positions(latest, republish_snapshots(wh, latest))


def load_payloads(wh: Warehouse, payloads: DataFrame) -> None:
    """Archive and stage the payloads, then upsert the staged rows into the dimension and fact tables.

    Snapshots are deduplicated across all of staging, so a late-arriving old payload cannot overwrite a newer one.
    A key or referential integrity violation raises ``ConstraintError`` before the affected table is modified.
    """
    run_together(
        wh.spark,
        partial(wh.archive.add, payloads),
        partial(stage_payloads, wh, payloads),
    )
    upsert_staged(wh, conform(*(wh.table(feed.staging).read() for feed in FEEDS)))


def get_latest_by_asset(wh: Warehouse) -> DataFrame:
    """Return each asset's name, ``snapshots`` count and latest snapshot in a single scan of the fact table."""
    latest = get_last_snapshots(
        wh.table(PRICE_FACT).read(), ["asset_id"], count("*").alias("snapshots")
    )
    return with_asset_columns(latest, wh.table(ASSET_DIM).read(), *ASSET_KEY, "name")


def republish_snapshots(wh: Warehouse, latest: DataFrame) -> DataFrame:
    """Overwrite the five snapshots, rebuild the panels from the published mover lists, and return those lists."""
    store = wh.snapshots
    staging_tables = [wh.table(feed.staging) for feed in FEEDS]
    publish_newest_batches(store, *staging_tables)
    publish_movers(store, rank_latest_snapshots(latest))
    movers = checkpointed(read_published_movers(store))
    write_panels(wh, movers)
    return movers


def with_mover_positions(latest: DataFrame, movers: DataFrame) -> DataFrame:
    """Add each asset's position in its class list and the combined list. The lists are capped, so broadcasting is safe."""
    is_combined = col("scope") == ALL
    positions = movers.groupBy(*ASSET_KEY).agg(
        F.min(when(~is_combined, col("position"))).alias("class_position"),
        F.min(when(is_combined, col("position"))).alias("overall_position"),
    )
    assets = latest.select(*ASSET_KEY, "snapshots", "snapshot_ts", *MEASURES)
    return assets.join(broadcast(positions), list(ASSET_KEY), "left")
