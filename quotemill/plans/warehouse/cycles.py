"""End-to-end pipelines, from source data through staging and the star schema to daily closes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.functions.instants import as_utc, timestamp_literal
from quotemill.jobs import job
from quotemill.plans.ingest.extract import to_raw_payload, extract_batch
from quotemill.plans.ingest.feeds import FEEDS, STOCK_FEED, stage_payloads
from quotemill.plans.warehouse.daily import DAILY_MEASURES, read_daily
from quotemill.plans.warehouse.load import upsert_staged
from quotemill.plans.warehouse.staged import conform, conform_stock
from quotemill.schemas import ASSET_KEY, RAW_PAYLOADS
from quotemill.settings import DEFAULT_NOW, STOCK
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import STAR_SCHEMA, Warehouse


@job
def stock_ingest_cycle(
    spark: SparkSession,
    source: str,
    *,
    n: str | int | None = None,
    now: datetime = DEFAULT_NOW,
    warehouse: str | None = None,
) -> DataFrame:
    """Extract, archive, stage and load the ``n`` largest stocks, and return daily closes for all stocks.

    Staging reads the batch back from the archive. A run restarted with the same ``now`` therefore
    loads the originally extracted batch, even if the provider's data has since changed.
    """
    wh = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    wh.archive.add(to_raw_payload(extract_batch(spark, source, n), now))

    partition_filter = (col("source") == STOCK) & (
        col("ingest_date") == as_utc(now).date()
    )
    archived = wh.archive.read().filter(
        partition_filter & (col("received_at") == timestamp_literal(now))
    )
    stage_payloads(wh, archived.drop("ingest_date"), [STOCK_FEED])

    upsert_staged(wh, conform_stock(wh.table(STOCK_FEED.staging).read_between(now)))
    return (
        _read_daily_closes_by_symbol(wh)
        .filter(col("asset_type") == STOCK)
        .drop("asset_type")
    )


@job
def replay_feeds_to_daily_close(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the staging, dimension and fact tables from raw payloads only, and return the daily closes."""
    return replay_payloads(
        Warehouse(spark, warehouse), read_table(spark, source, RAW_PAYLOADS)
    )


def replay_payloads(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Stage and load payloads of any age and order, such as those of another warehouse's archive."""
    stage_payloads(wh, payloads.select(*RAW_PAYLOADS.column_names))
    upsert_staged(wh, conform(*(wh.table(feed.staging).read() for feed in FEEDS)))
    return _read_daily_closes_by_symbol(wh)


def _read_daily_closes_by_symbol(wh: Warehouse) -> DataFrame:
    return read_daily(wh.spark, wh.root.path, *ASSET_KEY).select(
        *ASSET_KEY, "price_date", *DAILY_MEASURES
    )
