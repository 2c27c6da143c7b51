"""Streaming jobs that compute daily closes from the staging tables."""

import time
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.instants import DAY, floor_time, add_duration, utc_date
from quotemill.jobs import job
from quotemill.plans.warehouse.daily import DAILY_MEASURES
from quotemill.plans.warehouse.staged import (
    DELIVERY_PRECEDENCE,
    STAGED_SNAPSHOT_SCHEMA,
    STAGING_TABLES,
    conform,
    select_timestamped_snapshots,
)
from quotemill.schemas import (
    ASSET_KEY,
    DATE,
    TIMESTAMP,
    MEASURE_TYPES,
    TEXT,
    TableSpec,
    columns,
)
from quotemill.sources.inputs import stream_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import run_foreach_batch

# Prefer the latest snapshot, breaking ties by the latest delivery.
CLOSE_PRECEDENCE = ("snapshot_ts", *DELIVERY_PRECEDENCE)

LIVE_CLOSES = TableSpec("live_daily_closes", STAGED_SNAPSHOT_SCHEMA).extended(
    columns(price_date=DATE), keys=(*ASSET_KEY, "price_date"), dated_by="snapshot_ts"
)
FINALIZED_CLOSES = TableSpec(
    "settled_daily_closes",
    columns(
        asset_type=TEXT,
        symbol=TEXT,
        price_date=DATE,
        day_start=TIMESTAMP,
        **MEASURE_TYPES,
    ),
    keys=LIVE_CLOSES.keys,
    dated_by="day_start",
)
CLOSE_REVISIONS = replace(
    FINALIZED_CLOSES, name="settled_close_revisions", dated_by=None
)


@job
def stream_daily_close(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the close per asset and UTC day, including the current day, as staged rows arrive."""
    house = Warehouse(spark, warehouse)
    run_foreach_batch(
        _stream_snapshots(spark, source), close_batch, house, "daily_close", every
    )
    return _to_daily_schema(house.table(LIVE_CLOSES).read())


@job
def stream_settled_closes(
    spark: SparkSession,
    source: str,
    *,
    grace: timedelta = DAY,
    warehouse: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append each daily close exactly once, after event time has advanced ``grace`` past the end of its day.

    This extends ``stream_daily_close`` with an append-only table for consumers that cannot handle updates;
    run only one of the two jobs. Days are finalized only after the stream has caught up, so the size and
    order of a backlog do not affect the result. An asset's first close for a day is appended no matter how
    late it arrives. Changes to a finalized close are stored in ``settled_close_revisions``.
    """
    house = Warehouse(spark, warehouse)
    while True:
        run_foreach_batch(
            _stream_snapshots(spark, source),
            close_batch,
            house,
            "daily_close",
            every=None,
        )
        finalize_closes(house, grace)
        if every is None:
            return _to_daily_schema(house.table(FINALIZED_CLOSES).read())
        time.sleep(every.total_seconds())


def finalize_closes(house: Warehouse, grace: timedelta) -> None:
    """Append new closes for days past the grace period, and record changes to finalized closes as revisions."""
    live_table = house.table(LIVE_CLOSES)
    finalized_table = house.table(FINALIZED_CLOSES)
    watermark_df = live_table.read(sorted(live_table.days())[-1:]).agg(
        utc_date(add_duration(F.max("snapshot_ts"), -grace))
    )
    (first_open_day,) = watermark_df.first()
    eligible_closes = live_table.read(
        {day for day in live_table.days() if day < first_open_day}
    )
    closes = FINALIZED_CLOSES.conform(
        eligible_closes.withColumn("day_start", floor_time("snapshot_ts", DAY))
    )
    finalized_table.append_new(closes)
    house.table(CLOSE_REVISIONS).replace(closes.subtract(finalized_table.read()))


def close_batch(house: Warehouse, snapshots: DataFrame, _batch_id: int) -> None:
    """Merge a micro-batch of snapshots into the live closes, keeping the latest per asset and day."""
    dated_snapshots = snapshots.withColumn("price_date", utc_date("snapshot_ts"))
    house.table(LIVE_CLOSES).merge_greatest(dated_snapshots, CLOSE_PRECEDENCE)


def _stream_snapshots(spark: SparkSession, source: str) -> DataFrame:
    return select_timestamped_snapshots(
        conform(*(stream_table(spark, source, spec) for spec in STAGING_TABLES))
    )


def _to_daily_schema(closes: DataFrame) -> DataFrame:
    return closes.withColumnRenamed("return_24h", "return_1d").select(
        *ASSET_KEY, "price_date", *DAILY_MEASURES
    )
