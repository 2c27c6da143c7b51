"""Streaming job that publishes the mover lists and the latest batches."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quotemill.jobs import job
from quotemill.plans.serving.movers import rank_movers
from quotemill.plans.serving.publish import (
    get_latest_batch,
    publish_batches,
    publish_movers,
    read_published_movers,
)
from quotemill.plans.warehouse.staged import (
    STAGED_SNAPSHOT_SCHEMA,
    STAGING_TABLES,
    conform,
)
from quotemill.schemas import ASSET_KEY, LONG, MOVER_RECORD, TEXT, TableSpec, columns
from quotemill.session import run_together
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.closes import CLOSE_PRECEDENCE
from quotemill.streaming.runner import (
    run_foreach_batch,
    multiplex_streams,
    demultiplex_stream,
)

LATEST_SNAPSHOTS = TableSpec("latest_snapshots", STAGED_SNAPSHOT_SCHEMA).extended(
    columns(name=TEXT), keys=ASSET_KEY
)
LATEST_BATCH_TABLES = [
    spec.extended(columns(batch_id=LONG), name=f"newest_{spec.name}", dated_by=None)
    for spec in STAGING_TABLES
]


@job
def stream_snapshot_refresh(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Republish the mover lists and latest batches whenever rows are staged, and return the last published lists."""
    house = Warehouse(spark, warehouse)
    run_foreach_batch(
        multiplex_streams(spark, source, STAGING_TABLES),
        refresh_batch,
        house,
        "snapshot_refresh",
        every,
    )
    return read_published_movers(house.snapshots).drop("name")


def refresh_batch(house: Warehouse, staged: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the stored latest rows, and publish all five snapshots from them."""
    staged_dfs = demultiplex_stream(staged)
    snapshots = conform(*staged_dfs).filter(col("snapshot_ts").isNotNull())
    snapshots_table = house.table(LATEST_SNAPSHOTS)
    latest_batch_tables = [house.table(spec) for spec in LATEST_BATCH_TABLES]
    run_together(
        house.spark,
        lambda: snapshots_table.merge_greatest(snapshots, CLOSE_PRECEDENCE),
        *(
            partial(_update_latest_batch, table, df, batch_id)
            for table, df in zip(latest_batch_tables, staged_dfs)
        ),
    )
    latest_returns = (
        snapshots_table.read()
        .withColumnRenamed("return_24h", "return_1d")
        .select(*MOVER_RECORD.names)
    )
    publish_movers(house.snapshots, rank_movers(latest_returns))
    publish_batches(
        house.snapshots,
        *(table.read().drop("batch_id") for table in latest_batch_tables),
    )


def _update_latest_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Keep the rows with the latest ingestion time so far, which may span several micro-batches.

    Duplicate rows are preserved, so a replay is identified by its batch ID and replaces the rows it wrote earlier.
    """
    new_rows = rows.withColumn("batch_id", lit(batch_id))
    table.rewrite(
        lambda existing: get_latest_batch(
            existing.filter(col("batch_id") != batch_id).unionByName(new_rows)
        )
    )
