"""Load staged rows into the price fact table.

The dimension is always written first, so an interrupted load leaves no orphaned fact rows.
Both merges are idempotent. Inserts go to new files, and an update rewrites only the file containing that snapshot.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from quotemill.jobs import job
from quotemill.operators.constraints import (
    any_null,
    find_missing_values,
    enforce_constraints,
    raise_on_violation_counts,
    find_duplicate_keys,
)
from quotemill.plans.warehouse.assets import (
    upsert_assets,
    find_name_conflicts,
    with_asset_ids,
    with_asset_columns,
)
from quotemill.plans.warehouse.staged import (
    SNAPSHOT_KEY,
    read_recent_staged,
    read_staged,
    select_timestamped_snapshots,
    deduplicate_snapshots,
)
from quotemill.schemas import ASSET_DIM, ASSET_KEY, CRYPTO_TICKERS, MEASURES, PRICE_FACT
from quotemill.session import checkpointed
from quotemill.settings import CRYPTO, DEFAULT_NOW
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import STAR_SCHEMA, Warehouse

# Twice the feed interval, so a row that just misses one load is picked up by the next.
DEFAULT_LOOKBACK = timedelta(minutes=10)

UNTIMED_TICKERS = replace(CRYPTO_TICKERS, name="untimed_tickers", dated_by=None)


@job
def load_intraday_snapshot(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    now: datetime = DEFAULT_NOW,
    lookback: timedelta = DEFAULT_LOOKBACK,
    strict: bool = False,
) -> DataFrame:
    """Upsert all staged assets into the dimension and recently staged prices into the fact table.

    With ``strict``, conflicting names for a symbol or duplicate recent crypto rows for a timestamp fail
    the load before anything is written; otherwise the latest row is kept. Returns the full fact table.
    """
    wh = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    staged = read_staged(spark, source)
    recent = read_recent_staged(spark, source, now, lookback)
    if strict:
        enforce_constraints(
            {
                "conflicting_names": find_name_conflicts(staged),
                "conflicting_ticks": find_tick_conflicts(recent),
            }
        )
    upsert_assets(wh, staged)
    upsert_snapshots(wh, deduplicate_snapshots(recent))
    return read_snapshots_by_symbol(wh)


@job
def backfill_intraday_fact(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert all staged data to backfill rows that scheduled loads missed, and return the changed rows.

    Tickers without a timestamp cannot be loaded and are quarantined in ``untimed_tickers``.
    """
    wh = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    staged = read_staged(spark, source)
    wh.table(UNTIMED_TICKERS).replace(
        find_missing_values(
            read_table(spark, source, CRYPTO_TICKERS), ["ingestion_time"]
        )
    )
    upsert_assets(wh, staged)

    incoming = with_asset_ids(deduplicate_snapshots(staged), wh.table(ASSET_DIM).read())
    existing = wh.table(PRICE_FACT).read_near(staged, "snapshot_ts")
    # Checkpoint the diff first, because it reads rows that the merge is about to overwrite.
    changes = checkpointed(detect_snapshot_changes(existing, incoming))
    upsert_facts(wh, changes)
    return changes.drop("asset_id")


def upsert_staged(wh: Warehouse, staged: DataFrame) -> None:
    """Upsert staged rows regardless of age: first the assets, then the deduplicated snapshots."""
    upsert_assets(wh, staged)
    upsert_snapshots(wh, deduplicate_snapshots(staged))


def upsert_snapshots(wh: Warehouse, snapshots: DataFrame) -> None:
    """Upsert deduplicated snapshots keyed by asset type, symbol and timestamp.

    An unknown asset gets a null id, so its rows fail validation instead of being silently dropped.
    """
    upsert_facts(wh, with_asset_ids(snapshots, wh.table(ASSET_DIM).read(), "left"))


def upsert_facts(wh: Warehouse, snapshots: DataFrame) -> None:
    """Upsert snapshots by asset id and timestamp if the new files pass the fact constraints, checked in one scan."""
    known_assets = (
        wh.table(ASSET_DIM).read().select("asset_id", lit(True).alias("known"))
    )

    def validate_facts(facts: DataFrame) -> None:
        key_counts = facts.groupBy(*PRICE_FACT.keys).count()
        asset_violations = key_counts.groupBy("asset_id").agg(
            F.sum(when(any_null(PRICE_FACT.keys), col("count"))).alias("fact_required"),
            count_if(col("count") > 1).alias("fact_unique"),
        )
        violation_counts = asset_violations.join(known_assets, "asset_id", "left").agg(
            *(F.sum(rule).alias(rule) for rule in ("fact_required", "fact_unique")),
            count_if(col("known").isNull()).alias("fact_asset"),
        )
        raise_on_violation_counts(violation_counts.first().asDict())

    wh.table(PRICE_FACT, audit=validate_facts).merge(snapshots)


def detect_snapshot_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that would insert or update a snapshot. Comparison is null-safe and NaN equals NaN."""
    old_measures = existing.select(*PRICE_FACT.keys, struct(*MEASURES).alias("old"))
    joined = incoming.join(old_measures, list(PRICE_FACT.keys), "left")
    return joined.filter(~struct(*MEASURES).eqNullSafe(col("old"))).select(
        "asset_id",
        *SNAPSHOT_KEY,
        when(col("old").isNull(), "insert").otherwise("update").alias("action"),
        col("old.close_price").alias("old_close_price"),
        *MEASURES,
    )


def find_tick_conflicts(staged: DataFrame) -> DataFrame:
    """Return duplicate crypto snapshot keys. Unlike stock bars, these cannot be resolved by ingestion time."""
    return find_duplicate_keys(
        select_timestamped_snapshots(staged).filter(col("asset_type") == CRYPTO),
        SNAPSHOT_KEY,
    )


def read_snapshots_by_symbol(wh: Warehouse) -> DataFrame:
    """Read the full fact table, with asset type and symbol in place of ``asset_id``."""
    enriched = with_asset_columns(
        wh.table(PRICE_FACT).read(), wh.table(ASSET_DIM).read(), *ASSET_KEY
    )
    return enriched.select(*SNAPSHOT_KEY, *MEASURES)
