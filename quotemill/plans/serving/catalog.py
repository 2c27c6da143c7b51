"""Catalog lists for the asset pickers, and the quote board."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from quotemill.functions.aggregates import last_not_null
from quotemill.functions.instants import DAY, as_utc, timestamp_literal
from quotemill.jobs import job
from quotemill.operators.ranking import with_global_row_number
from quotemill.plans.warehouse.assets import filter_by_asset_type
from quotemill.schemas import ASSET_DIM, ASSET_KEY, PRICE_FACT
from quotemill.settings import ALL, DEFAULT_NOW
from quotemill.sources.inputs import read_table


@job
def asset_catalog(
    spark: SparkSession,
    source: str,
    *,
    asset_type: str | None = None,
    symbols_only: bool = False
) -> DataFrame:
    """Return the crypto, stock and combined lists with display positions, or only the list for ``asset_type``.

    ``symbols_only`` drops the asset type and name. A symbol in both asset classes appears twice in the combined list.
    """
    assets = read_table(spark, source, ASSET_DIM)
    if asset_type is None:
        catalog = build_catalog_lists(assets)
    else:
        catalog = build_catalog_lists(filter_by_asset_type(assets, asset_type)).filter(
            col("scope") == asset_type
        )
    return catalog.drop("asset_type", "name") if symbols_only else catalog


@job
def last_known_values(
    spark: SparkSession,
    source: str,
    *,
    now: datetime = DEFAULT_NOW,
    stale_after: timedelta = DAY
) -> DataFrame:
    """Return each asset's last non-null price, dollar volume and return, and whether the price is stale."""
    assets = read_table(spark, source, ASSET_DIM)
    fact = read_table(spark, source, PRICE_FACT)
    return build_quote_board(assets, fact, as_utc(now) - stale_after)


def build_catalog_lists(assets: DataFrame) -> DataFrame:
    """Assign each asset a position in its class list and in the combined list, ordered by class and symbol.

    Each asset class is contiguous in the combined list, so a single distributed sort numbers all three lists.
    """
    numbered = with_global_row_number(assets.select(*ASSET_KEY, "name"), ASSET_KEY)
    class_offsets = numbered.groupBy("asset_type").agg(F.min("position").alias("start"))
    positions = array(
        struct(
            col("asset_type").alias("scope"),
            (col("position") - col("start") + 1).alias("position"),
        ),
        struct(lit(ALL).alias("scope"), "position"),
    )
    return numbered.join(broadcast(class_offsets), "asset_type").select(
        inline(positions), *ASSET_KEY, "name"
    )


def build_quote_board(
    assets: DataFrame, fact: DataFrame, stale_cutoff: datetime
) -> DataFrame:
    """Return the latest non-null value of each measure per asset. Values may come from different snapshots."""
    latest = fact.groupBy("asset_id").agg(
        F.max("snapshot_ts").alias("last_ts"),
        F.max(when(col("close_price").isNotNull(), col("snapshot_ts"))).alias(
            "close_ts"
        ),
        *(
            last_not_null(name, "snapshot_ts").alias(name)
            for name in ("close_price", "volume_usd", "return_24h")
        ),
    )
    is_stale = col("close_ts").isNull() | (
        col("close_ts") < timestamp_literal(stale_cutoff)
    )
    return (
        assets.select("asset_id", *ASSET_KEY)
        .join(latest, "asset_id", "left")
        .withColumn("stale", is_stale)
    )
