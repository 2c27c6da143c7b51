"""Top movers: assets ranked by absolute daily return, for crypto, stocks and both combined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dense_rank, explode, isnan, lag, lit, when

from quotemill.jobs import job
from quotemill.operators.ranking import top_n_per_group
from quotemill.plans.warehouse.assets import with_asset_columns
from quotemill.plans.warehouse.daily import (
    get_last_snapshots,
    read_daily,
    filter_valid_returns,
)
from quotemill.schemas import ASSET_DIM, ASSET_KEY, MOVER_RECORD, PRICE_FACT
from quotemill.settings import ALL
from quotemill.sources.inputs import read_table

CLASS_LIST_LENGTH = 10
COMBINED_LIST_LENGTH = 20


@job
def top_movers_history(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top movers for every historical date, including each mover's position in the previous list."""
    returns = filter_valid_returns(read_daily(spark, source, *ASSET_KEY))
    ranked = rank_movers(
        returns.select("price_date", *ASSET_KEY, "return_1d", "volume_usd"),
        ["price_date"],
    )
    return with_previous_position(ranked)


@job
def current_movers(spark: SparkSession, source: str) -> DataFrame:
    """Rank assets by their latest snapshot, regardless of its age, so that stocks stay listed over weekends."""
    latest = get_last_snapshots(read_table(spark, source, PRICE_FACT), ["asset_id"])
    return rank_latest_snapshots(
        with_asset_columns(
            latest, read_table(spark, source, ASSET_DIM), *ASSET_KEY, "name"
        )
    )


def rank_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build the three mover lists from one snapshot per asset. The input must include the asset key and name."""
    return rank_movers(
        snapshots.withColumnRenamed("return_24h", "return_1d").select(
            *MOVER_RECORD.names
        )
    )


def rank_movers(
    returns: DataFrame,
    group_cols: Sequence[str] = (),
    class_limit: int = CLASS_LIST_LENGTH,
    combined_limit: int = COMBINED_LIST_LENGTH,
) -> DataFrame:
    """Rank each group's crypto, stock and combined lists by absolute ``return_1d``, adding ``scope`` and ``position``.

    The combined list is a subset of each class's top rows, so one pass over the assets produces all three lists.
    """
    order_by = [F.abs("return_1d").desc(), *ASSET_KEY]
    valid_returns = returns.filter(col("return_1d").isNotNull() & ~isnan("return_1d"))
    top_per_class = top_n_per_group(
        valid_returns,
        [*group_cols, "asset_type"],
        order_by,
        max(class_limit, combined_limit),
    )
    scoped = top_per_class.withColumn("scope", explode(array("asset_type", lit(ALL))))
    ranked = top_n_per_group(
        scoped, [*group_cols, "scope"], order_by, max(class_limit, combined_limit)
    )
    limit = when(col("scope") == ALL, combined_limit).otherwise(class_limit)
    other_cols = [name for name in returns.columns if name not in group_cols]
    return ranked.filter(col("position") <= limit).select(
        *group_cols, "scope", "position", *other_cols
    )


def with_previous_position(ranked: DataFrame) -> DataFrame:
    """Add each mover's position in the most recent earlier list of the same scope, or null if it was not listed."""
    numbered = ranked.withColumn(
        "edition", dense_rank().over(Window.partitionBy("scope").orderBy("price_date"))
    )
    asset_window = Window.partitionBy("scope", *ASSET_KEY).orderBy("edition")
    was_listed = lag("edition").over(asset_window) == col("edition") - 1
    previous_position = when(was_listed, lag("position").over(asset_window))
    return numbered.select(
        *ranked.columns, previous_position.alias("previous_position")
    )
