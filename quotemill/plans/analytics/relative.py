"""Cross-asset comparisons: prices aligned to a common calendar or denominated in a reference coin."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    first,
    lead,
    posexplode,
    sequence,
    when,
)

from quotemill.functions.instants import DAY, add_duration, utc_date
from quotemill.functions.market import rebase_100
from quotemill.functions.numbers import is_positive
from quotemill.jobs import job
from quotemill.operators.skew import lookup_join
from quotemill.operators.timeline import asof_join
from quotemill.plans.warehouse.assets import filter_by_asset_type
from quotemill.plans.warehouse.daily import (
    ASSET_DAY_KEY,
    asset_date_window,
    read_daily,
    filter_valid_closes,
)
from quotemill.schemas import ASSET_DIM, PRICE_FACT
from quotemill.session import checkpointed
from quotemill.settings import CRYPTO
from quotemill.sources.inputs import read_table


@job
def aligned_daily_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Align coins and stocks to one daily calendar, with closes forward-filled over weekends and gaps and rebased to 100."""
    return forward_fill_closes(read_daily(spark, source))


@job
def prices_in_lead_coin(
    spark: SparkSession, source: str, *, max_age: timedelta = DAY
) -> DataFrame:
    """Express every other asset's prices in the most quoted coin, at that coin's latest known price."""
    fact_df = read_table(spark, source, PRICE_FACT)
    return convert_prices_to_asset(
        fact_df,
        find_most_quoted_coin(read_table(spark, source, ASSET_DIM), fact_df),
        max_age,
    )


def forward_fill_closes(daily_df: DataFrame) -> DataFrame:
    """Return one row per asset and date, from its first close to the table's last date, with the close's age.

    Each close is exploded into the dates up to the next close, which avoids a join with a calendar table.
    """
    last_date = daily_df.agg(F.max("price_date")).scalar()
    intervals_df = filter_valid_closes(daily_df).select(
        *ASSET_DAY_KEY,
        "close_price",
        date_sub(lead("price_date").over(asset_date_window()), 1).alias("until"),
        rebase_100("close_price", first("close_price").over(asset_date_window())).alias(
            "value"
        ),
    )
    bounded_df = intervals_df.withColumn("until", coalesce("until", last_date))
    filled_df = bounded_df.select(
        "asset_id",
        posexplode(sequence("price_date", "until")).alias("age_days", "day"),
        "close_price",
        "value",
    )
    return filled_df.select(
        "asset_id", col("day").alias("price_date"), "close_price", "age_days", "value"
    )


def find_most_quoted_coin(assets_df: DataFrame, fact_df: DataFrame) -> int | None:
    """Return the id of the coin with the most snapshots (lowest id on ties), or ``None`` if no coin has any."""
    counts_df = (
        fact_df.groupBy("asset_id")
        .count()
        .join(filter_by_asset_type(assets_df, CRYPTO), "asset_id", "left_semi")
    )
    top_row = counts_df.orderBy(desc("count"), "asset_id").first()
    return top_row["asset_id"] if top_row else None


def convert_prices_to_asset(
    fact_df: DataFrame, lead_id: int | None, max_age: timedelta
) -> DataFrame:
    """Divide each positive close by the lead asset's latest close, if that is at most ``max_age`` old.

    Every row looks up the same series, so the as-of join runs on distinct timestamps with the date as join
    key. Each lead price is replicated to every date on which it is still valid.
    """
    valid_df = fact_df.filter(is_positive("close_price"))
    is_lead = col("asset_id").eqNullSafe(lead_id)
    lead_price = F.max(when(is_lead, col("close_price"))).alias("price")
    timestamps_df = checkpointed(valid_df.groupBy("snapshot_ts").agg(lead_price))
    valid_dates = sequence(
        utc_date("snapshot_ts"), utc_date(add_duration("snapshot_ts", max_age))
    )
    lead_prices_df = (
        timestamps_df.dropna()
        .select(explode(valid_dates), "snapshot_ts", "price")
        .toDF("day", "lead_ts", "price")
    )
    lookup_keys_df = timestamps_df.select(
        "snapshot_ts", utc_date("snapshot_ts").alias("day")
    )
    matches_df = asof_join(
        lookup_keys_df, lead_prices_df, ["day"], "snapshot_ts", "lead_ts"
    )
    lead_quote = when(
        col("snapshot_ts") <= add_duration("match.lead_ts", max_age), col("match")
    )
    return lookup_join(valid_df.filter(~is_lead), matches_df, ["snapshot_ts"]).select(
        *PRICE_FACT.keys,
        lead_quote["lead_ts"].alias("lead_ts"),
        (col("close_price") / lead_quote["price"]).alias("price_in_lead"),
    )
