"""Daily metrics per asset class or sector: index level, market breadth and market share."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    datediff,
    grouping,
    lag,
    lit,
    product,
    row_number,
    when,
)

from quotemill.functions.aggregates import weighted_mean
from quotemill.functions.instants import utc_date
from quotemill.functions.numbers import ceil_div, is_finite, is_positive
from quotemill.jobs import job
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.operators.ranking import (
    value_at_rank,
    value_distribution,
    with_descending_rank,
)
from quotemill.plans.warehouse.assets import with_asset_ids
from quotemill.plans.warehouse.daily import (
    CLASS_DAY_KEY,
    class_date_window,
    read_daily,
    filter_valid_returns,
)
from quotemill.schemas import ASSET_DIM, COMPANIES, CRYPTO_TICKERS
from quotemill.session import checkpointed
from quotemill.settings import STOCK
from quotemill.sources.inputs import read_table


@job
def equal_weight_index(spark: SparkSession, source: str) -> DataFrame:
    """Compound each asset class's mean daily return into a base-100 index, to compare coins with stocks."""
    return compute_class_index(
        filter_valid_returns(read_daily(spark, source, "asset_type"))
    )


@job
def market_breadth_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count advancing and declining assets per asset class and day, with the median return."""
    return breadth(read_daily(spark, source, "asset_type"))


@job
def sector_performance_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compute cap-weighted daily stock returns by industry, by sector and for the whole market."""
    stocks_df = get_classified_stocks(
        read_table(spark, source, COMPANIES), read_table(spark, source, ASSET_DIM)
    )
    return compute_sector_rollup(
        filter_valid_returns(read_daily(spark, source)).join(stocks_df, "asset_id")
    )


@job
def crypto_dominance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each coin's daily share of the total crypto market cap and its change in rank."""
    return compute_dominance(read_table(spark, source, CRYPTO_TICKERS))


def compute_class_index(returns_df: DataFrame) -> DataFrame:
    """Compute an equal-weight index per asset class, set to 100 on its first date. Constituents may change."""
    mean_returns_df = returns_df.groupBy(*CLASS_DAY_KEY).agg(
        F.count("*").alias("assets"), avg("return_1d").alias("mean_return")
    )
    growth_factor = when(row_number().over(class_date_window()) == 1, 1.0).otherwise(
        1 + col("mean_return")
    )
    index_value = 100.0 * product("growth").over(class_date_window())
    return mean_returns_df.withColumn("growth", growth_factor).select(
        *mean_returns_df.columns, index_value.alias("index_value")
    )


def breadth(daily_df: DataFrame) -> DataFrame:
    """Compute asset counts by return direction, the exact median return and the advance-decline line."""
    change = col("change")
    ranked_count = col("ranked_total")

    def count_assets(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    changes_df = daily_df.withColumn(
        "change", when(is_finite("return_1d"), col("return_1d"))
    )
    lower_median, upper_median = (
        value_at_rank("change", ceil_div(count, 2))
        for count in (ranked_count, ranked_count + 1)
    )
    breadth_df = (
        value_distribution(changes_df, CLASS_DAY_KEY, "change")
        .groupBy(*CLASS_DAY_KEY)
        .agg(
            count_assets(change > 0).alias("rising"),
            count_assets(change < 0).alias("falling"),
            count_assets(change == 0).alias("unchanged"),
            count_assets(change.isNull()).alias("unknown"),
            ((lower_median + upper_median) / 2).alias("median_return"),
        )
    )
    return breadth_df.withColumn(
        "advance_decline",
        F.sum(col("rising") - col("falling")).over(class_date_window()),
    )


def get_classified_stocks(companies_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Return the sector, industry and market cap of each stock with a positive market cap in the company list."""
    valid_df = companies_df.filter(is_positive("marketcap")).select(
        "symbol", "marketcap", "sector", "industry"
    )
    filled_df = valid_df.fillna("Unknown", ["sector", "industry"])
    deduplicated_df = deduplicate_by_max(
        filled_df, ["symbol"], ["marketcap", "sector", "industry"]
    )
    stocks_df = with_asset_ids(
        deduplicated_df.withColumn("asset_type", lit(STOCK)), assets_df
    )
    return stocks_df.select("asset_id", "sector", "industry", "marketcap")


def compute_sector_rollup(returns_df: DataFrame) -> DataFrame:
    """Compute the industry, sector and market levels in one aggregation. Rolled-up columns are set to ``All``."""
    grouping_sets = [
        ["price_date", "sector", "industry"],
        ["price_date", "sector"],
        ["price_date"],
    ]
    level = when(grouping("sector") == 1, "market").when(
        grouping("industry") == 1, "sector"
    )
    metrics = {
        "stocks": F.count("*"),
        "rising": count_if(col("return_1d") > 0),
        "marketcap": F.sum("marketcap"),
        "weighted_return": weighted_mean("return_1d", "marketcap"),
    }
    rollup_df = returns_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("industry").alias("level"),
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return rollup_df.fillna("All", ["sector", "industry"]).select(
        "price_date", "level", "sector", "industry", *metrics
    )


def compute_dominance(tickers_df: DataFrame) -> DataFrame:
    """Rank coins by their last market cap of each day. Coins are keyed by id because symbols get reused."""
    valid_df = tickers_df.filter(
        col("ingestion_time").isNotNull() & is_positive("market_cap_usd")
    ).select(
        "id",
        utc_date("ingestion_time").alias("price_date"),
        "ingestion_time",
        "market_cap_usd",
    )
    latest_df = deduplicate_by_max(
        valid_df, ["id", "price_date"], ["ingestion_time", "market_cap_usd"]
    )
    market_caps_df = checkpointed(latest_df.drop("ingestion_time"))
    daily_totals_df = market_caps_df.groupBy("price_date").agg(
        F.sum("market_cap_usd").alias("total")
    )
    ranked_df = with_descending_rank(
        market_caps_df, ["price_date"], "market_cap_usd", "cap_rank"
    )

    coin_window = Window.partitionBy("id").orderBy("price_date")
    has_previous_day = datediff("price_date", lag("price_date").over(coin_window)) == 1
    return ranked_df.join(broadcast(daily_totals_df), "price_date").select(
        "id",
        "price_date",
        "market_cap_usd",
        (col("market_cap_usd") / col("total")).alias("share"),
        "cap_rank",
        when(
            has_previous_day, lag("cap_rank").over(coin_window) - col("cap_rank")
        ).alias("rank_gain"),
    )
