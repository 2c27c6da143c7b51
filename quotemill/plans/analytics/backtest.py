"""Momentum backtest: portfolios formed on the previous day's return and held for one trading day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    last,
    lead,
    lit,
    product,
    unix_date,
    when,
    zeroifnull,
)

from quotemill.functions.aggregates import weighted_mean
from quotemill.jobs import job
from quotemill.operators.ranking import with_quantile_band
from quotemill.plans.warehouse.daily import (
    ASSET_DAY_KEY,
    CLASS_DAY_KEY,
    class_date_window,
    read_daily,
    filter_valid_returns,
)
from quotemill.session import checkpointed


@job
def momentum_backtest(
    spark: SparkSession, source: str, *, portfolios: int = 5
) -> DataFrame:
    """Backtest ``portfolios`` return-quantile portfolios per asset class, each held for the next trading day.

    The last portfolio holds the highest returns. Holdings are equally weighted, and one without a return on
    the holding day earns zero, since excluding it would introduce look-ahead bias. ``equity`` compounds
    from 100, and transaction costs are ignored.
    """
    daily_df = filter_valid_returns(read_daily(spark, source, "asset_type"))
    returns_df = checkpointed(
        with_next_return(daily_df.select("asset_type", *ASSET_DAY_KEY, "return_1d"))
    )
    return compute_equity_curves(compute_holdings(returns_df, portfolios))


def with_next_return(returns_df: DataFrame) -> DataFrame:
    """Add the asset's next return as ``later_return`` and its date as ``later_date``.

    ``copies`` counts the asset's rows per day, which is one unless its id is duplicated in the dimension table.
    """
    date_desc_window = Window.partitionBy("asset_id").orderBy(
        unix_date("price_date").desc()
    )
    later_dates_window = date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    return returns_df.select(
        "*",
        last("price_date").over(later_dates_window).alias("later_date"),
        last("return_1d").over(later_dates_window).alias("later_return"),
        count("*").over(date_desc_window.rangeBetween(0, 0)).alias("copies"),
    )


def compute_holdings(returns_df: DataFrame, portfolios: int) -> DataFrame:
    """Assign each asset to a ``portfolio`` for ``price_date``, based on its return on the previous trading day.

    A class's trading days are those on which any of its assets has a return. Ties are broken by asset id.
    ``returns_df`` comes from ``with_next_return``; the output ``return_1d`` is the holding day's return, or null.
    """
    calendar_df = (
        returns_df.select(*CLASS_DAY_KEY)
        .distinct()
        .withColumn("next_date", lead("price_date").over(class_date_window()))
    )
    banded_df = with_quantile_band(
        returns_df, CLASS_DAY_KEY, "return_1d", "asset_id", portfolios, sort_all=False
    )
    holdings_df = banded_df.join(
        broadcast(calendar_df.filter(col("next_date").isNotNull())), list(CLASS_DAY_KEY)
    )
    holding_return = when(col("later_date") == col("next_date"), col("later_return"))
    return holdings_df.withColumn("return_1d", holding_return).selectExpr(
        "asset_type",
        "asset_id",
        "next_date AS price_date",
        "band AS portfolio",
        "return_1d",
        "copies",
    )


def compute_equity_curves(holdings_df: DataFrame) -> DataFrame:
    """Compute each portfolio's asset count, mean return and compounded ``equity`` for every day it has holdings."""
    priced_count = when(col("return_1d").isNotNull(), col("copies")).otherwise(0)
    weight = greatest(priced_count, lit(1))
    daily_returns_df = holdings_df.groupBy(*CLASS_DAY_KEY, "portfolio").agg(
        F.sum(weight).alias("assets"),
        F.sum(priced_count).alias("priced"),
        weighted_mean(zeroifnull("return_1d"), weight).alias("portfolio_return"),
    )
    cumulative_window = Window.partitionBy("asset_type", "portfolio").orderBy(
        "price_date"
    )
    return daily_returns_df.withColumn(
        "equity", 100.0 * product(1 + col("portfolio_return")).over(cumulative_window)
    )
