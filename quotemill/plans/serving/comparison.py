"""Base-100 comparisons: each asset's prices rebased to its first price in the requested range.

The base is the first non-null close. If it is zero, the whole series is dropped rather than rebased
to a later price. Series are not aligned or gap-filled, and there is no fallback for an empty range.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by

from quotemill.functions.instants import as_utc
from quotemill.functions.market import parse_symbol_list, rebase_100
from quotemill.jobs import job
from quotemill.operators.skew import lookup_join
from quotemill.operators.timeline import RangeJoin
from quotemill.plans.serving.requests import (
    COMPARISON_ROUTE,
    RANGE_COLUMNS,
    resolve_requested_assets,
    read_request_tables,
    get_unanswered_requests,
)
from quotemill.schemas import ASSET_DIM, ASSET_KEY, PRICE_FACT
from quotemill.session import checkpointed
from quotemill.settings import DEFAULT_NOW, DEFAULT_RANGE
from quotemill.sources.inputs import read_table, read_table_between
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse

_ASSET_RANGE_KEY = ("asset_id", *RANGE_COLUMNS)


@job
def indexed_comparison(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Process all comparison requests in one batch, returning a row per request, asset and non-null close.

    Requests that produce no rows are written to ``unanswered_comparisons`` with the reason.
    """
    requests, assets, fact = read_request_tables(spark, source, COMPARISON_ROUTE)
    base_prices, closes = get_bases_and_closes(
        resolve_requested_assets(requests, assets), fact
    )
    Warehouse(spark, warehouse).store(
        "unanswered_comparisons", get_unanswered_requests(requests, assets, base_prices)
    )
    return _rebase_points(
        lookup_join(closes, base_prices, _ASSET_RANGE_KEY), "request_id"
    )


@job
def unanswered_comparisons(spark: SparkSession, source: str) -> DataFrame:
    """Return the comparison requests with a blank symbol list, no known assets or no usable prices."""
    requests, assets, fact = read_request_tables(spark, source, COMPARISON_ROUTE)
    base_prices, _ = get_bases_and_closes(
        resolve_requested_assets(requests, assets), fact
    )
    return get_unanswered_requests(requests, assets, base_prices)


@job
def indexed_all_assets(
    spark: SparkSession,
    source: str,
    *,
    symbols: str | None = None,
    start: datetime | None = None,
    end: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebase all assets, or those in the comma-separated ``symbols``, over one time range (a week by default).

    When ``symbols`` is given, rows are sorted for charting by asset class, symbol and timestamp.
    """
    assets = read_table(spark, source, ASSET_DIM)
    if symbols is not None:
        (requested_symbols,) = (
            spark.range(1).select(parse_symbol_list(lit(symbols))).first()
        )
        if not requested_symbols:
            raise ValueError(f"the list {symbols!r} names no symbol")
        assets = assets.filter(col("symbol").isin(requested_symbols))
    fact = read_table_between(
        spark, source, PRICE_FACT, start or as_utc(end) - DEFAULT_RANGE, end
    )
    rebased = rebase_assets(assets, fact)
    return rebased if symbols is None else rebased.orderBy(*ASSET_KEY, "snapshot_ts")


def get_bases_and_closes(ranges: DataFrame, fact: Table) -> tuple[DataFrame, DataFrame]:
    """Return the requested asset ranges that have a non-zero ``base``, and the closes in each distinct range.

    Only the requested days are read. Ranges are deduplicated before the join, so a shared range is joined once.
    """
    ranges = checkpointed(ranges)
    range_join = RangeJoin(
        _select_closes(fact.read_ranges(ranges, *RANGE_COLUMNS)),
        ["asset_id"],
        "snapshot_ts",
    )
    closes = checkpointed(range_join.join(ranges.select(*_ASSET_RANGE_KEY).distinct()))
    return (
        checkpointed(
            lookup_join(
                ranges, _get_base_prices(closes, *_ASSET_RANGE_KEY), _ASSET_RANGE_KEY
            )
        ),
        closes,
    )


def rebase_assets(assets: DataFrame, fact: DataFrame) -> DataFrame:
    """Rebase each asset in ``assets`` to 100 at its first non-null close in ``fact``."""
    closes = _select_closes(fact)
    return _rebase_points(
        lookup_join(
            closes,
            _get_base_prices(closes, "asset_id").join(assets, "asset_id"),
            ["asset_id"],
        )
    )


def _get_base_prices(closes: DataFrame, *group_cols: str) -> DataFrame:
    base_prices = closes.groupBy(*group_cols).agg(
        min_by("close_price", "snapshot_ts").alias("base")
    )
    return base_prices.filter(col("base") != 0)


def _select_closes(fact: DataFrame) -> DataFrame:
    return fact.filter(col("close_price").isNotNull()).select(
        *PRICE_FACT.keys, "close_price"
    )


def _rebase_points(points: DataFrame, *leading_cols: str) -> DataFrame:
    return points.select(
        *leading_cols,
        *ASSET_KEY,
        "snapshot_ts",
        "name",
        rebase_100("close_price", "base").alias("value"),
    )
