"""Batch processing of chart requests: parsing, data coverage and symbol popularity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    split,
    when,
)

from quotemill.functions.instants import default_time_range
from quotemill.functions.market import normalize_symbols, parse_symbol_list
from quotemill.jobs import job
from quotemill.operators.skew import broadcast_if_small
from quotemill.operators.timeline import count_in_ranges
from quotemill.schemas import API_REQUESTS, ASSET_DIM, ASSET_KEY, PRICE_FACT
from quotemill.settings import ASSET_TYPES
from quotemill.sources.inputs import open_table, read_table
from quotemill.sources.table import Table

PRICES_ROUTE = "prices"
COMPARISON_ROUTE = "comparison"

RANGE_COLUMNS = ("range_from", "range_to")


@job
def request_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Validate each chart request, apply the default time range, and count its matching assets and points."""
    requests, assets, fact = read_request_tables(
        spark, source, PRICES_ROUTE, COMPARISON_ROUTE
    )
    return compute_request_coverage(
        requests,
        assets,
        read_requested_prices(fact, resolve_requested_assets(requests, assets)),
    )


@job
def approx_popular_symbols(
    spark: SparkSession, source: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find the most frequently requested symbols, to decide which series to precompute."""
    return find_popular_symbols(read_table(spark, source, API_REQUESTS), min_share)


def read_request_tables(
    spark: SparkSession, source: str, *routes: str
) -> tuple[DataFrame, DataFrame, Table]:
    """Return the parsed requests for ``routes``, the asset dimension, and the fact table with no partitions read yet."""
    requests, assets = (
        read_table(spark, source, spec) for spec in (API_REQUESTS, ASSET_DIM)
    )
    return (
        parse_requests(requests.filter(col("route").isin(*routes))),
        assets,
        open_table(spark, source, PRICE_FACT),
    )


def read_requested_prices(fact: Table, ranges: DataFrame) -> DataFrame:
    """Read snapshots for the assets in ``ranges``, scanning only the date partitions that overlap a range."""
    return filter_by_assets(fact.read_ranges(ranges, *RANGE_COLUMNS), ranges)


def filter_by_assets(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Semi-join snapshots to ``assets``. A small asset set is broadcast, so rows are filtered before any shuffle."""
    return fact.join(
        broadcast_if_small(assets.select("asset_id").distinct()),
        "asset_id",
        "left_semi",
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse both request types into a common schema: a time range, ``symbols`` and a nullable ``wanted_type``.

    A price request identifies one asset by exact match. A comparison request's symbol list is normalized
    and matches either asset type. An invalid request gets an empty ``symbols`` array.
    """
    is_price_request = col("route") == PRICES_ROUTE
    has_valid_asset_key = (
        col("asset_type").isin(*ASSET_TYPES) & col("symbol").isNotNull()
    )
    symbols = when(~is_price_request, parse_symbol_list("symbols")).when(
        has_valid_asset_key, array("symbol")
    )
    range_from, range_to = default_time_range("date_from", "date_to", "requested_at")
    return requests.select(
        "request_id",
        range_from.alias("range_from"),
        range_to.alias("range_to"),
        when(is_price_request, col("asset_type")).alias("wanted_type"),
        coalesce(symbols, array()).alias("symbols"),
    )


def resolve_requested_assets(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per parsed request and matching asset, with the request's time range."""
    candidates = requests.withColumn("symbol", explode("symbols")).join(
        assets, "symbol"
    )
    matches_type = col("wanted_type").isNull() | (
        col("wanted_type") == col("asset_type")
    )
    return candidates.filter(matches_type).select(
        "request_id", "range_from", "range_to", "asset_id", *ASSET_KEY, "name"
    )


def compute_request_coverage(
    requests: DataFrame, assets: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return one row per parsed request, with its ``outcome`` for the requested time range."""
    asset_counts = count_in_ranges(
        resolve_requested_assets(requests, assets), fact, ["asset_id"], "snapshot_ts"
    )
    request_counts = asset_counts.groupBy("request_id").agg(
        count("*").alias("assets"), F.sum("points").alias("points")
    )
    coverage = requests.join(request_counts, "request_id", "left").fillna(
        0, ["assets", "points"]
    )
    return coverage.select(
        "request_id",
        "range_from",
        "range_to",
        _classify_outcome().alias("outcome"),
        "assets",
        "points",
    )


def get_unanswered_requests(
    requests: DataFrame, assets: DataFrame, answered: DataFrame
) -> DataFrame:
    """Return the parsed requests not in ``answered``, labeled ``invalid``, ``unknown_symbol`` or ``no_data``."""
    unanswered = requests.join(answered, "request_id", "left_anti")
    matched = (
        resolve_requested_assets(requests, assets)
        .groupBy("request_id")
        .agg(lit("no_data").alias("reason"))
    )
    reason = when(size("symbols") == 0, "invalid").otherwise(
        coalesce("reason", lit("unknown_symbol"))
    )
    return unanswered.join(matched, "request_id", "left").select(
        "request_id", reason.alias("reason")
    )


def find_popular_symbols(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the symbols with at least ``min_share`` of all mentions, including those not in the warehouse.

    A symbol counts once per request. Symbols are deduplicated within each row and counts are partially
    aggregated on the map side, so an approximate sketch would save little and the counts are exact.
    """
    route = col("route")
    raw_symbols = when(route == PRICES_ROUTE, array("symbol")).when(
        route == COMPARISON_ROUTE, split("symbols", ",")
    )
    mentions = requests.select(explode(normalize_symbols(raw_symbols)).alias("symbol"))
    counts = mentions.groupBy("symbol").agg(count("*").alias("mentions"))
    counts_with_total = counts.withColumn(
        "total_mentions", counts.agg(F.sum("mentions")).scalar()
    )
    return counts_with_total.filter(
        col("mentions") >= min_share * col("total_mentions")
    )


def _classify_outcome() -> Column:
    return (
        when(size("symbols") == 0, "invalid")
        .when(col("assets") == 0, "unknown_symbol")
        .when(col("points") == 0, "empty_range")
        .otherwise("found")
    )
