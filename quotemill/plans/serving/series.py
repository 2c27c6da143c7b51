"""Price histories for charts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from quotemill.functions.instants import (
    as_utc,
    floor_time,
    shift_time_range,
    add_duration,
)
from quotemill.functions.numbers import is_finite
from quotemill.jobs import job
from quotemill.operators.skew import lookup_join
from quotemill.operators.timeline import RangeJoin
from quotemill.plans.serving.requests import (
    PRICES_ROUTE,
    RANGE_COLUMNS,
    resolve_requested_assets,
    filter_by_assets,
    read_request_tables,
    get_unanswered_requests,
)
from quotemill.plans.warehouse.assets import filter_by_asset_type
from quotemill.schemas import (
    ASSET_DIM,
    ASSET_KEY,
    DOUBLE,
    TIMESTAMP,
    PRICE_FACT,
    columns,
)
from quotemill.session import checkpointed
from quotemill.settings import DEFAULT_NOW, DEFAULT_RANGE, STOCK
from quotemill.sources.inputs import open_table, read_table
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse

POINT_COLUMNS = ("snapshot_ts", "close_price", "volume", "volume_usd")
_HEADER_COLUMNS = (*ASSET_KEY, "name", "used_fallback")


@job
def price_series(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Answer all price history requests in one batch, returning a time-ordered array of points per request.

    Stocks do not trade at night or on weekends, so an empty stock range falls back to the stock's latest
    data. Requests with no result are written to ``unanswered_price_requests`` along with the reason.
    """
    return nest_points(*_resolve_requests(spark, source, warehouse))


@job
def price_points(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the ``price_series`` results as one row per point, for ranges too large for an array column."""
    answered, points = _resolve_requests(spark, source, warehouse)
    return lookup_join(points, answered, ["request_id"]).select(
        "request_id", *_HEADER_COLUMNS, *POINT_COLUMNS
    )


@job
def unanswered_price_requests(spark: SparkSession, source: str) -> DataFrame:
    """List the price requests that are invalid, reference an unknown asset, or have no data even after fallback."""
    requests, assets, fact = read_request_tables(spark, source, PRICES_ROUTE)
    answered, _ = resolve_range_requests(
        resolve_requested_assets(requests, assets), fact
    )
    return get_unanswered_requests(requests, assets, answered)


@job
def price_history(
    spark: SparkSession,
    source: str,
    *,
    asset_type: str,
    symbol: str,
    start: datetime | None = None,
    end: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return one asset's prices, one row per point, with the same fallback as ``price_series``.

    Only the date partitions in range are read, unless a stock has no data in that range.
    """
    end = as_utc(end)
    start = as_utc(start) if start else end - DEFAULT_RANGE
    # (asset_type, symbol) is unique in the dimension, so this broadcasts at most one row.
    asset = broadcast(
        filter_by_asset_type(read_table(spark, source, ASSET_DIM), asset_type).filter(
            col("symbol") == symbol
        )
    )
    fact = open_table(spark, source, PRICE_FACT)
    points = fact.read_between(start, end).join(asset, "asset_id")
    use_fallback = asset_type == STOCK and points.isEmpty()
    if use_fallback:
        history = fact.read().join(asset, "asset_id")
        fallback_start = history.agg(
            add_duration(F.max("snapshot_ts"), start - end)
        ).scalar()
        points = history.filter(col("snapshot_ts") >= fallback_start)
    return (
        points.withColumn("used_fallback", lit(use_fallback))
        .select(*_HEADER_COLUMNS, *POINT_COLUMNS)
        .orderBy("snapshot_ts")
    )


@job
def chart_downsample(
    spark: SparkSession, source: str, *, width: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Downsample each price series to the first, last, lowest and highest point per time bucket."""
    return downsample_m4(read_table(spark, source, PRICE_FACT), width)


def resolve_range_requests(
    ranges: DataFrame, fact: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the answered requests with their header columns, and their points keyed by ``request_id``.

    The requested date partitions are joined once. An empty stock range is then shifted to end at the stock's
    latest snapshot, preserving its duration; full history is only searched for those stocks. That snapshot may
    be later than the requested range. Crypto trades 24/7 and never falls back; neither do inverted ranges.
    """
    valid_ranges = checkpointed(ranges.filter(col("range_from") <= col("range_to")))
    matched_points = checkpointed(
        _points(
            valid_ranges,
            _build_asset_range_join(fact.read_ranges(valid_ranges, *RANGE_COLUMNS)),
        )
    )
    matched_requests = matched_points.groupBy("request_id").agg(
        lit(False).alias("used_fallback")
    )
    flagged_ranges = checkpointed(
        valid_ranges.join(matched_requests, "request_id", "left").fillna(
            True, ["used_fallback"]
        )
    )

    empty_ranges = flagged_ranges.filter(
        col("used_fallback") & (col("asset_type") == STOCK)
    )
    history = _build_asset_range_join(
        PRICE_FACT.empty(ranges.sparkSession)
        if empty_ranges.isEmpty()
        else filter_by_assets(fact.read(), empty_ranges)
    )
    shifted_ranges = empty_ranges.join(history.extents, "asset_id").withColumns(
        dict(zip(RANGE_COLUMNS, shift_time_range(*RANGE_COLUMNS, "last_time")))
    )
    answered = flagged_ranges.filter(~col("used_fallback")).unionByName(
        shifted_ranges.select(*flagged_ranges.columns)
    )
    return answered.select("request_id", *_HEADER_COLUMNS), matched_points.union(
        _points(shifted_ranges, history)
    )


def nest_points(answered: DataFrame, points: DataFrame) -> DataFrame:
    """Collect points into one sorted array per request. Each group holds only the points of its output row.

    Symbol and name are joined after the aggregation to avoid shuffling them with every point.
    """
    nested = points.groupBy("request_id").agg(
        sort_array(collect_list(struct(*POINT_COLUMNS))).alias("points")
    )
    return answered.hint("shuffle_hash").join(nested, "request_id")


def downsample_m4(fact: DataFrame, width: timedelta) -> DataFrame:
    """Keep up to four snapshots per asset and time bucket, which render the same line chart as the full series.

    Implements M4 aggregation (Jugel et al., 2014). Ties on close price resolve to the earliest snapshot.
    """
    time = col("snapshot_ts")
    close = col("close_price")
    buckets = (
        fact.filter(is_finite(close))
        .groupBy("asset_id", floor_time(time, width).alias("bucket_start"))
        .agg(
            struct(F.min(time), min_by(close, time)).alias("first"),
            struct(F.max(time), max_by(close, time)).alias("last"),
            # The sort key for each extremum already contains the full point, so no extra columns are shuffled.
            F.min(struct(close, time)).alias("low"),
            F.min(struct((-close).alias("negated_close"), time)).alias("high"),
        )
        .withColumn("lowest", struct("low.snapshot_ts", "low.close_price"))
        .withColumn("highest", struct("high.snapshot_ts", -col("high.negated_close")))
    )
    point_schema = columns(snapshot_ts=TIMESTAMP, close_price=DOUBLE)
    m4_points = array(
        *(
            col(name).cast(point_schema)
            for name in ("first", "last", "lowest", "highest")
        )
    )
    downsampled = buckets.select(
        "asset_id", "bucket_start", inline(array_distinct(m4_points))
    )
    return downsampled.select("asset_id", "snapshot_ts", "bucket_start", "close_price")


def _resolve_requests(
    spark: SparkSession, source: str, warehouse: str | None
) -> tuple[DataFrame, DataFrame]:
    """Write the unanswered requests to the warehouse, and return the answered requests and their points."""
    requests, assets, fact = read_request_tables(spark, source, PRICES_ROUTE)
    answered, points = resolve_range_requests(
        resolve_requested_assets(requests, assets), fact
    )
    Warehouse(spark, warehouse).store(
        "unanswered_price_requests", get_unanswered_requests(requests, assets, answered)
    )
    return answered, points


def _build_asset_range_join(fact: DataFrame) -> RangeJoin:
    return RangeJoin(
        fact.select("asset_id", *POINT_COLUMNS), ["asset_id"], "snapshot_ts"
    )


def _points(ranges: DataFrame, prices: RangeJoin) -> DataFrame:
    return prices.join(ranges.select("request_id", "asset_id", *RANGE_COLUMNS)).select(
        "request_id", *POINT_COLUMNS
    )
