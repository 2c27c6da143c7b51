"""Stock extraction: join provider bars to the stock universe and provider quotes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, struct, unix_micros, when

from quotemill.functions.instants import (
    DAY,
    floor_time,
    timestamp_literal,
    iso_seconds,
    add_duration,
)
from quotemill.functions.market import dollar_volume, percent_to_fraction
from quotemill.functions.numbers import truncate_to_long, parse_decimal
from quotemill.jobs import job
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.operators.skew import find_hot_keys
from quotemill.operators.timeline import asof_join
from quotemill.plans.ingest.bars import BAR_KEY, BAR_PRECEDENCE, is_complete_bar
from quotemill.schemas import BAR_RECORD, PROVIDER_BARS, PROVIDER_QUOTES, UNIVERSE
from quotemill.settings import BAR_WIDTH, STOCK
from quotemill.sources.inputs import read_table
from quotemill.sources.json_files import collect_json_array, read_json_records
from quotemill.sources.warehouse import Warehouse

DEFAULT_COMPANY_COUNT = 10

# Larger selections are joined without a broadcast hint.
MAX_BROADCAST_COMPANIES = 100_000


@job
def stock_snapshot_extract(
    spark: SparkSession,
    source: str,
    *,
    n: str | int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the latest complete bar and quote metrics of the ``n`` largest companies as one JSON array.

    Returns the records as read back from ``stock_batch`` in the warehouse.
    """
    batch = extract_batch(spark, source, n)
    output_dir = Warehouse(spark, warehouse).root / "stock_batch"
    to_json_array(batch).write.mode("overwrite").text(output_dir.path)
    return read_json_records(output_dir, batch.schema)


@job
def stock_snapshot_history(spark: SparkSession, source: str) -> DataFrame:
    """Join each complete bar of each stock in the universe to the latest quote as of the bar's close."""
    return join_quotes_asof(*_read_inputs(spark, source))


def resolve_company_count(n: str | int | None) -> int:
    """Parse the number of companies to extract. A missing or non-integer scheduler argument defaults to ten."""
    try:
        count = int(str(n))
    except ValueError:
        return DEFAULT_COMPANY_COUNT
    if count < 0:
        raise ValueError(f"cannot extract {count} companies")
    return count


def extract_batch(spark: SparkSession, source: str, n: str | int | None) -> DataFrame:
    """Read the source tables and run ``build_latest_stock_records`` for the ``n`` largest companies."""
    universe, bars, quotes = _read_inputs(spark, source)
    return build_latest_stock_records(universe, bars, quotes, resolve_company_count(n))


def get_largest_companies(universe: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` companies by non-null market cap, breaking ties by ascending symbol."""
    return (
        universe.filter(col("marketcap").isNotNull())
        .orderBy(desc("marketcap"), "symbol")
        .limit(count)
    )


def build_latest_stock_records(
    universe: DataFrame, bars: DataFrame, quotes: DataFrame, count: int
) -> DataFrame:
    """Build one record per top company. Companies without a complete bar are dropped, not replaced.

    Dollar volume and return come from the stock's latest quote, even if it is empty, not from the bar.
    """
    top_companies = get_largest_companies(universe, count).select("symbol", "name")
    if count <= MAX_BROADCAST_COMPANIES:
        top_companies = broadcast(top_companies)
    company_bars = bars.filter(is_complete_bar()).join(top_companies, "symbol")
    latest_bars = deduplicate_by_max(
        company_bars, ["symbol"], ["bar_ts", *BAR_PRECEDENCE]
    )
    records = latest_bars.join(
        get_latest_quotes(quotes.join(top_companies, "symbol", "left_semi")),
        "symbol",
        "left",
    )
    formatted = records.withColumns(
        {"datetime": iso_seconds("bar_ts"), "volume": truncate_to_long("volume")}
    )
    return formatted.select(*BAR_RECORD.names)


def join_quotes_asof(
    universe: DataFrame, bars: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Join each bar to the latest quote fetched between the start of its UTC date and its close.

    Quote volume is cumulative within a trading day, so a quote from the previous day would be misleading.
    """
    complete_bars = bars.filter(is_complete_bar()).select(*BAR_KEY, "close", "volume")
    deduped_bars = deduplicate_by_max(complete_bars, BAR_KEY, ["volume", "close"]).join(
        universe.select("symbol", "name"), "symbol"
    )
    joined = asof_join(
        deduped_bars.withColumn("closed_at", add_duration("bar_ts", BAR_WIDTH)),
        quotes.select("symbol", "fetched_at", "quote_id", *quote_metric_columns()),
        ["symbol"],
        "closed_at",
        "fetched_at",
        hot=find_hot_keys(
            bars.select("symbol").union(quotes.select("symbol")), ["symbol"]
        ),
    )
    same_day_quote = when(
        col("match.fetched_at") >= floor_time("bar_ts", DAY), col("match")
    )
    return joined.select(
        *BAR_KEY,
        "name",
        "close",
        truncate_to_long("volume").alias("volume"),
        *(
            same_day_quote[name].alias(name)
            for name in ("quote_id", "volume_usd", "return_24h")
        ),
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the fetch time and metrics of the latest quote for each symbol."""
    latest_quotes = deduplicate_by_max(quotes, ["symbol"], ["fetched_at", "quote_id"])
    return latest_quotes.select("symbol", "fetched_at", *quote_metric_columns())


def quote_metric_columns() -> list[Column]:
    """Derive ``volume_usd`` and ``return_24h`` from a quote's string fields."""
    return [
        dollar_volume("market_price", "market_volume").alias("volume_usd"),
        percent_to_fraction(parse_decimal("market_change_pct")).alias("return_24h"),
    ]


def to_json_array(batch: DataFrame) -> DataFrame:
    """Serialize a batch as a JSON array in a single ``body`` value. The batch size is bounded by ``n``."""
    return batch.agg(collect_json_array(struct(*batch.columns), "symbol").alias("body"))


def to_raw_payload(batch: DataFrame, received_at: datetime) -> DataFrame:
    """Convert a batch to a raw payload. The ID is the run timestamp, so a retried run reuses the same ID."""
    received_ts = timestamp_literal(received_at)
    return to_json_array(batch).select(
        unix_micros(received_ts).alias("payload_id"),
        lit(STOCK).alias("source"),
        received_ts.alias("received_at"),
        "body",
    )


def _read_inputs(spark: SparkSession, source: str) -> list[DataFrame]:
    return [
        read_table(spark, source, spec)
        for spec in (UNIVERSE, PROVIDER_BARS, PROVIDER_QUOTES)
    ]
