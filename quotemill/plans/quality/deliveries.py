"""Data quality checks for external inputs: provider downloads, feed payloads and cached snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
    when,
)

from quotemill.functions.instants import floor_time, utc_date
from quotemill.jobs import job
from quotemill.operators.keyed import union_all
from quotemill.operators.records import is_record_array
from quotemill.operators.timeline import with_timeline_columns
from quotemill.plans.ingest.bars import BAR_KEY, is_complete_bar
from quotemill.plans.ingest.extract import get_latest_quotes
from quotemill.plans.ingest.feeds import (
    FEEDS,
    parse_and_validate_records,
    reject_unknown_sources,
)
from quotemill.plans.serving.cache import SUBJECTS, writes_under
from quotemill.schemas import (
    CACHE_WRITES,
    PROVIDER_BARS,
    PROVIDER_QUOTES,
    RAW_PAYLOADS,
    UNIVERSE,
)
from quotemill.session import checkpointed
from quotemill.settings import BAR_WIDTH
from quotemill.sources.inputs import read_table


@job
def extract_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each stock in the universe can be fully extracted and, if not, which input is missing.

    The extractor silently skips stocks with missing inputs or leaves their metrics null.
    """
    return check_extract_readiness(
        *(
            read_table(spark, source, spec)
            for spec in (UNIVERSE, PROVIDER_BARS, PROVIDER_QUOTES)
        )
    )


@job
def provider_bar_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count incomplete, duplicated, misaligned and inconsistent provider bars per stock and day."""
    return find_invalid_bars(read_table(spark, source, PROVIDER_BARS))


@job
def feed_rejections(spark: SparkSession, source: str) -> DataFrame:
    """Count the records that staging would quarantine, by source, day and reason, without staging anything."""
    payloads = read_table(spark, source, RAW_PAYLOADS)
    validated = union_all(
        [
            *(parse_and_validate_records(payloads, feed) for feed in FEEDS),
            reject_unknown_sources(payloads, FEEDS),
        ]
    )
    return (
        validated.filter(col("reason").isNotNull())
        .groupBy("source", utc_date("received_at").alias("ingest_date"), "reason")
        .agg(count("*").alias("cases"), F.min("payload_id").alias("first_payload_id"))
    )


@job
def cache_outages(spark: SparkSession, source: str) -> DataFrame:
    """Find the periods when a cache key held a malformed payload, causing its panels to show an error."""
    return find_outages(
        writes_under(read_table(spark, source, CACHE_WRITES), list(SUBJECTS))
    )


def check_extract_readiness(
    universe: DataFrame, bars: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return one row per stock in the universe, with ``status`` set to the first failed check or ``ready``."""
    bar_stats = bars.groupBy("symbol").agg(
        count("*").alias("bars"),
        F.max(when(is_complete_bar(), col("bar_ts"))).alias("last_bar_ts"),
    )
    status = (
        when(col("marketcap").isNull(), "no_market_cap")
        .when(col("bars").isNull(), "no_bars")
        .when(col("last_bar_ts").isNull(), "no_complete_bar")
        .when(col("fetched_at").isNull(), "no_quote")
        .when(
            col("volume_usd").isNull() | col("return_24h").isNull(), "incomplete_quote"
        )
        .otherwise("ready")
    )
    joined = universe.join(bar_stats, "symbol", "left").join(
        get_latest_quotes(quotes), "symbol", "left"
    )
    quoted_at = col("fetched_at").alias("quoted_at")
    return joined.select(
        *universe.columns, "last_bar_ts", quoted_at, status.alias("status")
    )


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Count the bars that fail each quality check, per symbol and day.

    A bar is ``incomplete`` if it has no complete version, and ``contradictory`` if any complete version
    has an open or close outside its low-high range.
    """
    out_of_range = (col("high") < greatest("open", "close")) | (
        col("low") > least("open", "close")
    )
    bar_flags = bars.groupBy(*BAR_KEY).agg(
        (count_if(is_complete_bar()) == 0).alias("incomplete"),
        (count("*") > 1).alias("repeated"),
        (col("bar_ts") != floor_time("bar_ts", BAR_WIDTH)).alias("off_grid"),
        bool_or(is_complete_bar() & out_of_range).alias("contradictory"),
    )
    flag_counts = (
        count_if(name).alias(name) for name in bar_flags.drop(*BAR_KEY).columns
    )
    return bar_flags.groupBy("symbol", utc_date("bar_ts").alias("price_date")).agg(
        count("*").alias("bars"), *flag_counts
    )


def find_outages(writes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive malformed writes to a cache key.

    ``outage_end`` is the time of the next valid write, or null if the outage is ongoing.
    """
    valid_write = when(is_record_array("payload"), struct("written_at", "write_id"))
    validated = checkpointed(
        writes.select("cache_key", "written_at", "write_id", valid_write.alias("good"))
    )
    with_next_valid = with_timeline_columns(
        validated,
        ["cache_key"],
        ["written_at", "write_id"],
        following={"repair": "good"},
    )
    outage_groups = with_next_valid.filter(col("good").isNull()).groupBy(
        "cache_key", "repair"
    )
    return outage_groups.agg(
        F.min("written_at").alias("outage_start"), count("*").alias("broken_writes")
    ).select(
        "cache_key",
        "outage_start",
        col("repair.written_at").alias("outage_end"),
        "broken_writes",
    )
