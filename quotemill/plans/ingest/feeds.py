"""Archive raw feed payloads, then validate them and append their records to staging."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    sha2,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quotemill.jobs import job
from quotemill.operators.keyed import union_all
from quotemill.operators.records import decode_records
from quotemill.schemas import (
    BAR_RECORD,
    CRYPTO_TICKERS,
    TIMESTAMP,
    INT,
    LONG,
    RAW_PAYLOADS,
    STOCK_OHLCV,
    TEXT,
    TICKER_RECORD,
    TableSpec,
    columns,
)
from quotemill.session import cached, run_together
from quotemill.settings import CRYPTO, STOCK
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import Warehouse

# Lineage columns identify the source record of each staged row, which makes staging idempotent.
_LINEAGE_COLUMNS = columns(payload_id=LONG, position=INT)
_LINEAGE_KEY = ("payload_id", "position")

QUARANTINE = TableSpec(
    "feed_quarantine",
    columns(
        payload_id=LONG,
        position=INT,
        source=TEXT,
        received_at=TIMESTAMP,
        reason=TEXT,
        content=TEXT,
    ),
    keys=_LINEAGE_KEY,
    dated_by="received_at",
)
LEDGER = TableSpec(
    "feed_ledger",
    columns(
        payload_id=LONG,
        source=TEXT,
        received_at=TIMESTAMP,
        status=TEXT,
        staged=LONG,
        rejected=LONG,
    ),
    keys=("payload_id",),
    dated_by="received_at",
)


@dataclass(frozen=True)
class Feed:
    """Configuration for mapping one source's records to its staging table."""

    source: str
    record: StructType
    required: tuple[str, ...]
    staging: TableSpec
    renames: Mapping[str, str] = field(default_factory=dict)


CRYPTO_FEED = Feed(
    CRYPTO,
    TICKER_RECORD,
    ("id", "symbol"),
    CRYPTO_TICKERS.extended(_LINEAGE_COLUMNS, keys=_LINEAGE_KEY),
)
STOCK_FEED = Feed(
    STOCK,
    BAR_RECORD,
    ("symbol", "datetime"),
    STOCK_OHLCV.extended(_LINEAGE_COLUMNS, keys=_LINEAGE_KEY),
    {name: f"{name}_price" for name in ("open", "high", "low", "close")},
)
FEEDS = (CRYPTO_FEED, STOCK_FEED)


@job
def archive_raw_payloads(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Archive each payload once, unmodified, and return a listing of the archive with checksums."""
    archive = Warehouse(spark, warehouse).archive
    archive.add(read_table(spark, source, RAW_PAYLOADS))
    return archive.read().select(
        "payload_id",
        "source",
        "ingest_date",
        "received_at",
        octet_length("body").cast("long").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


@job
def stage_crypto_feed(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append valid records from raw crypto payloads to the crypto staging table and return it."""
    return _stage_feed(spark, source, warehouse, CRYPTO_FEED)


@job
def stage_stock_feed(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append valid bars from raw extractor batches to the stock staging table and return it."""
    return _stage_feed(spark, source, warehouse, STOCK_FEED)


def stage_payloads(
    house: Warehouse, payloads: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Stage valid records, quarantine invalid ones, and record each payload in the ledger.

    The ledger is written last, and payloads already in it are skipped. A payload left partially
    processed by an interrupted run is therefore retried, and only its missing rows are appended.
    """
    ledger = house.table(LEDGER)
    payloads = ledger.unseen(payloads)
    with ExitStack() as stack:
        validated_dfs = [
            stack.enter_context(cached(parse_and_validate_records(payloads, feed)))
            for feed in feeds
        ]
        validation_results = union_all(
            [*validated_dfs, reject_unknown_sources(payloads, feeds)]
        )
        appends = [
            (feed.staging, records.filter("accepted"))
            for feed, records in zip(feeds, validated_dfs)
        ]
        appends.append(
            (QUARANTINE, validation_results.filter(col("reason").isNotNull()))
        )
        run_together(
            house.spark,
            *(partial(house.table(spec).append_new, df) for spec, df in appends),
        )
        ledger.append_new(build_ledger_entries(validation_results))


def parse_and_validate_records(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's payloads into staging rows with an ``accepted`` flag and a rejection ``reason``.

    A row at position 0 represents an entire payload that is malformed or empty.
    """
    records = decode_records(
        payloads.filter(col("source") == feed.source), "body", feed.record
    )
    reason = when(~col("well_formed"), "broken").when(col("position").isNull(), None)
    for name in feed.required:
        reason = reason.when(col("record")[name].isNull(), f"missing_{name}")
        reason = reason.when(col(name).isNull(), f"invalid_{name}")
    validated = records.withColumn("reason", reason).withColumnsRenamed(
        dict(feed.renames)
    )
    is_rejected = col("reason").isNotNull()
    return validated.withColumns(
        {
            "accepted": ~is_rejected & col("position").isNotNull(),
            "content": when(is_rejected, coalesce("broken_body", to_json("record"))),
            "position": zeroifnull("position"),
            "ingestion_time": col("received_at"),
        }
    ).drop("record", "well_formed", "broken_body")


def reject_unknown_sources(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return a payload-level rejection for each payload whose source matches none of the ``feeds``."""
    unmatched_payloads = payloads.filter(
        ~col("source").isin(*(feed.source for feed in feeds))
    )
    rejection_cols = {
        "position": lit(0),
        "reason": lit("unknown_source"),
        "accepted": lit(False),
    }
    return unmatched_payloads.withColumnRenamed("body", "content").withColumns(
        rejection_cols
    )


def build_ledger_entries(validation_results: DataFrame) -> DataFrame:
    """Summarize each payload with its ``status`` and its staged and rejected record counts."""
    is_payload_level = col("position") == 0
    return validation_results.groupBy("payload_id", "source", "received_at").agg(
        coalesce(F.max(when(is_payload_level, col("reason"))), lit("ok")).alias(
            "status"
        ),
        count_if("accepted").alias("staged"),
        count_if(~col("accepted") & ~is_payload_level).alias("rejected"),
    )


def _stage_feed(
    spark: SparkSession, source: str, warehouse: str | None, feed: Feed
) -> DataFrame:
    house = Warehouse(spark, warehouse)
    stage_payloads(
        house,
        read_table(spark, source, RAW_PAYLOADS).filter(col("source") == feed.source),
        [feed],
    )
    staged = house.table(feed.staging).read()
    return staged.select(
        *_LINEAGE_KEY, *(name for name in staged.columns if name not in _LINEAGE_KEY)
    )
