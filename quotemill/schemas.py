"""Explicit schemas for every input table and feed record. Schemas are never inferred from data."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``keys`` are the merge keys and the sort order within files. ``dated_by`` is the timestamp column
    whose UTC date partitions the table; without it, the table is unpartitioned.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def column_names(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to their declared types."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that the optimizer knows it is empty."""
        return self.conform(
            spark.range(1).withColumns(dict.fromkeys(self.column_names, lit(None)))
        ).limit(0)

    def extended(self, extra_schema: StructType, **overrides: object) -> "TableSpec":
        """Return a copy of this spec with ``extra_schema`` appended and ``overrides`` applied."""
        return replace(
            self, schema=StructType([*self.schema, *extra_schema]), **overrides
        )


ASSET_KEY = ("asset_type", "symbol")
MEASURES = ("close_price", "volume", "volume_usd", "return_24h")
MEASURE_TYPES = dict.fromkeys(MEASURES, DOUBLE)

# Schemas of the JSON records in the feeds and the snapshot cache.
TICKER_RECORD = columns(
    id=TEXT,
    symbol=TEXT,
    name=TEXT,
    rank=INT,
    price_usd=DOUBLE,
    volume_24h_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    percent_change_24h=DOUBLE,
)
BAR_RECORD = columns(
    symbol=TEXT,
    name=TEXT,
    datetime=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
    volume_usd=DOUBLE,
    return_24h=DOUBLE,
)
MOVER_RECORD = columns(
    asset_type=TEXT, symbol=TEXT, name=TEXT, return_1d=DOUBLE, volume_usd=DOUBLE
)

COMPANIES = TableSpec(
    "stock_universe_raw",
    columns(
        exchange=TEXT,
        symbol=TEXT,
        shortname=TEXT,
        longname=TEXT,
        sector=TEXT,
        industry=TEXT,
        currentprice=DOUBLE,
        marketcap=DOUBLE,
        ebitda=DOUBLE,
        revenuegrowth=DOUBLE,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        fulltimeemployees=DOUBLE,
        longbusinesssummary=TEXT,
        weight=DOUBLE,
    ),
)
UNIVERSE = TableSpec(
    "stock_universe",
    columns(symbol=TEXT, name=TEXT, marketcap=DOUBLE),
    keys=("symbol",),
)
ASSET_DIM = TableSpec(
    "asset_dim",
    columns(asset_id=LONG, asset_type=TEXT, symbol=TEXT, name=TEXT),
    keys=("asset_id",),
)
PRICE_FACT = TableSpec(
    "intraday_price_fact",
    columns(asset_id=LONG, snapshot_ts=TIMESTAMP, **MEASURE_TYPES),
    keys=("asset_id", "snapshot_ts"),
    dated_by="snapshot_ts",
)
CRYPTO_TICKERS = TableSpec(
    "crypto_tickers", columns(ingestion_time=TIMESTAMP)
).extended(TICKER_RECORD, dated_by="ingestion_time")
STOCK_OHLCV = TableSpec(
    "stock_ohlcv",
    columns(
        ingestion_time=TIMESTAMP,
        symbol=TEXT,
        name=TEXT,
        datetime=TIMESTAMP,
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
        volume=LONG,
        volume_usd=DOUBLE,
        return_24h=DOUBLE,
    ),
    dated_by="ingestion_time",
)
PROVIDER_BARS = TableSpec(
    "provider_bars",
    columns(
        symbol=TEXT,
        bar_ts=TIMESTAMP,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        volume=DOUBLE,
    ),
    dated_by="bar_ts",
)
PROVIDER_QUOTES = TableSpec(
    "provider_quotes",
    columns(
        quote_id=LONG,
        symbol=TEXT,
        fetched_at=TIMESTAMP,
        market_price=TEXT,
        market_volume=TEXT,
        market_change_pct=TEXT,
    ),
    keys=("quote_id",),
    dated_by="fetched_at",
)
TRADE_PRINTS = TableSpec(
    "trade_prints",
    columns(
        trade_id=LONG, symbol=TEXT, trade_ts=TIMESTAMP, price=DOUBLE, quantity=LONG
    ),
    keys=("trade_id",),
    dated_by="trade_ts",
)
RAW_PAYLOADS = TableSpec(
    "raw_payloads",
    columns(payload_id=LONG, source=TEXT, received_at=TIMESTAMP, body=TEXT),
)
CACHE_WRITES = TableSpec(
    "cache_writes",
    columns(write_id=LONG, written_at=TIMESTAMP, cache_key=TEXT, payload=TEXT),
)
API_REQUESTS = TableSpec(
    "api_requests",
    columns(
        request_id=LONG,
        requested_at=TIMESTAMP,
        route=TEXT,
        asset_type=TEXT,
        symbol=TEXT,
        symbols=TEXT,
        date_from=TIMESTAMP,
        date_to=TIMESTAMP,
    ),
)
