"""Streaming jobs that aggregate trades into bars and join bars with quotes.

Both jobs store deduplicated input rows and use them to recompute only the bars affected by each micro-batch.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode

from quotemill.functions.instants import floor_time, interval_index, add_duration
from quotemill.jobs import job
from quotemill.operators.keyed import union_all
from quotemill.plans.ingest.bars import (
    BAR_KEY,
    aggregate_trades_to_bars,
    is_complete_bar,
    get_valid_trades,
)
from quotemill.plans.ingest.extract import quote_metric_columns
from quotemill.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    PROVIDER_BARS,
    PROVIDER_QUOTES,
    TEXT,
    TRADE_PRINTS,
    TableSpec,
    columns,
)
from quotemill.session import run_together
from quotemill.settings import BAR_WIDTH
from quotemill.sources.inputs import stream_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import run_foreach_batch

SEEN_TRADES = replace(TRADE_PRINTS, name="seen_trades")
TRADE_BARS = TableSpec(
    "live_trade_bars",
    columns(
        symbol=TEXT,
        bar_ts=TIMESTAMP,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        volume=LONG,
        weighted_price=DOUBLE,
    ),
    keys=BAR_KEY,
    dated_by="bar_ts",
)

_QUOTE_METRICS = columns(quote_id=LONG, volume_usd=DOUBLE, return_24h=DOUBLE)
SEEN_BARS = TableSpec(
    "seen_bars",
    columns(symbol=TEXT, bar_ts=TIMESTAMP, close=DOUBLE, volume=DOUBLE),
    keys=(*BAR_KEY, "close", "volume"),
    dated_by="bar_ts",
)
SEEN_QUOTES = TableSpec(
    "seen_quotes", columns(symbol=TEXT, fetched_at=TIMESTAMP)
).extended(_QUOTE_METRICS, keys=("quote_id",), dated_by="fetched_at")
QUOTED_BARS = SEEN_BARS.extended(_QUOTE_METRICS, name="live_quoted_bars", keys=BAR_KEY)


@job
def stream_trade_bars(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Maintain five-minute bars with a volume-weighted price, handling duplicate and late-arriving trades."""
    house = Warehouse(spark, warehouse)
    run_foreach_batch(
        stream_table(spark, source, TRADE_PRINTS),
        trade_batch,
        house,
        "trade_bars",
        every,
    )
    return house.table(TRADE_BARS).read()


@job
def stream_bars_with_quotes(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Join each complete bar with the quotes fetched in its interval. Quote columns are null until a match arrives."""
    house = Warehouse(spark, warehouse)
    bars = (
        stream_table(spark, source, PROVIDER_BARS)
        .filter(is_complete_bar())
        .select(*SEEN_BARS.column_names)
    )
    quotes = stream_table(spark, source, PROVIDER_QUOTES).select(
        "symbol", "fetched_at", "quote_id", *quote_metric_columns()
    )
    run_foreach_batch(
        union_all([bars, quotes]), match_batch, house, "bars_with_quotes", every
    )
    return house.table(QUOTED_BARS).read()


def trade_batch(house: Warehouse, trades: DataFrame, _batch_id: int) -> None:
    """Append the micro-batch's new valid trades and recompute the affected bars."""
    trades_table = house.table(SEEN_TRADES)
    trades_table.append_new(get_valid_trades(trades))

    bar_ts = floor_time("trade_ts", BAR_WIDTH).alias("bar_ts")
    affected_keys = trades.select("symbol", bar_ts).distinct()
    candidate_trades = trades_table.read_near(trades, "trade_ts", BAR_WIDTH).select(
        "*", bar_ts
    )
    house.table(TRADE_BARS).upsert(
        aggregate_trades_to_bars(
            candidate_trades.join(affected_keys, list(BAR_KEY), "left_semi")
        )
    )


def match_batch(house: Warehouse, arrivals: DataFrame, _batch_id: int) -> None:
    """Append the micro-batch's new bars and quotes, and recompute the join for every bar they could affect."""
    new_bars = (
        arrivals.filter(col("quote_id").isNull())
        .select(*SEEN_BARS.column_names)
        .distinct()
    )
    new_quotes = arrivals.filter(col("quote_id").isNotNull())
    bars_table = house.table(SEEN_BARS)
    quotes_table = house.table(SEEN_QUOTES)
    run_together(
        house.spark,
        lambda: bars_table.append_new(new_bars),
        lambda: quotes_table.append_new(new_quotes),
    )

    event_times = arrivals.select(coalesce("bar_ts", "fetched_at").alias("time"))
    affected_slots = (
        union_all([_with_bar_slot(new_bars), _explode_quote_slots(new_quotes)])
        .select("symbol", "slot")
        .distinct()
    )
    # A quote maps to two slots, and a bar starting at the end of the later slot extends into a third.
    affected_bars = _with_bar_slot(
        bars_table.read_near(event_times, "time", 2 * BAR_WIDTH)
    ).join(affected_slots, ["symbol", "slot"], "left_semi")
    house.table(QUOTED_BARS).upsert(
        match_quotes(
            affected_bars, quotes_table.read_near(event_times, "time", 3 * BAR_WIDTH)
        )
    )


def match_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Left join each bar with the quotes for its symbol fetched in ``[bar_ts, bar_ts + BAR_WIDTH)``.

    The join key includes the five-minute slot, so a high-volume symbol's bars are compared only with nearby quotes.
    """
    slotted_bars = _with_bar_slot(bars).alias("bar")
    slotted_quotes = _explode_quote_slots(quotes).alias("quote")
    join_condition = [
        col("bar.symbol") == col("quote.symbol"),
        col("bar.slot") == col("quote.slot"),
        col("fetched_at") >= col("bar_ts"),
        col("fetched_at") < add_duration("bar_ts", BAR_WIDTH),
    ]
    return (
        slotted_bars.join(slotted_quotes, join_condition, "left")
        .select("bar.*", *_QUOTE_METRICS.names)
        .drop("slot")
    )


def _with_bar_slot(bars: DataFrame) -> DataFrame:
    return bars.withColumn("slot", interval_index("bar_ts", BAR_WIDTH))


def _explode_quote_slots(quotes: DataFrame) -> DataFrame:
    """Explode each quote into its own slot and the previous one, where an unaligned bar may have started."""
    slot = interval_index("fetched_at", BAR_WIDTH)
    return quotes.withColumn("slot", explode(array(slot - 1, slot)))
