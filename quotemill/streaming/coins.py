"""Streaming jobs that monitor the coin feed: sessionization and alerts on large price moves."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    unix_micros,
    when,
)

from quotemill.functions.instants import interval_index, add_duration, utc_date
from quotemill.functions.numbers import is_finite
from quotemill.jobs import job
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.operators.skew import broadcast_if_small
from quotemill.operators.timeline import with_timeline_columns
from quotemill.schemas import (
    CRYPTO_TICKERS,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    TEXT,
    TableSpec,
    columns,
)
from quotemill.session import checkpointed, run_together
from quotemill.sources.inputs import stream_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.runner import run_foreach_batch

# A gap between ticks longer than this ends a session.
SESSION_GAP = timedelta(minutes=10)

# A 24-hour change of at least this percentage, in either direction, raises an alert.
ALERT_THRESHOLD_PERCENT = 10.0

SESSIONS = TableSpec(
    "feed_sessions",
    columns(
        id=TEXT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        ticks=LONG,
        unpriced_ticks=LONG,
        batch_id=LONG,
    ),
    keys=("id", "session_start"),
    dated_by="session_end",
)
READINGS = TableSpec(
    "change_readings",
    columns(id=TEXT, ingestion_time=TIMESTAMP, percent_change_24h=DOUBLE),
    keys=("id", "ingestion_time", "percent_change_24h"),
    dated_by="ingestion_time",
)
DAY_END_READINGS = READINGS.extended(
    columns(day=DATE), name="day_end_change_readings", keys=("id", "day")
)
ALERTS = TableSpec(
    "move_alerts",
    columns(
        id=TEXT,
        ingestion_time=TIMESTAMP,
        direction=TEXT,
        percent_change_24h=DOUBLE,
        previous_percent=DOUBLE,
    ),
    keys=("id", "ingestion_time"),
    dated_by="ingestion_time",
)

_READING_PRECEDENCE = ("ingestion_time", "percent_change_24h")


@job
def stream_feed_sessions(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Sessionize each coin's ticks so that feed outages appear as gaps between sessions."""
    house = Warehouse(spark, warehouse)
    run_foreach_batch(
        _stream_timestamped_tickers(spark, source),
        session_batch,
        house,
        "feed_sessions",
        every,
    )
    return house.table(SESSIONS).read().drop("batch_id")


@job
def stream_move_alerts(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    every: timedelta | None = None
) -> DataFrame:
    """Raise one alert each time a coin's 24-hour change crosses the ten percent threshold in either direction."""
    house = Warehouse(spark, warehouse)
    readings = (
        _stream_timestamped_tickers(spark, source)
        .filter(is_finite("percent_change_24h"))
        .select(*READINGS.column_names)
    )
    run_foreach_batch(readings, alert_batch, house, "move_alerts", every)
    return house.table(ALERTS).read()


def session_batch(house: Warehouse, tickers: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the stored sessions. A late tick may extend a session or merge two.

    Sessions are partitioned by end date, because a session that ended more than ``SESSION_GAP`` before the
    batch's first tick cannot change. Coins that already have a session with this batch ID are not merged again.
    Only coins in the batch are processed, and only partitions with a changed session are written.
    """
    min_ingestion_time = _get_min_ingestion_time(tickers)
    if min_ingestion_time is None:
        return
    sessions_table = house.table(SESSIONS)
    partial_sessions = build_partial_sessions(tickers).withColumn(
        "batch_id", lit(batch_id)
    )
    candidate_days = {
        day
        for day in sessions_table.days()
        if day >= (min_ingestion_time - SESSION_GAP).date()
    }
    existing_sessions = sessions_table.read(candidate_days).join(
        partial_sessions, "id", "left_semi"
    )
    new_sessions = partial_sessions.join(
        existing_sessions, ["id", "batch_id"], "left_anti"
    )
    sessions_table.exchange(
        existing_sessions,
        merge_partial_sessions(existing_sessions.unionByName(new_sessions)),
    )


def build_partial_sessions(tickers: DataFrame) -> DataFrame:
    """Pre-aggregate each coin's ticks into ``SESSION_GAP`` intervals, which cannot contain a session boundary.

    This yields at most 144 rows per coin per day, regardless of the tick rate.
    """
    return (
        tickers.groupBy(
            "id", interval_index("ingestion_time", SESSION_GAP).alias("interval")
        )
        .agg(
            F.min("ingestion_time").alias("session_start"),
            F.max("ingestion_time").alias("session_end"),
            count("*").alias("ticks"),
            count_if(col("price_usd").isNull()).alias("unpriced_ticks"),
        )
        .drop("interval")
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each coin's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    coin_window = Window.partitionBy("id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "breaks", col("session_start") > add_duration(max_previous_end, SESSION_GAP)
        )
        .withColumn("session", count_if("breaks").over(coin_window))
        .groupBy("id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("ticks").alias("ticks"),
            F.sum("unpriced_ticks").alias("unpriced_ticks"),
            F.max("batch_id").alias("batch_id"),
        )
        .drop("session")
    )


def alert_batch(house: Warehouse, arrived: DataFrame, _batch_id: int) -> None:
    """Store a micro-batch of readings and recompute the alerts it can affect.

    A reading affects only its own alert and that of the coin's next reading, so only those days' partitions are
    read in full; for other days, the coin's day-end reading is enough. Day-end readings from before the previous
    stored day are read only when a coin is new or has been inactive. Only partitions with a changed alert are written.
    """
    min_ingestion_time = _get_min_ingestion_time(arrived)
    if min_ingestion_time is None:
        return
    readings_table, day_end_table, alerts_table = (
        house.table(spec) for spec in (READINGS, DAY_END_READINGS, ALERTS)
    )
    run_together(
        house.spark,
        lambda: readings_table.append_new(arrived.distinct()),
        lambda: day_end_table.merge_greatest(
            arrived.withColumn("day", utc_date("ingestion_time")), _READING_PRECEDENCE
        ),
    )

    coin_cutoffs = broadcast_if_small(
        arrived.groupBy("id").agg(F.min("ingestion_time").alias("since"))
    )

    def filter_by_cutoff(df: DataFrame, *, before: bool) -> DataFrame:
        return (
            df.join(coin_cutoffs, "id")
            .filter((col("ingestion_time") < col("since")) == before)
            .drop("since")
        )

    stored_days = day_end_table.days()
    older_days = set(
        sorted(day for day in stored_days if day < min_ingestion_time.date())[:-1]
    )
    day_end_readings = day_end_table.read(stored_days - older_days).join(
        coin_cutoffs, "id", "left_semi"
    )
    affected_days = _get_affected_days(arrived, day_end_readings)
    candidate_readings = readings_table.read(affected_days).unionByName(
        day_end_readings.drop("day")
    )
    previous_readings = deduplicate_by_max(
        filter_by_cutoff(candidate_readings, before=True), ["id"], _READING_PRECEDENCE
    )
    recent_readings = deduplicate_by_max(
        filter_by_cutoff(candidate_readings, before=False),
        ALERTS.keys,
        ["percent_change_24h"],
    )
    timelines = checkpointed(previous_readings.unionByName(recent_readings))

    coins_without_previous = coin_cutoffs.select("id").subtract(
        filter_by_cutoff(timelines, before=True).select("id")
    )
    if older_days and not coins_without_previous.isEmpty():
        history = (
            day_end_table.read(older_days)
            .drop("day")
            .join(broadcast_if_small(coins_without_previous), "id", "left_semi")
        )
        timelines = timelines.unionByName(
            checkpointed(deduplicate_by_max(history, ["id"], _READING_PRECEDENCE))
        )
    recomputed_alerts = move_alerts(timelines).filter(
        utc_date("ingestion_time").isin(sorted(affected_days))
    )
    alerts_table.exchange(
        *(
            filter_by_cutoff(df, before=False)
            for df in (alerts_table.read(affected_days), recomputed_alerts)
        )
    )


def move_alerts(readings: DataFrame) -> DataFrame:
    """Return readings that reach the threshold, unless the coin's previous reading did so in the same direction."""
    with_previous = with_timeline_columns(
        readings,
        ["id"],
        ["ingestion_time"],
        previous={"previous_percent": "percent_change_24h"},
    )
    breaches = with_previous.withColumn(
        "direction", _alert_direction("percent_change_24h")
    ).filter(col("direction").isNotNull())
    return breaches.filter(
        ~col("direction").eqNullSafe(_alert_direction("previous_percent"))
    )


def _get_affected_days(arrived: DataFrame, day_end_readings: DataFrame) -> set[date]:
    """Return the days with new readings, plus each coin's next day with readings.

    The result has at most one entry per calendar day, so it is safe to collect.
    """
    with_next_day = day_end_readings.withColumn(
        "next_day", lead("day").over(Window.partitionBy("id").orderBy("day"))
    )
    batch_keys = arrived.select(
        "id", utc_date("ingestion_time").alias("day")
    ).distinct()
    days = with_next_day.join(batch_keys, ["id", "day"], "left_semi").select(
        explode(array("day", "next_day"))
    )
    return {day for (day,) in days.distinct().collect() if day}


def _alert_direction(percent_col: str) -> Column:
    return when(col(percent_col) >= ALERT_THRESHOLD_PERCENT, "up").when(
        col(percent_col) <= -ALERT_THRESHOLD_PERCENT, "down"
    )


def _get_min_ingestion_time(tickers: DataFrame) -> datetime | None:
    """Return the earliest ingestion time in UTC, collected as epoch microseconds since Spark would return local time."""
    (epoch_micros,) = tickers.agg(unix_micros(F.min("ingestion_time"))).first()
    return (
        None
        if epoch_micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)
    )


def _stream_timestamped_tickers(spark: SparkSession, source: str) -> DataFrame:
    return stream_table(spark, source, CRYPTO_TICKERS).filter(
        col("ingestion_time").isNotNull()
    )
