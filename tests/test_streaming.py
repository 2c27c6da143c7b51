"""Test that streaming jobs match their batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import struct

from quotemill import schemas
from quotemill.operators.keyed import union_all
from quotemill.plans.ingest.feeds import LEDGER
from quotemill.plans.serving.publish import (
    publish_latest_batches,
    read_published_batches,
)
from quotemill.plans.warehouse.assets import upsert_asset_dim
from quotemill.plans.warehouse.load import load_intraday_snapshot
from quotemill.schemas import ASSET_DIM, CRYPTO_TICKERS, PRICE_FACT, STOCK_OHLCV
from quotemill.session import cached, run_together
from quotemill.sources.inputs import FILES_PER_BATCH_SETTING, read_table
from quotemill.sources.warehouse import Warehouse
from quotemill.statements import get_job_statement
from quotemill.streaming import bars, closes, coins, loads, snapshots
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_active_data_files,
    query,
    collect_sorted_rows,
    create_session_with_config,
    stop_before_writing,
    read_stored_rows,
)

STAGING_TABLES = [CRYPTO_TICKERS, STOCK_OHLCV]

# Stream name -> (job, input tables, last table written in each micro-batch).
STREAMS = {
    "staging": (loads.stream_feed_staging, [schemas.RAW_PAYLOADS], LEDGER),
    "load": (loads.stream_intraday_load, STAGING_TABLES, PRICE_FACT),
    "corrections": (loads.stream_bar_corrections, [STOCK_OHLCV], PRICE_FACT),
    "closes": (closes.stream_daily_close, STAGING_TABLES, closes.LIVE_CLOSES),
    "snapshots": (
        snapshots.stream_snapshot_refresh,
        STAGING_TABLES,
        snapshots.LATEST_BATCH_TABLES[-1],
    ),
    "trades": (bars.stream_trade_bars, [schemas.TRADE_PRINTS], bars.TRADE_BARS),
    "quotes": (
        bars.stream_bars_with_quotes,
        [schemas.PROVIDER_BARS, schemas.PROVIDER_QUOTES],
        bars.QUOTED_BARS,
    ),
    "sessions": (coins.stream_feed_sessions, [CRYPTO_TICKERS], coins.SESSIONS),
    "alerts": (coins.stream_move_alerts, [CRYPTO_TICKERS], coins.ALERTS),
}


def delete_last_checkpoint_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's last write and its commit."""
    (commits_dir,) = Path(warehouse, "_streams").glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_with_failure_and_replay(spark, odd_source, base_dir, stream_name):
    """Run a stream on shuffled rows in three chunks, failing midway through the second and replaying all of the third."""
    job, input_specs, last_written_spec = STREAMS[stream_name]
    source = str(base_dir / "source")
    warehouse = str(base_dir / "warehouse")
    for spec in (ASSET_DIM, PRICE_FACT):
        append_parquet_file(source, spec, read_stored_rows(odd_source, spec))

    def append_chunk(chunk_index):
        for spec in input_specs:
            rows = read_stored_rows(odd_source, spec)
            random.Random(1).shuffle(rows)
            append_parquet_file(
                source, spec, [rows[40::2], rows[41::2], rows[:40]][chunk_index]
            )

    append_chunk(0)
    job(spark, source, warehouse=warehouse)
    append_chunk(1)
    with stop_before_writing(last_written_spec, warehouse), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job(spark, source, warehouse=warehouse)
    append_chunk(2)
    job(spark, source, warehouse=warehouse)
    delete_last_checkpoint_commit(warehouse)
    return job(spark, source, warehouse=warehouse), warehouse


def staging_holds_what_the_ledger_says(spark, _source, warehouse):
    staged_count = sum(
        read_table(spark, warehouse, spec).count() for spec in STAGING_TABLES
    )
    assert (
        staged_count
        == read_table(spark, warehouse, LEDGER).groupBy().sum("staged").first()[0]
    )


def names_are_the_latest_and_untimed_rows_are_kept(spark, source, warehouse):
    column_names = ("asset_type", "symbol", "name")
    expected = collect_sorted_rows(
        query(source, get_job_statement(upsert_asset_dim)), *column_names
    )
    assert_rows_equal(
        read_table(spark, warehouse, ASSET_DIM).select(*column_names), expected
    )
    null_timestamp_df = read_table(spark, source, CRYPTO_TICKERS).filter(
        "ingestion_time IS NULL"
    )
    assert (
        read_table(spark, warehouse, loads.UNTIMED).count() == null_timestamp_df.count()
    )


def the_latest_batches_are_published(spark, source, warehouse):
    assert_matches_sql(
        read_published_batches(Warehouse(spark, warehouse).snapshots),
        publish_latest_batches,
        source,
    )


SIDE_TABLE_CHECKS = {
    "staging": staging_holds_what_the_ledger_says,
    "load": names_are_the_latest_and_untimed_rows_are_kept,
    "snapshots": the_latest_batches_are_published,
}


def append_ticks(source, *ticks, coin="a"):
    rows = [
        {
            "id": coin,
            "symbol": coin,
            "ingestion_time": at(time),
            "price_usd": value,
            "percent_change_24h": value,
        }
        for time, value in ticks
    ]
    append_parquet_file(source, CRYPTO_TICKERS, rows)


def test_batch_cache_is_materialized_before_concurrent_load_steps(
    spark, source, warehouse, monkeypatch
):
    append_parquet_file(source, STOCK_OHLCV)
    append_ticks(source, ("03-09 10:00", 1.0))
    batch_df = union_all(
        read_table(spark, source, spec).select(struct("*").alias(spec.name))
        for spec in STAGING_TABLES
    )
    cache_states = []

    def record_cache_state_and_run(*args):
        cache_states.append(
            batch_df._jdf.queryExecution()
            .withCachedData()
            .cacheBuilder()
            .isCachedColumnBuffersLoaded()
        )
        return run_together(*args)

    monkeypatch.setattr(loads, "run_together", record_cache_state_and_run)
    with cached(batch_df):
        loads.load_batch(Warehouse(spark, warehouse), batch_df, 0)
    assert cache_states == [True]
    assert_rows_equal(
        read_table(spark, warehouse, PRICE_FACT),
        [(1, at("03-09 10:00"), 1.0, None, None, 0.01)],
    )


def test_late_tick_merges_sessions_across_midnight(spark, source, warehouse):
    append_ticks(source, ("03-09 23:52", 1.0), ("03-10 00:12", None))
    assert coins.stream_feed_sessions(spark, source, warehouse=warehouse).count() == 2
    append_ticks(source, ("03-10 00:02", 1.0))
    expected = [("a", at("03-09 23:52"), at("03-10 00:12"), 3, 1)]
    assert_rows_equal(
        coins.stream_feed_sessions(spark, source, warehouse=warehouse), expected
    )


def test_late_reading_retracts_alert_in_later_partition(spark, source, warehouse):
    def run_alert_stream():
        return coins.stream_move_alerts(spark, source, warehouse=warehouse)

    append_ticks(source, ("03-01 10:00", 2.0), ("03-09 10:00", 12.0))
    assert_rows_equal(run_alert_stream(), [("a", at("03-09 10:00"), "up", 12.0, 2.0)])
    append_ticks(source, ("03-05 10:00", 10.0))
    assert_rows_equal(run_alert_stream(), [("a", at("03-05 10:00"), "up", 10.0, 2.0)])


def test_late_quote_replaces_unmatched_row_from_previous_day(spark, source, warehouse):
    append_parquet_file(
        source,
        schemas.PROVIDER_BARS,
        [("A", at("03-09 23:59"), 1.0, 1.0, 1.0, 1.0, 1.0)],
    )
    append_parquet_file(source, schemas.PROVIDER_QUOTES, [(1, "A", at("03-10 00:04"))])
    assert_rows_equal(
        bars.stream_bars_with_quotes(spark, source, warehouse=warehouse).select(
            "quote_id"
        ),
        [(None,)],
    )
    append_parquet_file(
        source, schemas.PROVIDER_QUOTES, [(2, "A", at("03-10 00:03:59"))]
    )
    assert_rows_equal(
        bars.stream_bars_with_quotes(spark, source, warehouse=warehouse).select(
            "quote_id"
        ),
        [(2,)],
    )


def test_settled_close_is_written_once_and_never_updated(spark, source, warehouse):
    def run_settled_close_stream():
        return closes.stream_settled_closes(spark, source, warehouse=warehouse).select(
            "price_date", "close_price"
        )

    append_parquet_file(source, STOCK_OHLCV)
    append_ticks(
        source, ("03-07 10:00", 1.0), ("03-08 10:00", 2.0), ("03-09 10:00", 3.0)
    )
    assert_rows_equal(run_settled_close_stream(), [(date(2024, 3, 7), 1.0)])
    append_ticks(
        source, ("03-07 23:00", 4.0), ("03-08 23:00", 5.0), ("03-10 10:00", 6.0)
    )
    assert_rows_equal(
        run_settled_close_stream(), [(date(2024, 3, 7), 1.0), (date(2024, 3, 8), 5.0)]
    )
    revisions_df = read_table(spark, warehouse, closes.CLOSE_REVISIONS)
    assert_rows_equal(
        revisions_df.select("price_date", "close_price"), [(date(2024, 3, 7), 4.0)]
    )


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_settled_closes_are_independent_of_micro_batch_boundaries(
    spark, source, files_per_batch
):
    append_parquet_file(source, STOCK_OHLCV)
    for coin in "abc":
        append_ticks(source, ("03-07 10:00", 1.0), ("03-12 10:00", 2.0), coin=coin)
    append_ticks(source, ("03-07 11:00", 3.0))
    settled_df = closes.stream_settled_closes(
        create_session_with_config(spark, {FILES_PER_BATCH_SETTING: files_per_batch}),
        source,
    )
    assert_rows_equal(
        settled_df.select("symbol", "close_price"), [("a", 3.0), ("b", 1.0), ("c", 1.0)]
    )


def test_bar_loaded_after_stream_start_is_not_reported_as_correction(
    spark, source, warehouse
):
    old_bar_time = at("03-01 15:00")
    new_bar_time = at("03-13 15:00")
    now = at("03-13 15:06")
    append_parquet_file(source, ASSET_DIM, [(1, "stock", "B")])
    append_parquet_file(source, PRICE_FACT, [(1, old_bar_time, 1.0)])
    for spec in STAGING_TABLES:
        append_parquet_file(source, spec)
    loads.stream_bar_corrections(spark, source, warehouse=warehouse)
    append_parquet_file(
        source,
        STOCK_OHLCV,
        [(now, "B", None, start, *[3.0] * 4) for start in (old_bar_time, new_bar_time)],
    )
    load_intraday_snapshot(spark, source, warehouse=warehouse, now=now)
    corrections_df = loads.stream_bar_corrections(spark, source, warehouse=warehouse)
    assert_rows_equal(
        corrections_df.select("snapshot_ts", "old_close_price", "close_price"),
        [(old_bar_time, 1.0, 3.0)],
    )


@pytest.mark.parametrize(
    ("job", "table", "days"),
    [
        (coins.stream_move_alerts, coins.ALERTS, {"10", "11"}),
        (coins.stream_feed_sessions, coins.SESSIONS, {"10"}),
    ],
)
def test_month_old_tick_rewrites_only_affected_partitions(
    spark, source, warehouse, job, table, days
):
    alternating_ticks = [
        (f"{day} 10:00", 12.0 * (-1) ** i)
        for i, day in enumerate(["02-10", "02-11", "02-12", "03-10"])
    ]
    for coin in "ab":
        append_ticks(source, *alternating_ticks, coin=coin)
    job(spark, source, warehouse=warehouse)
    files_before = list_active_data_files(f"{warehouse}/{table.name}.parquet")
    append_ticks(source, ("02-10 10:05", -15.0))
    assert_matches_sql(job(spark, source, warehouse=warehouse), job, source)
    assert {
        path.parent.name[-2:]
        for path in files_before
        ^ list_active_data_files(f"{warehouse}/{table.name}.parquet")
    } == days
    assert len(files_before & list_active_data_files(warehouse)) == len(
        alternating_ticks
    ) - len(days)


def test_late_reading_scans_only_its_own_and_adjacent_partitions(
    spark, source, warehouse
):
    days = ["02-01", "02-05", "02-10", "02-20", "03-10"]
    append_ticks(
        source, *((f"{day} {hour}:00", 12.0) for day in days for hour in (10, 11))
    )
    coins.stream_move_alerts(spark, source, warehouse=warehouse)
    # Deliberately corrupt these partitions so that any attempt to read them fails.
    for spec, day in (
        (coins.DAY_END_READINGS, "02-01"),
        (coins.READINGS, "02-05"),
        (coins.READINGS, "03-10"),
    ):
        (file,) = list_active_data_files(
            f"{warehouse}/{spec.name}.parquet/utc_date=2024-{day}"
        )
        file.write_text("not Parquet")
    append_ticks(source, ("02-10 09:00", 11.0), ("02-10 12:00", 1.0))
    expected = [
        ("a", at("02-01 10:00"), "up", 12.0, None),
        ("a", at("02-20 10:00"), "up", 12.0, 1.0),
    ]
    assert_rows_equal(
        coins.stream_move_alerts(spark, source, warehouse=warehouse), expected
    )


def test_alert_uses_previous_reading_after_weeks_of_inactivity(
    spark, source, warehouse
):
    append_ticks(source, ("02-01 10:00", 1.0), ("02-02 10:00", 3.0))
    append_ticks(source, ("03-08 10:00", 1.0), ("03-09 10:00", 1.0), coin="b")
    coins.stream_move_alerts(spark, source, warehouse=warehouse)
    append_ticks(source, ("03-10 10:00", 12.0))
    alerts_df = coins.stream_move_alerts(spark, source, warehouse=warehouse)
    assert_rows_equal(alerts_df, [("a", at("03-10 10:00"), "up", 12.0, 3.0)])


def test_continuous_run_processes_new_files_until_stopped(spark, source, warehouse):
    session = create_session_with_config(spark, {})
    append_ticks(source, ("03-09 10:00", 1.0))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            coins.stream_feed_sessions,
            session,
            source,
            warehouse=warehouse,
            every=timedelta(seconds=1),
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (stream,) = session.streams.active
        try:
            stream.processAllAvailable()
            append_ticks(source, ("03-09 10:05", 1.0))
            stream.processAllAvailable()
        finally:
            stream.stop()
    assert_rows_equal(future.result().select("ticks"), [(2,)])
