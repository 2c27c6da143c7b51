import json
from datetime import date
from pathlib import Path

import pytest

from quotemill.operators.constraints import ConstraintError
from quotemill.plans.ingest.feeds import LEDGER, stage_crypto_feed
from quotemill.plans.quality.audit import VIOLATIONS, warehouse_constraint_audit
from quotemill.plans.warehouse.assets import upsert_asset_dim
from quotemill.plans.warehouse.bootstrap import warehouse_bootstrap
from quotemill.plans.warehouse.cycles import (
    replay_feeds_to_daily_close,
    stock_ingest_cycle,
)
from quotemill.plans.warehouse.daily import daily_close, store_daily_prices
from quotemill.plans.warehouse.load import (
    UNTIMED_TICKERS,
    backfill_intraday_fact,
    load_intraday_snapshot,
)
from quotemill.plans.warehouse.upkeep import export_price_history, thin_old_snapshots
from quotemill.schemas import (
    ASSET_DIM,
    COMPANIES,
    CRYPTO_TICKERS,
    PRICE_FACT,
    RAW_PAYLOADS,
    STOCK_OHLCV,
    UNIVERSE,
)
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import CATALOG_PREFIX_SETTING
from tests.support import (
    NAN,
    Stop,
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_active_data_files,
    collect_sorted_rows,
    create_session_with_config,
    stop_before_moving_to,
    stop_before_writing,
)

NOON = at("03-13 12:00")
OLD_BAR_TIME = at("03-01 15:00")


def build_ticker_row(symbol, ingestion_time, price=1.0, name=None):
    return {
        "ingestion_time": ingestion_time and at(ingestion_time),
        "id": "x",
        "symbol": symbol,
        "name": name,
        "price_usd": price,
    }


def bar(ingestion_time, close_price, start_time=OLD_BAR_TIME):
    return {
        "ingestion_time": at(ingestion_time),
        "symbol": "B",
        "name": "Bee",
        "datetime": start_time,
        "close_price": close_price,
    }


@pytest.fixture
def stored(source):
    """Return a source directory with one stock, one price snapshot and empty staging tables."""
    append_parquet_file(source, ASSET_DIM, [(7, "stock", "B", "Bee")])
    append_parquet_file(source, PRICE_FACT, [(7, OLD_BAR_TIME, 10.0)])
    for spec in (CRYPTO_TICKERS, STOCK_OHLCV, COMPANIES, UNIVERSE):
        append_parquet_file(source, spec)
    return source


def closes(fact_df):
    return fact_df.select("asset_type", "symbol", "snapshot_ts", "close_price")


def test_asset_upsert_preserves_ids_and_uses_latest_name(spark, stored, warehouse):
    append_parquet_file(
        stored,
        CRYPTO_TICKERS,
        [
            build_ticker_row("B", "03-13 09:00", name="Old"),
            build_ticker_row("B", "03-13 10:00", name="New"),
        ],
    )
    expected_first = [("stock", "B", 7, "Bee", False), ("crypto", "B", 8, "New", True)]
    assert_rows_equal(
        upsert_asset_dim(spark, stored, warehouse=warehouse), expected_first
    )

    append_parquet_file(
        stored,
        CRYPTO_TICKERS,
        [build_ticker_row("A", None, name="Ay"), build_ticker_row("B", "03-13 11:00")],
    )
    expected_second = [
        ("stock", "B", 7, "Bee", False),
        ("crypto", "B", 8, None, False),
        ("crypto", "A", 9, "Ay", True),
    ]
    assert_rows_equal(
        upsert_asset_dim(spark, stored, warehouse=warehouse), expected_second
    )

    files_before = list_active_data_files(warehouse)
    upsert_asset_dim(spark, stored, warehouse=warehouse)
    assert list_active_data_files(warehouse) == files_before


def test_load_uses_ten_minute_lookback_and_recovers_from_failure(
    spark, stored, warehouse
):
    times = ["03-13 11:50:00", "03-13 11:50:00.000001", "03-13 12:05"]
    append_parquet_file(
        stored,
        CRYPTO_TICKERS,
        [
            *(build_ticker_row("A", time) for time in times),
            build_ticker_row("STALE", "03-13 11:00"),
        ],
    )
    append_parquet_file(
        stored, STOCK_OHLCV, [bar("03-13 11:55", 11.0), bar("03-13 11:58", None)]
    )
    with stop_before_writing(PRICE_FACT, warehouse), pytest.raises(Stop):
        load_intraday_snapshot(spark, stored, warehouse=warehouse, now=NOON)

    expected = [
        *(("crypto", "A", at(time), 1.0) for time in times[1:]),
        ("stock", "B", OLD_BAR_TIME, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            closes(
                load_intraday_snapshot(spark, stored, warehouse=warehouse, now=NOON)
            ),
            expected,
        )
    assets_df = read_table(spark, warehouse, ASSET_DIM).select("asset_id", "symbol")
    assert_rows_equal(assets_df, [(7, "B"), (8, "A"), (9, "STALE")])


def test_strict_load_rejects_conflicts_before_writing(spark, stored, warehouse):
    append_parquet_file(
        stored,
        CRYPTO_TICKERS,
        [
            build_ticker_row("A", "03-13 11:55", name="Old"),
            build_ticker_row("A", "03-13 11:55", name="New"),
        ],
    )
    with pytest.raises(
        ConstraintError, match="conflicting_names: 1; conflicting_ticks: 1"
    ):
        load_intraday_snapshot(
            spark, stored, warehouse=warehouse, now=NOON, strict=True
        )
    with pytest.raises(ConstraintError, match="conflicting_names"):
        upsert_asset_dim(spark, stored, warehouse=warehouse, strict=True)
    assert not list_active_data_files(warehouse)


def test_load_does_not_publish_tables_with_constraint_violations(
    spark, stored, tmp_path
):
    append_parquet_file(
        stored,
        PRICE_FACT,
        [(7, OLD_BAR_TIME, 11.0), (99, OLD_BAR_TIME, 1.0), (7, None, 1.0)],
    )
    with pytest.raises(
        ConstraintError, match="fact_asset: 1; fact_required: 1; fact_unique: 1"
    ):
        load_intraday_snapshot(spark, stored, warehouse=str(tmp_path / "first"))

    append_parquet_file(stored, ASSET_DIM, [(7, "fund", "F"), (8, "stock", "B")])
    with pytest.raises(
        ConstraintError, match="dim_type: 1; dim_unique_id: 1; dim_unique_symbol: 1"
    ):
        load_intraday_snapshot(spark, stored, warehouse=str(tmp_path / "second"))
    assert not list_active_data_files(tmp_path / "second")


def test_constraint_audit_stores_violating_rows(spark, stored, warehouse):
    append_parquet_file(
        stored,
        PRICE_FACT,
        [(7, OLD_BAR_TIME, 11.0), (99, OLD_BAR_TIME, 1.0), (7, None, 1.0)],
    )
    append_parquet_file(stored, ASSET_DIM, [(7, "fund", None), (8, "stock", "B")])
    violation_counts_df = warehouse_constraint_audit(spark, stored, warehouse=warehouse)
    assert_matches_sql(violation_counts_df, warehouse_constraint_audit, stored)
    ((record,),) = collect_sorted_rows(
        read_table(spark, warehouse, VIOLATIONS).filter("rule = 'fact_asset'"), "record"
    )
    assert json.loads(record)["asset_id"] == 99


def test_backfill_is_idempotent(spark, stored, warehouse):
    append_parquet_file(
        stored,
        CRYPTO_TICKERS,
        [build_ticker_row("A", "03-07 10:00", NAN), build_ticker_row("UNTIMED", None)],
    )
    append_parquet_file(stored, STOCK_OHLCV, [bar("03-07 10:00", 12.0)])
    changes_df = backfill_intraday_fact(spark, stored, warehouse=warehouse)
    expected = [("A", "insert", None, NAN), ("B", "update", 10.0, 12.0)]
    assert_rows_equal(
        changes_df.select("symbol", "action", "old_close_price", "close_price"),
        expected,
    )
    assert_rows_equal(backfill_intraday_fact(spark, stored, warehouse=warehouse), [])
    assert_rows_equal(
        read_table(spark, warehouse, UNTIMED_TICKERS).select("symbol"), [("UNTIMED",)]
    )


def test_bootstrap_is_idempotent_and_catalog_reflects_later_loads(
    spark, stored, warehouse, tmp_path
):
    session = create_session_with_config(
        spark,
        {CATALOG_PREFIX_SETTING: "kept_", "spark.sql.session.timeZone": "Asia/Tokyo"},
    )
    inventory = collect_sorted_rows(
        warehouse_bootstrap(session, stored, warehouse=warehouse)
    )
    files_before = list_active_data_files(warehouse)
    append_parquet_file(stored, PRICE_FACT, [(7, NOON, 1.0)])
    assert_rows_equal(
        warehouse_bootstrap(session, stored, warehouse=warehouse), inventory
    )
    assert list_active_data_files(warehouse) == files_before

    append_parquet_file(
        stored,
        RAW_PAYLOADS,
        [(1, "crypto", NOON, '[{"id": "a", "symbol": "A", "price_usd": 3}]')],
    )
    stage_crypto_feed(session, stored, warehouse=warehouse)
    load_intraday_snapshot(session, warehouse, warehouse=warehouse, now=NOON)
    view_df = session.sql(
        "SELECT asset_id, price_date, close_price FROM kept_dwh.daily_price_fact"
    )
    assert_rows_equal(
        view_df, [(7, date(2024, 3, 1), 10.0), (8, date(2024, 3, 13), 3.0)]
    )

    with pytest.raises(ValueError, match="another warehouse"):
        warehouse_bootstrap(session, stored, warehouse=str(tmp_path / "other"))


def test_sql_readers_see_consistent_dimension_after_failed_publish(
    spark, stored, warehouse
):
    session = create_session_with_config(spark, {CATALOG_PREFIX_SETTING: "whole_"})
    warehouse_bootstrap(session, stored, warehouse=warehouse)
    append_parquet_file(stored, CRYPTO_TICKERS, [build_ticker_row("A", "03-13 11:55")])
    join_sql = "SELECT asset_id, symbol FROM whole_dwh.intraday_price_fact LEFT JOIN whole_dwh.asset_dim USING (asset_id)"
    for step in ("asset_dim.parquet/", "_retired/asset_dim"):
        with stop_before_moving_to(step), pytest.raises(Stop):
            load_intraday_snapshot(session, stored, warehouse=warehouse, now=NOON)
        assert_rows_equal(session.sql(join_sql), [(7, "B")])
    load_intraday_snapshot(session, stored, warehouse=warehouse, now=NOON)
    assert_rows_equal(session.sql(join_sql), [(7, "B"), (8, "A")])
    assert all(
        "/asset_dim.parquet/" in file
        for file in session.table("whole_dwh.asset_dim").inputFiles()
    )


def test_daily_close_uses_last_snapshot_even_with_null_price(spark, source):
    append_parquet_file(
        source,
        PRICE_FACT,
        [(1, at("03-09 09:00"), 10.0, 5.0), (1, at("03-09 23:59:59"), None, 7.0)],
    )
    daily_close(spark, source)
    assert_rows_equal(
        spark.table("daily_price_fact"), [(1, date(2024, 3, 9), None, 7.0, None, None)]
    )


def test_materialized_daily_prices_are_not_used_when_stale(spark, stored, warehouse):
    def get_scanned_partitions():
        daily_df = daily_close(spark, warehouse)
        assert_matches_sql(daily_df, daily_close, warehouse)
        return {
            Path(file).parent.relative_to(f"file:{warehouse}").parts
            for file in daily_df.inputFiles()
        }

    append_parquet_file(stored, PRICE_FACT, [(7, NOON, 1.0)])
    append_parquet_file(stored, STOCK_OHLCV, [bar("03-13 11:55", 11.0)])
    first_partition = "utc_date=2024-03-01"
    last_partition = "utc_date=2024-03-13"
    store_daily_prices(spark, stored, warehouse=warehouse)
    load_intraday_snapshot(spark, stored, warehouse=warehouse, now=NOON)
    assert get_scanned_partitions() == {
        ("intraday_price_fact.parquet", first_partition),
        ("closing_snapshots.parquet", last_partition),
    }

    files_before = list_active_data_files(f"{warehouse}/closing_snapshots.parquet")
    store_daily_prices(spark, stored, warehouse=warehouse)
    assert {
        path.parent.name for path in files_before - list_active_data_files(warehouse)
    } == {first_partition}
    assert get_scanned_partitions() == {
        ("closing_snapshots.parquet", first_partition),
        ("closing_snapshots.parquet", last_partition),
    }


@pytest.mark.parametrize("name", ["cycle", "replay"])
def test_end_to_end_run_produces_same_tables_after_failures(
    spark, small_sample, warehouse, name
):
    job = {"cycle": stock_ingest_cycle, "replay": replay_feeds_to_daily_close}[name]
    for spec in (LEDGER, PRICE_FACT):
        with stop_before_writing(spec, warehouse), pytest.raises(Stop):
            job(spark, small_sample, warehouse=warehouse)
    assert_matches_sql(job(spark, small_sample, warehouse=warehouse), job, small_sample)
    ledger_df = read_table(spark, warehouse, LEDGER).filter("source = 'stock'")
    assert (
        read_table(spark, warehouse, STOCK_OHLCV).count()
        == ledger_df.groupBy().sum("staged").first()[0]
    )


def test_downsampling_rewrites_only_old_partitions_with_extra_snapshots(
    spark, source, warehouse
):
    times = ["02-10 10:00", "02-11 10:00", "02-11 23:59", "02-12 00:00", "02-12 10:00"]
    append_parquet_file(source, PRICE_FACT, [(1, at(time)) for time in times])
    thin_old_snapshots(spark, source, warehouse=warehouse, keep_days=365)
    files_before = list_active_data_files(warehouse)
    for _ in range(2):
        retained_df = thin_old_snapshots(spark, source, warehouse=warehouse).select(
            "snapshot_ts"
        )
        assert_rows_equal(
            retained_df, [(at(time),) for time in times if time != "02-11 10:00"]
        )
    assert {
        path.parent.name for path in files_before ^ list_active_data_files(warehouse)
    } == {"utc_date=2024-02-11"}


def test_export_overwrites_previous_output_and_writes_valid_json(
    spark, stored, warehouse
):
    append_parquet_file(
        stored, PRICE_FACT, [(7, at("03-13 10:00:00.000001"), 0.1 + 0.2, NAN)]
    )
    export_price_history(
        spark, stored, asset_type="stock", start=OLD_BAR_TIME, warehouse=warehouse
    )
    export_price_history(spark, stored, asset_type="stock", warehouse=warehouse)
    (record,) = [
        json.loads(line)
        for path in list_active_data_files(warehouse)
        for line in path.read_text().splitlines()
    ]
    assert record["snapshot_ts"] == "2024-03-13T10:00:00.000001Z"
    assert (record["close_price"], record["volume"]) == (0.1 + 0.2, None)
    with pytest.raises(ValueError, match="fund"):
        export_price_history(spark, stored, asset_type="fund")
