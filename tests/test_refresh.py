"""Test the refresh from landed payloads to published results. All payloads are synthetic, some intentionally malformed."""

import json
from pathlib import Path

import pytest

from quotemill.operators.constraints import ConstraintError
from quotemill.plans.ingest.feeds import LEDGER, QUARANTINE
from quotemill.plans.serving.publish import (
    read_published_batches,
    read_published_movers,
)
from quotemill.plans.serving.refresh import market_refresh_cycle
from quotemill.schemas import ASSET_DIM, PRICE_FACT, RAW_PAYLOADS
from quotemill.sources.warehouse import Warehouse
from tests.support import (
    NAN,
    Stop,
    append_parquet_file,
    assert_rows_equal,
    at,
    list_active_data_files,
    collect_sorted_rows,
    stop_before_writing,
)

BAR, NOON = at("03-01 15:00"), at("03-13 12:00")
COINS = [
    {
        "id": "a",
        "symbol": "A",
        "price_usd": "4",
        "volume_24h_usd": 10,
        "percent_change_24h": -20,
    },
    {"symbol": "X"},
]
EXPECTED_REFRESHED_ROWS = [
    ("crypto", "A", 1, NOON, 4.0, 2.5, 10.0, -0.2, 1, 1),
    ("stock", "B", 2, BAR, 12.0, 7.0, None, 0.2, 1, 2),
    ("stock", "C", 1, BAR, 5.0, None, None, NAN, None, None),
]


def bars(close, return_24h=0.2):
    bar = {
        "symbol": "B",
        "datetime": BAR.isoformat(),
        "close": close,
        "volume": 7.9,
        "return_24h": return_24h,
    }
    return json.dumps([bar])


@pytest.fixture
def landed(source):
    append_parquet_file(
        source,
        ASSET_DIM,
        [(7, "stock", "B"), (8, "stock", "C"), (9, "stock", "UNPRICED")],
    )
    snapshots = [
        (7, at("02-01 15:00")),
        (7, BAR, 10.0, 1.0, 1.0, 0.9),
        (8, BAR, 5.0, None, None, NAN),
    ]
    append_parquet_file(source, PRICE_FACT, snapshots)
    payloads = [
        ("crypto", json.dumps(COINS)),
        ("stock", bars(11)),
        ("stock", bars(12)),
        ("stock", "[{"),
    ]
    append_parquet_file(
        source,
        RAW_PAYLOADS,
        [
            (payload_id, feed, NOON, body)
            for payload_id, (feed, body) in enumerate(payloads)
        ],
    )
    return source


def test_refresh_populates_all_tables_and_rerun_does_not_rewrite_price_files(
    spark, landed, warehouse
):
    assert_rows_equal(
        market_refresh_cycle(spark, landed, warehouse=warehouse),
        EXPECTED_REFRESHED_ROWS,
    )
    price_files = list_active_data_files(Path(warehouse, f"{PRICE_FACT.name}.parquet"))
    assert_rows_equal(
        market_refresh_cycle(spark, landed, warehouse=warehouse),
        EXPECTED_REFRESHED_ROWS,
    )
    assert (
        price_files
        and list_active_data_files(Path(warehouse, f"{PRICE_FACT.name}.parquet"))
        == price_files
    )

    wh = Warehouse(spark, warehouse)
    assert wh.archive.read().count() == 4
    assert_rows_equal(
        wh.table(QUARANTINE).read().select("payload_id", "reason"),
        [(0, "missing_id"), (3, "broken")],
    )
    assets_df = wh.table(ASSET_DIM).read().select("asset_id", "symbol")
    assert_rows_equal(assets_df, [(7, "B"), (8, "C"), (9, "UNPRICED"), (10, "A")])
    assert_rows_equal(
        read_published_batches(wh.snapshots).select("symbol", "price"),
        [("A", 4.0), ("B", 11.0), ("B", 12.0)],
    )
    board_df = spark.read.parquet(f"{warehouse}/panel_board_all.parquet")
    assert_rows_equal(board_df.select("board_position", "symbol"), [(1, "B"), (2, "A")])
    assert len(list(Path(warehouse).glob("panel_*"))) == 9


def test_interrupted_refresh_publishes_nothing_and_completes_on_restart(
    spark, landed, warehouse
):
    for table in (LEDGER, ASSET_DIM, PRICE_FACT):
        with stop_before_writing(table, warehouse), pytest.raises(Stop):
            market_refresh_cycle(spark, landed, warehouse=warehouse)
        assert not Path(warehouse, "snapshots").exists() and not list(
            Path(warehouse).glob("panel_*")
        )
    assert_rows_equal(
        market_refresh_cycle(spark, landed, warehouse=warehouse),
        EXPECTED_REFRESHED_ROWS,
    )


def test_published_movers_are_unchanged_until_latest_payload_is_loaded(
    spark, landed, warehouse
):
    market_refresh_cycle(spark, landed, warehouse=warehouse)
    snapshot_store = Warehouse(spark, warehouse).snapshots
    published_rows = collect_sorted_rows(read_published_movers(snapshot_store))
    append_parquet_file(
        landed,
        RAW_PAYLOADS,
        [(4, "stock", at("03-13 13:00"), bars(3, -0.5)), (5, "stock", BAR, bars(99))],
    )
    with stop_before_writing(PRICE_FACT, warehouse), pytest.raises(Stop):
        market_refresh_cycle(spark, landed, warehouse=warehouse)
    assert_rows_equal(read_published_movers(snapshot_store), published_rows)

    updated_df = market_refresh_cycle(spark, landed, warehouse=warehouse).filter(
        "symbol = 'B'"
    )
    assert_rows_equal(
        updated_df.select("snapshots", "close_price", "overall_position"), [(2, 3.0, 1)]
    )


def test_orphan_fact_row_fails_refresh(spark, landed, warehouse):
    append_parquet_file(landed, PRICE_FACT, [(99, BAR, 1.0)])
    with pytest.raises(ConstraintError, match="fact_asset: 1"):
        market_refresh_cycle(spark, landed, warehouse=warehouse)
    assert not Path(warehouse, "snapshots").exists()
    assert not list_active_data_files(Path(warehouse, f"{PRICE_FACT.name}.parquet"))
