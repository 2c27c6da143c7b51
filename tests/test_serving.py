import json
from pathlib import Path

import pytest

from quotemill.plans.serving import dashboard
from quotemill.plans.serving.catalog import asset_catalog
from quotemill.plans.serving.comparison import indexed_all_assets, indexed_comparison
from quotemill.plans.serving.publish import publish_top_movers
from quotemill.plans.serving.series import price_history, price_series
from quotemill.schemas import API_REQUESTS, ASSET_DIM, CACHE_WRITES, PRICE_FACT
from tests.support import (
    NAN,
    append_parquet_file,
    assert_rows_equal,
    at,
    collect_sorted_rows,
)

DAYS = [at(f"01-0{day} 16:00") for day in range(1, 6)]


@pytest.fixture
def market(source):
    assets = [
        (1, "stock", "A"),
        (2, "crypto", "A"),
        (3, "crypto", "B"),
        (4, "crypto", "C"),
        (5, "stock", "NEW"),
    ]
    closes = {
        1: [None, 50.0, 75.0, None, 25.0],
        2: [-2.0, 1.0],
        3: [0.0, 10.0],
        4: [None],
    }
    append_parquet_file(source, ASSET_DIM, assets)
    append_parquet_file(
        source,
        PRICE_FACT,
        [(key, day, close) for key in closes for day, close in zip(DAYS, closes[key])],
    )
    return source


def test_price_series_falls_back_only_for_empty_stock_range(spark, market, warehouse):
    cases = [
        ("stock", "A", at("01-06 00:00"), at("01-07 00:00")),
        ("stock", "A", at("01-01 00:00"), at("01-01 00:00")),
        ("stock", "A", DAYS[3], DAYS[3]),
        ("stock", "A", at("01-07 00:00"), at("01-06 00:00")),
        ("crypto", "A", at("01-06 00:00"), at("01-07 00:00")),
        ("stock", "NEW", None, None),
        ("stock", "a", None, None),
        ("fund", "A", None, None),
    ]
    append_parquet_file(
        market,
        API_REQUESTS,
        [
            (n, DAYS[4], "prices", *case[:2], None, *case[2:])
            for n, case in enumerate(cases)
        ],
    )
    responses = collect_sorted_rows(
        price_series(spark, market, warehouse=warehouse),
        "request_id",
        "used_fallback",
        "points",
    )
    actual = [
        (request_id, used_fallback, [point["snapshot_ts"] for point in points])
        for request_id, used_fallback, points in responses
    ]
    assert actual == [(0, True, DAYS[3:]), (1, True, DAYS[4:]), (2, False, [DAYS[3]])]
    reasons = ["no_data", "no_data", "no_data", "unknown_symbol", "invalid"]
    assert_rows_equal(
        spark.read.parquet(f"{warehouse}/unanswered_price_requests.parquet"),
        enumerate(reasons, start=3),
    )


def test_price_history_falls_back_only_for_empty_stock_range(spark, market):
    def get_history(asset_type, start, end):
        points_df = price_history(
            spark, market, asset_type=asset_type, symbol="A", start=start, end=end
        )
        return points_df.select("used_fallback", "snapshot_ts")

    assert_rows_equal(
        get_history("stock", None, DAYS[1]), [(False, day) for day in DAYS[:2]]
    )
    assert_rows_equal(
        get_history("stock", at("01-06 00:00"), at("01-07 00:00")),
        [(True, day) for day in DAYS[3:]],
    )
    assert_rows_equal(get_history("stock", at("01-07 00:00"), at("01-06 00:00")), [])
    assert_rows_equal(get_history("crypto", at("01-06 00:00"), at("01-07 00:00")), [])
    with pytest.raises(ValueError, match="fund"):
        get_history("fund", None, DAYS[1])


def test_comparison_drops_zero_base_series_and_keeps_negative_base(
    spark, market, warehouse
):
    expected = [
        ("stock", 100.0),
        ("stock", 150.0),
        ("stock", 50.0),
        ("crypto", 100.0),
        ("crypto", -50.0),
    ]
    symbol_lists = [" a, ,b,C,A", "b,c", " , ", "zz"]
    append_parquet_file(
        market,
        API_REQUESTS,
        [
            (n, DAYS[4], "comparison", None, None, symbols)
            for n, symbols in enumerate(symbol_lists)
        ],
    )
    assert_rows_equal(
        indexed_comparison(spark, market, warehouse=warehouse).select(
            "asset_type", "value"
        ),
        expected,
    )
    unanswered_df = spark.read.parquet(f"{warehouse}/unanswered_comparisons.parquet")
    assert_rows_equal(
        unanswered_df, [(1, "no_data"), (2, "invalid"), (3, "unknown_symbol")]
    )
    chart_df = indexed_all_assets(spark, market, symbols=symbol_lists[0], end=DAYS[4])
    assert (
        chart_df.select("asset_type", "value").collect() == expected[3:] + expected[:3]
    )
    with pytest.raises(ValueError, match="no symbol"):
        indexed_all_assets(spark, market, symbols=" , ")


def test_catalog_filters_by_valid_asset_type(spark, market):
    assert_rows_equal(
        asset_catalog(spark, market, asset_type="stock").select("position", "symbol"),
        [(1, "A"), (2, "NEW")],
    )
    combined_df = (
        asset_catalog(spark, market, symbols_only=True)
        .filter("scope = 'all'")
        .drop("scope")
    )
    assert_rows_equal(combined_df, enumerate(["A", "B", "C", "A", "NEW"], 1))
    with pytest.raises(ValueError, match="Stock"):
        asset_catalog(spark, market, asset_type="Stock")


def test_panels_are_formatted_for_display(spark, source):
    append_parquet_file(
        source, ASSET_DIM, [(1, "crypto", "A"), (2, "crypto", "B"), (3, "stock", "C")]
    )
    movers = [(1, 300.0, 0.05), (2, 100.0, -0.2), (3, None, 0.1)]
    append_parquet_file(
        source,
        PRICE_FACT,
        [
            (key, DAYS[0], 1.0, 1.0, volume, return_24h)
            for key, volume, return_24h in movers
        ],
    )
    rows = dashboard.displayed_panels(spark, source).collect()
    display_rows = [
        {column: value for column, value in row.asDict().items() if value is not None}
        for row in rows
    ]
    assert len(display_rows) == 6 + 3 + 3 + 2 + 2
    assert {
        "panel": "board",
        "scope": "crypto",
        "Coin": "B",
        "Return (24h)": -0.2,
    } in display_rows
    assert {
        "panel": "liquidity",
        "scope": "crypto",
        "Symbol": "A",
        "Return(24h)": 0.05,
        "Volume": 300,
    } in display_rows
    assert {
        "panel": "bias",
        "scope": "all",
        "Type": "crypto",
        "Count": 1,
    } in display_rows
    pies_by_scope = {
        scope: maps for scope, *maps in dashboard.volume_pies(spark, source).collect()
    }
    assert pies_by_scope == {
        "crypto": [{"A": 300, "B": 100}, {"A": 75, "B": 25}],
        "stock": [{"C": None}, {"C": None}],
    }


def test_dashboard_refresh_overwrites_all_panel_tables(spark, source, warehouse):
    append_parquet_file(
        source, ASSET_DIM, [(1, "crypto", "A"), (2, "crypto", "B"), (3, "stock", "C")]
    )
    movers = [(1, 300.0, 0.05), (2, 100.0, -0.2), (3, None, 0.1)]
    append_parquet_file(
        source,
        PRICE_FACT,
        [
            (key, DAYS[0], 1.0, 1.0, volume, return_24h)
            for key, volume, return_24h in movers
        ],
    )
    panels_df = dashboard.movers_dashboard_refresh(spark, source, warehouse=warehouse)
    assert_rows_equal(
        panels_df.filter("panel = 'weights'").select("label", "detail"),
        [("A", 75.0), ("B", 25.0), ("C", None)],
    )
    board_df = dashboard.format_for_display(
        spark.read.parquet(f"{warehouse}/panel_board_all.parquet"), "board", "all"
    )
    assert board_df.collect() == [("C", 0.1), ("A", 0.05), ("B", -0.2)]
    publish_top_movers(spark, source, warehouse=warehouse)

    append_parquet_file(source, PRICE_FACT, [(3, DAYS[1], 1.0, 1.0, 1.0, NAN)])
    for job in (dashboard.movers_dashboard_refresh, publish_top_movers):
        assert_rows_equal(
            job(spark, source, warehouse=warehouse).select("asset_type").distinct(),
            [("crypto",)],
        )
    assert len(list(Path(warehouse).glob("panel_*"))) == 9


@pytest.mark.parametrize(
    ("job", "panel", "scope", "titles"),
    [
        (dashboard.movers_boards, "board", "crypto", ["Coin", "Return (24h)"]),
        (dashboard.movers_boards, "board", "stock", ["Stock", "Return (24h)"]),
        (dashboard.movers_boards, "board", "all", ["Symbol", "Return (24h)"]),
        (
            dashboard.liquidity_momentum_map,
            "liquidity",
            "stock",
            ["Symbol", "Return(24h)", "Volume"],
        ),
        (dashboard.movers_type_breakdown, "breakdown", "all", ["Type", "Count"]),
    ],
)
def test_cached_panels_have_display_names(spark, source, job, panel, scope, titles):
    payload = json.dumps([{"asset_type": "stock", "symbol": "A"}])
    append_parquet_file(
        source, CACHE_WRITES, [(1, DAYS[0], f"asset:top_movers:{scope}", payload)]
    )
    display_df = dashboard.format_for_display(job(spark, source), panel, scope)
    assert (display_df.columns, display_df.count()) == (titles, 1)
