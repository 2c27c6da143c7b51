"""Check jobs against hand-computed results for small inputs covering ties, range boundaries, null and NaN.

All payloads, including malformed ones, are synthetic test data.
"""

import json
import math
from datetime import date, timedelta

import pytest

from quotemill import schemas
from quotemill.jobs import get_all_jobs
from quotemill.schemas import (
    API_REQUESTS,
    ASSET_DIM,
    CACHE_WRITES,
    CRYPTO_TICKERS,
    PRICE_FACT,
    STOCK_OHLCV,
)
from tests.support import (
    INF,
    NAN,
    SOURCE_TABLES,
    append_parquet_file,
    assert_rows_equal,
    at,
    collect_sorted_rows,
)

# Each example function is named after its job and returns (table, rows) input pairs followed by the expected rows.
EXAMPLES = {}

T = at("03-12 15:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def example(function):
    EXAMPLES[function.__name__] = function


def timestamp_at_minute(minutes):
    return T + timedelta(minutes=minutes)


def day(offset):
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def assets(*asset_types):
    return ASSET_DIM, [
        (asset_id, asset_type, f"S{asset_id}")
        for asset_id, asset_type in enumerate(asset_types, 1)
    ]


def build_daily_snapshots(column, *series, **constants):
    """Build daily snapshots from one series per asset, with IDs starting at 1. A ``...`` value skips that day."""
    entries = (
        (asset_id, n, value)
        for asset_id, values in enumerate(series, 1)
        for n, value in enumerate(values)
    )
    snapshots = (
        (asset_id, at("01-01 20:00") + timedelta(n), value)
        for asset_id, n, value in entries
        if value is not ...
    )
    return PRICE_FACT, [
        {"asset_id": asset_id, "snapshot_ts": ts, column: value, **constants}
        for asset_id, ts, value in snapshots
    ]


def build_ohlcv_row(ingestion_time, close=None, start=T, name=None, symbol="S1"):
    return {
        "ingestion_time": ingestion_time,
        "symbol": symbol,
        "name": name,
        "datetime": start,
        "close_price": close,
    }


def build_cache_writes(key_suffix, *payloads):
    serialized = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return CACHE_WRITES, [
        (n, timestamp_at_minute(n), f"asset:{key_suffix}", body)
        for n, body in enumerate(serialized)
    ]


@example
def request_coverage():
    week_ago = T - timedelta(days=7)
    fact = [
        (1, week_ago - ONE_MICROSECOND),
        (1, week_ago),
        (1, T),
        (1, T + ONE_MICROSECOND),
    ]
    request_params = [
        ("prices", "stock", "S1"),
        ("prices", "stock", "s1"),
        ("prices", "Stock", "S1"),
        ("prices", "crypto", "S2"),
    ]
    request_params += [
        ("comparison", None, None, " s1,S1,\ts2,zz"),
        ("comparison", None, None, " ,"),
        ("other",),
    ]
    outcomes = [
        ("found", 1, 2),
        ("unknown_symbol", 0, 0),
        ("invalid", 0, 0),
        ("empty_range", 1, 0),
    ]
    outcomes += [("found", 2, 2), ("invalid", 0, 0)]
    requests = [(n, T, *params) for n, params in enumerate(request_params)]
    expected = [(n, week_ago, T, *outcome) for n, outcome in enumerate(outcomes)]
    return (
        assets("stock", "crypto"),
        (PRICE_FACT, fact),
        (API_REQUESTS, requests),
        expected,
    )


@example
def price_points():
    fact = [
        (1, timestamp_at_minute(0), None),
        (1, timestamp_at_minute(5), NAN),
        (1, timestamp_at_minute(6), 3.0),
    ]
    ranges = [
        (timestamp_at_minute(0), timestamp_at_minute(5)),
        (timestamp_at_minute(60), timestamp_at_minute(61)),
    ]
    requests = [
        (n, T, "prices", "stock", "S1", None, *bounds)
        for n, bounds in enumerate(ranges)
    ]
    matches = [
        (0, False, fact[0]),
        (0, False, fact[1]),
        (1, True, fact[1]),
        (1, True, fact[2]),
    ]
    expected = [
        (n, "stock", "S1", None, is_fallback, *point[1:], None, None)
        for n, is_fallback, point in matches
    ]
    return assets("stock"), (PRICE_FACT, fact), (API_REQUESTS, requests), expected


@example
def approx_popular_symbols():
    requests = [
        (1, T, "prices", None, " a"),
        (2, T, "comparison", None, "ignored", "A,a,,b"),
        (3, T, "prices"),
    ]
    return (API_REQUESTS, requests), [("A", 2, 3), ("B", 1, 3)]


@example
def chart_downsample():
    fact = [
        (1, timestamp_at_minute(n), close)
        for n, close in enumerate([NAN, 5.0, 9.0, 1.0, 9.0, 1.0, 4.0, None])
    ]
    expected = [
        (1, ts, at("03-12 12:00"), close)
        for _, ts, close in (fact[n] for n in (1, 2, 3, 6))
    ]
    return (PRICE_FACT, [*fact, (1, timestamp_at_minute(180), 0.0)]), [
        *expected,
        (1, timestamp_at_minute(180), timestamp_at_minute(180), 0.0),
    ]


@example
def last_known_values():
    stale_cutoff = at("03-12 18:00")
    latest_ts = at("03-13 10:00")
    fact = [
        (1, stale_cutoff, 0.0, None, 7.0, 0.1),
        (1, latest_ts, None, None, None, NAN),
        (2, stale_cutoff - ONE_MICROSECOND, 2.0),
    ]
    last_values = [
        (latest_ts, stale_cutoff, 0.0, 7.0, NAN, False),
        (*[stale_cutoff - ONE_MICROSECOND] * 2, 2.0, None, None, True),
        (*[None] * 5, True),
    ]
    expected = [(n, "stock", f"S{n}", *row) for n, row in enumerate(last_values, 1)]
    return assets(*["stock"] * 3), (PRICE_FACT, fact), expected


@example
def stock_snapshot_history():
    bars = [("A", timestamp_at_minute(n), 1.0, 1.0, 1.0, 2.0, 7.9) for n in (-5, 0, 5)]
    bars += [
        ("A", T, 1.0, 1.0, 1.0, 9.0, 1.0),
        ("A", timestamp_at_minute(10), NAN, *[1.0] * 4),
        ("UNLISTED", T, *[1.0] * 5),
    ]
    quotes = [
        (1, "A", at("03-11 23:59"), "1", "1", "1"),
        (2, "A", timestamp_at_minute(5), "1", "1", "1"),
    ]
    quotes += [
        (3, "A", timestamp_at_minute(5), " 2 ", "1e2", "n/a"),
        (4, "A", timestamp_at_minute(5) + ONE_MICROSECOND),
    ]
    matched_quotes = [(-5, None, None, None), (0, 3, 200.0, None), (5, 4, None, None)]
    expected = [
        ("A", timestamp_at_minute(n), "Ay", 2.0, 7, *quote)
        for n, *quote in matched_quotes
    ]
    return (
        (schemas.UNIVERSE, [("A", "Ay")]),
        (schemas.PROVIDER_BARS, bars),
        (schemas.PROVIDER_QUOTES, quotes),
        expected,
    )


@example
def session_bar_summary():
    bars = [
        ("A", T, 1.0, 3.0, 0.5, 2.0, 10.0),
        ("A", T, 9.0, 9.0, 9.0, 9.0, 1.0),
        ("A", timestamp_at_minute(30), 2.0, 5.0, 2.0, 4.0, 30.0),
    ]
    bars += [
        ("A", timestamp_at_minute(35), 1.0, 1.0, 1.0, 0.0, 1.0),
        ("B", T, 1.0, 1.0, 1.0, 1.0, 0.0),
    ]
    expected = [
        ("A", T.date(), 2, 1.0, 5.0, 0.5, 4.0, 40.0, 3.5, math.log(2)),
        ("B", T.date(), 1, *[1.0] * 4, 0.0, None, None),
    ]
    return (schemas.PROVIDER_BARS, bars), expected


@example
def provider_bar_audit():
    bars = [
        ("A", T, *[1.0] * 5),
        ("A", T, NAN),
        ("A", timestamp_at_minute(5)),
        ("A", timestamp_at_minute(7), 1.0, 1.0, 1.0, 2.0, 1.0),
    ]
    return (schemas.PROVIDER_BARS, bars), [("A", T.date(), 3, 1, 1, 1, 1)]


@example
def extract_readiness():
    universe = [("A", None, None), *((symbol, None, 1.0) for symbol in "BCDEF")]
    bars = [("C", T, NAN), *((symbol, T, *[1.0] * 5) for symbol in "DEF")]
    quotes = [
        (1, "E", T, "1", "1", "1"),
        (2, "E", T, "1", "1", "3%"),
        (3, "F", T, "1", "1", "1"),
    ]
    statuses = [
        (None, None, "no_market_cap"),
        (None, None, "no_bars"),
        (None, None, "no_complete_bar"),
    ]
    statuses += [(T, None, "no_quote"), (T, T, "incomplete_quote"), (T, T, "ready")]
    expected = [company + status for company, status in zip(universe, statuses)]
    return (
        (schemas.UNIVERSE, universe),
        (schemas.PROVIDER_BARS, bars),
        (schemas.PROVIDER_QUOTES, quotes),
        expected,
    )


@example
def compact_stock_staging():
    rows = [
        build_ohlcv_row(None, 9.0),
        build_ohlcv_row(timestamp_at_minute(5)),
        *[build_ohlcv_row(timestamp_at_minute(9), 1.0)] * 2,
        build_ohlcv_row(timestamp_at_minute(9), NAN),
    ]
    return (STOCK_OHLCV, rows), [
        (
            "S1",
            T,
            timestamp_at_minute(9),
            NAN,
            None,
            None,
            None,
            5,
            3,
            timestamp_at_minute(5),
        )
    ]


@example
def load_conflict_report():
    tickers = (
        [(T, "x", "C", "Coin")] * 2
        + [(None, "x", "C", "Coin")] * 2
        + [(timestamp_at_minute(1), "x", "C", "coin ")]
    )
    bars = [build_ohlcv_row(T, name="Ess"), build_ohlcv_row(T)]
    companies = [{"symbol": "S1"}] * 3 + [{}] * 2
    expected = [
        ("crypto_name", "C", 2),
        ("crypto_tick", "C", 2),
        ("stock_name", "S1", 2),
        ("company", "S1", 3),
    ]
    return (
        (CRYPTO_TICKERS, tickers),
        (STOCK_OHLCV, bars),
        (schemas.COMPANIES, companies),
        expected,
    )


@example
def feed_rejections():
    bodies = [
        '[{"id": "a"}, {"id": "a", "symbol": "A"}, {"id": "b"}]',
        "{}",
        None,
        "[]",
    ]
    payloads = [
        *((n, "crypto", T, body) for n, body in enumerate(bodies)),
        (9, "bonds", T, "[]"),
    ]
    rejections = [
        ("crypto", "missing_symbol", 2, 0),
        ("crypto", "broken", 2, 1),
        ("bonds", "unknown_source", 1, 9),
    ]
    return (schemas.RAW_PAYLOADS, payloads), [
        (source, T.date(), *rest) for source, *rest in rejections
    ]


@example
def cache_outages():
    cache_key = "asset:top_movers:all"
    return build_cache_writes("top_movers:all", [], "[", "{}", [], ""), [
        (cache_key, timestamp_at_minute(1), timestamp_at_minute(3), 2),
        (cache_key, timestamp_at_minute(4), None, 1),
    ]


@example
def read_latest_crypto():
    records = [
        {
            "id": "é",
            "rank": 2**31,
            "price_usd": "1e2",
            "market_cap_usd": "n/a",
            "other": 1,
        },
        {"rank": 3},
    ]
    expected = [
        (0, 1, False, "é", None, None, None, 100.0, None, None, None),
        (0, 2, False, *[None] * 3, 3, *[None] * 4),
    ]
    return build_cache_writes("latest_batch:crypto", records, {"id": "lone"}), expected


@example
def movers_volume_weights():
    volumes = [("A", 10), ("A", "20"), ("A", None), ("B", 10), ("C", "n/a"), (None, 99)]
    payloads = [
        {"symbol": symbol, "volume_usd": volume} for symbol, volume in volumes
    ], [{"symbol": "A", "volume_usd": 0}]
    weights = [
        (0, "A", 30.0, 75.0),
        (0, "B", 10.0, 25.0),
        (0, "C", None, None),
        (1, "A", 0.0, None),
    ]
    return build_cache_writes("top_movers:stock", *payloads), [
        (n, symbol, "stock", *rest) for n, symbol, *rest in weights
    ]


@example
def market_bias():
    returns = [
        ("crypto", 0.1),
        ("crypto", "1e-3"),
        ("crypto", "NaN"),
        ("stock", 0),
        ("stock", -0.1),
        ("Stock", 0.1),
    ]
    movers = [
        {"asset_type": asset_type, "return_1d": daily_return}
        for asset_type, daily_return in returns
    ]
    return build_cache_writes("top_movers:all", movers, [], "[1]"), [
        (0, timestamp_at_minute(0), 2, None),
        (1, timestamp_at_minute(1), None, None),
    ]


@example
def top_movers_history():
    fact = build_daily_snapshots("return_24h", [0.1, ..., 0.3], [-0.1, ..., NAN])
    crypto_mover = ("crypto", "S2", -0.1, None, None)
    stock_mover = ("stock", "S1", 0.1, None, None)
    expected = [(day(0), "crypto", 1, *crypto_mover), (day(0), "all", 1, *crypto_mover)]
    expected += [(day(0), "stock", 1, *stock_mover), (day(0), "all", 2, *stock_mover)]
    expected += [
        (day(2), scope, 1, "stock", "S1", 0.3, None, previous_rank)
        for scope, previous_rank in (("stock", 1), ("all", 2))
    ]
    return assets("stock", "crypto"), fact, expected


@example
def snapshot_gaps():
    fact = build_daily_snapshots(
        "close_price",
        [1.0, 1.0, ..., 1.0, 1.0, None],
        [1.0, ..., ..., ..., 1.0],
        [..., ..., 1.0],
    )
    return (
        assets("stock", "stock", "crypto"),
        fact,
        [(2, day(1), day(3), 2, False), (2, day(5), day(5), 1, True)],
    )


@example
def reconcile_staging_with_fact():
    staging_rows = [
        build_ohlcv_row(T, close, timestamp_at_minute(n))
        for n, close in [(0, NAN), (0, 1.0), (1, None), (2, 1.0), (3, 1.0)]
    ]
    fact = [
        (1, timestamp_at_minute(n), close)
        for n, close in [(0, NAN), (1, None), (2, 2.0), (4, 1.0), (1440, 1.0)]
    ]
    expected = [
        ("stock", "S1", T.date(), 1, 1, 2, 1),
        ("stock", "NEW", T.date(), 1, 0, 0, 0),
    ]
    return (
        assets("stock"),
        (PRICE_FACT, fact),
        (STOCK_OHLCV, [*staging_rows, build_ohlcv_row(None, symbol="NEW")]),
        expected,
    )


@example
def asset_name_history():
    names = [(0, "A"), (1, "A"), (2, "A"), (2, "a"), (3, None), (4, "A")]
    versions = [
        (1, "A", timestamp_at_minute(0), timestamp_at_minute(2)),
        (2, "a", timestamp_at_minute(2), timestamp_at_minute(4)),
        (3, "A", timestamp_at_minute(4), None),
    ]
    rows = [
        *(build_ohlcv_row(timestamp_at_minute(n), name=name) for n, name in names),
        build_ohlcv_row(None, name="Z"),
    ]
    return (STOCK_OHLCV, rows), [("stock", "S1", *version) for version in versions]


@example
def ingestion_lag_profile():
    rows = [
        build_ohlcv_row(T, start=T - timedelta(seconds=lag))
        for lag in (-5, 30, 600, 600.5)
    ]
    return (
        STOCK_OHLCV,
        [
            *rows,
            build_ohlcv_row(timestamp_at_minute(90), start=timestamp_at_minute(-10)),
            build_ohlcv_row(None),
        ],
    ), [(T, 4, 1, 30.0, 600.5, 600.5)]


@example
def volume_spikes():
    fact = build_daily_snapshots(
        "volume_usd",
        [1.0, 3.0] * 5 + [0.0, 7.0],
        [2.0] * 10 + [6.0],
        [1.0] * 9 + [NAN, 50.0],
        return_24h=NAN,
    )
    return fact, [(1, day(11), 7.0, 2.0, 3.5, NAN)]


@example
def liquidity_momentum_bands():
    volume_return_pairs = [(5.0, -0.2), (5.0, 0.1), (1.0, 0.0), (0.0, 0.1), (9.0, NAN)]
    fact = [
        (asset_id, T, 1.0, 1.0, *pair)
        for asset_id, pair in enumerate(volume_return_pairs, 1)
    ]
    bands = [
        (4, 1, 1.0, 1.0, 0.0, 0),
        (7, 1, 5.0, 5.0, 0.2, 0),
        (10, 1, 5.0, 5.0, 0.1, 1),
    ]
    return (
        assets(*["stock"] * 5),
        (PRICE_FACT, fact),
        [("stock", T.date(), *band) for band in bands],
    )


@example
def equal_weight_index():
    fact = build_daily_snapshots(
        "return_24h", [0.5, 0.1, NAN, -0.5], [0.3, 0.3, None, INF]
    )
    index_rows = [(0, 2, 0.4, 100.0), (1, 2, 0.2, 120.0), (3, 1, -0.5, 60.0)]
    return (
        assets("crypto", "crypto"),
        fact,
        [("crypto", day(n), *rest) for n, *rest in index_rows],
    )


@example
def market_breadth_daily():
    fact = build_daily_snapshots(
        "return_24h", [0.4, NAN, -0.1], [0.2, None], [0.0], [-0.1], [INF]
    )
    breadth_rows = [(2, 1, 1, 1, 0.1, 1), (0, 0, 0, 2, None, 1), (0, 1, 0, 0, -0.1, 0)]
    return (
        assets(*["stock"] * 5),
        fact,
        [("stock", day(n), *row) for n, row in enumerate(breadth_rows)],
    )


@example
def sector_performance_rollup():
    company_rows = [("S1", "Tech", "Chips", 30.0), ("S1", "Zinc", "Mines", 1.0)]
    company_rows += [("S2", "Tech", None, 10.0), ("S3", "Tech", "X", NAN)]
    companies = [
        dict(zip(("symbol", "sector", "industry", "marketcap"), company))
        for company in company_rows
    ]
    groups = [
        ("industry", "Tech", "Chips", 1, 1, 30.0, 0.1),
        ("industry", "Tech", "Unknown", 1, 0, 10.0, -0.1),
    ]
    groups += [
        ("sector", "Tech", "All", 2, 1, 40.0, 0.05),
        ("market", "All", "All", 2, 1, 40.0, 0.05),
    ]
    fact = build_daily_snapshots("return_24h", [0.1], [-0.1], [0.9])
    return (
        assets(*["stock"] * 3),
        fact,
        (schemas.COMPANIES, companies),
        [(day(0), *group) for group in groups],
    )


@example
def crypto_dominance():
    market_caps = [
        (0, "a", 99.0),
        (1, "a", 1.0),
        (1, "a", 4.0),
        (2, "a", NAN),
        (1, "b", 4.0),
        (1, "c", 2.0),
        (1440, "c", 5.0),
    ]
    tickers = [
        {
            "ingestion_time": timestamp_at_minute(n),
            "id": coin_id,
            "symbol": "X",
            "market_cap_usd": cap,
        }
        for n, coin_id, cap in market_caps
    ]
    expected = [
        (coin_id, T.date(), cap, cap / 10, rank, None)
        for coin_id, cap, rank in (("a", 4.0, 1), ("b", 4.0, 1), ("c", 2.0, 3))
    ]
    return (CRYPTO_TICKERS, tickers), [
        *expected,
        ("c", timestamp_at_minute(1440).date(), 5.0, 1.0, 1, 2),
    ]


@example
def aligned_daily_comparison():
    aligned_rows = [
        (1, 2.0, 0, 100.0),
        (2, 2.0, 1, 100.0),
        (3, 2.0, 2, 100.0),
        (4, 3.0, 0, 150.0),
        (5, 3.0, 1, 150.0),
    ]
    return build_daily_snapshots(
        "close_price", [0.0, 2.0, ..., NAN, 3.0], [None] * 6
    ), [(1, day(n), *rest) for n, *rest in aligned_rows]


@example
def prices_in_lead_coin():
    lead_coin_rows = [(1, T, 4.0), (1, timestamp_at_minute(1), 0.0)]
    stock_timestamps = [
        T - ONE_MICROSECOND,
        T,
        timestamp_at_minute(1440),
        timestamp_at_minute(1440) + ONE_MICROSECOND,
    ]
    fact = [
        *lead_coin_rows,
        (2, T, NAN),
        (2, timestamp_at_minute(1), -1.0),
        *((3, ts, 2.0) for ts in stock_timestamps),
    ]
    matches = [(None, None), (T, 0.5), (T, 0.5), (None, None)]
    return (
        assets("crypto", "crypto", "stock"),
        (PRICE_FACT, fact),
        [(3, ts, *m) for ts, m in zip(stock_timestamps, matches)],
    )


@example
def max_drawdown():
    fact = build_daily_snapshots(
        "close_price", [4.0, 4.0, 1.0, 0.0, 1.0, 4.0], [1.0, 1.0, 2.0], [2.0, NAN, 1.0]
    )
    return fact, [
        (1, 0.75, day(0), day(2), day(5)),
        (2, 0.0, None, None, None),
        (3, 0.5, day(0), day(2), None),
    ]


@example
def price_candles():
    fact = [(1, at("01-07 10:00"), 2.0), (1, at("01-07 23:59:59"), 1.0)]
    fact += [(1, at("01-08 00:00"), 3.0), (1, at("01-09 00:00"), 0.0)]
    sunday_candle = (2.0, 2.0, 1.0, 1.0, 2)
    monday_candle = (3.0, 3.0, 3.0, 3.0, 1)
    candles = [
        ("day", 6, sunday_candle),
        ("day", 7, monday_candle),
        ("week", 0, sunday_candle),
        ("week", 7, monday_candle),
    ]
    candles += [("month", 0, (2.0, 3.0, 1.0, 3.0, 3))]
    return (PRICE_FACT, fact), [
        (1, grain, day(n), *candle) for grain, n, candle in candles
    ]


@example
def moving_averages():
    expected = [
        (1, day(n), 10.0, 10.0 if n >= 4 else None, None, None, False)
        for n in range(19)
    ]
    expected += [
        (1, day(19), 10.0, 10.0, 10.0, "flat", False),
        (1, day(21), 30.0, 14.0, 11.0, "up", True),
    ]
    return build_daily_snapshots("close_price", [10.0] * 20 + [NAN, 30.0]), expected


@example
def momentum_streaks():
    fact = build_daily_snapshots(
        "return_24h", [1.0, NAN, 1.0, ..., 1.0, 0.0, 1.0, 1.0, -0.5, -0.5, -0.5]
    )
    return fact, [
        (1, day(0), day(4), "up", 3, 7.0),
        (1, day(8), day(10), "down", 3, -0.875),
    ]


@example
def period_performance():
    rising_prices = [1.0, 2.0, *[...] * 22, 4.0, 99.0, *[...] * 5, 8.0]
    fact = build_daily_snapshots(
        "close_price", rising_prices, rising_prices, [1.0] * 31, [2.0, 1.0, NAN]
    )
    metrics = [
        *[(day(31), 8.0, 1.0, 3.0, 7.0, 1)] * 2,
        (day(30), 1.0, 0.0, 0.0, 0.0, 3),
        (day(1), 1.0, None, None, -0.5, None),
    ]
    return (
        assets(*["stock"] * 4),
        fact,
        [(asset_id, "stock", *row) for asset_id, row in enumerate(metrics, 1)],
    )


@example
def comparison_correlations():
    alternating_returns = [0.1, -0.1] * 5
    fact = build_daily_snapshots(
        "return_24h",
        alternating_returns,
        [-2 * daily_return for daily_return in alternating_returns],
        [0.3] * 10,
        [*alternating_returns[:9], NAN],
    )
    requests = [
        (n, T, "comparison", None, None, symbols)
        for n, symbols in enumerate(["s1,S2,S2", "S2,S1", "S1,S3", "S1,S4", "S4,S5"])
    ]
    expected = [
        (1, 2, 2, 10, -1.0),
        (1, 3, 1, 10, None),
        (1, 4, 1, 9, None),
        (4, 5, 1, 0, None),
    ]
    return assets(*["stock"] * 5), fact, (API_REQUESTS, requests), expected


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path_factory, side_by_side, name):
    def run_job(job_name):
        source_dir, (*input_tables, _) = (
            str(tmp_path_factory.mktemp(job_name)),
            EXAMPLES[job_name](),
        )
        for spec, rows in [*((spec, []) for spec in SOURCE_TABLES), *input_tables]:
            append_parquet_file(source_dir, spec, rows)
        return collect_sorted_rows(get_all_jobs()[job_name](spark, source_dir))

    assert_rows_equal(side_by_side(run_job), EXAMPLES[name]()[-1])
