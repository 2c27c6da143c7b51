import math
import random
from datetime import date

import pytest

from quotemill.operators.ranking import with_quantile_band
from quotemill.operators.skew import HOT_KEY_ROWS_SETTING
from quotemill.plans.analytics.backtest import (
    compute_holdings,
    momentum_backtest,
    with_next_return,
)
from quotemill.schemas import ASSET_DIM, PRICE_FACT
from quotemill.session import checkpointed
from tests.support import (
    INF,
    NAN,
    append_parquet_file,
    assert_rows_equal,
    at,
    create_session_with_config,
    shuffled_bytes,
)


def append_daily_returns(source, returns_by_day):
    daily_returns = [
        (at(f"01-{day:02} 16:00"), returns) for day, returns in returns_by_day.items()
    ]
    snapshots = [
        (asset_id, ts, 1.0, 1.0, 1.0, returns[asset_id])
        for ts, returns in daily_returns
        for asset_id in returns
    ]
    append_parquet_file(source, PRICE_FACT, snapshots)


def test_portfolios_earn_returns_on_the_trading_day_after_formation(spark, source):
    append_parquet_file(
        source,
        ASSET_DIM,
        [(1, "stock", "A"), (2, "stock", "B"), (3, "stock", "C"), (4, "crypto", "D")],
    )
    append_daily_returns(
        source,
        {
            5: {1: 0.1, 2: 0.1, 3: 0.3},
            6: {1: NAN, 4: 0.5},
            8: {1: -0.5, 2: None, 3: 0.2},
        },
    )
    expected_monday = [
        ("stock", date(2024, 1, 8), 1, 1, 1, -0.5, 50.0),
        ("stock", date(2024, 1, 8), 2, 2, 1, 0.1, 110.0),
    ]
    assert_rows_equal(momentum_backtest(spark, source, portfolios=2), expected_monday)

    append_daily_returns(source, {9: {1: -3.0, 2: 0.7}})
    expected_tuesday = [
        ("stock", date(2024, 1, 9), 1, 1, 1, -3.0, -100.0),
        ("stock", date(2024, 1, 9), 2, 1, 0, 0.0, 110.0),
    ]
    assert_rows_equal(
        momentum_backtest(spark, source, portfolios=2),
        expected_monday + expected_tuesday,
    )


def test_duplicate_assets_fan_out_and_null_keys_are_dropped(spark, source):
    append_parquet_file(
        source,
        ASSET_DIM,
        [(1, "stock", "A"), (1, "stock", "A"), (2, "stock", "B"), (3, None, "C")],
    )
    append_daily_returns(
        source,
        {5: {1: 0.1, 2: 0.3, 3: 0.2, None: 0.9}, 8: {1: 0.5, 3: 0.1}, 9: {2: 0.7}},
    )
    append_parquet_file(source, PRICE_FACT, [(2, None, 1.0, 1.0, 1.0, 0.4)])
    expected = [
        ("stock", date(2024, 1, 8), 1, 5, 4, 0.4, 140.0),
        ("stock", date(2024, 1, 9), 1, 2, 0, 0.0, 140.0),
    ]
    assert_rows_equal(momentum_backtest(spark, source, portfolios=1), expected)


@pytest.mark.parametrize("sort_all", [True, False])
def test_quantile_bands_are_exact_when_skewed_values_share_a_bucket_with_others(
    spark, sort_all
):
    rng = random.Random(1)
    values = (
        [0.0] * 150
        + [-0.0] * 30
        + [1.001] * 90
        + [1.003] * 40
        + [1 + n / 10_000 for n in range(-20, 70)]
    )
    rows = [
        ("day", value, key)
        for value, key in zip(values, rng.sample(range(-500, 500), len(values)))
    ]
    df = create_session_with_config(spark, {HOT_KEY_ROWS_SETTING: 20}).createDataFrame(
        rows, "day string, value double, id long"
    )
    expected = [
        (*row, math.ceil(97 * rank / len(rows)))
        for rank, row in enumerate(sorted(rows), 1)
    ]
    assert_rows_equal(
        with_quantile_band(df, ["day"], "value", "id", 97, sort_all=sort_all), expected
    )


@pytest.mark.parametrize("sort_all", [True, False])
@pytest.mark.parametrize("bands", [1, 3, 20])
def test_quantile_bands_include_nulls_and_duplicates_but_drop_null_group_keys(
    spark, bands, sort_all
):
    sorted_rows = [
        (-INF, 1),
        (-2.0, 2),
        (None, 3),
        (0.0, None),
        (0.0, 4),
        *[(1.0, 5)] * 3,
        (INF, 7),
        (NAN, 6),
    ]
    groups = {"many": sorted_rows, "one": [(1.0, 1)], None: [(1.0, 1)]}
    banded_rows = [
        (day, *row, math.ceil(bands * rank / len(rows)))
        for day, rows in groups.items()
        for rank, row in enumerate(rows, 1)
    ]
    df = spark.createDataFrame(
        [row[:3] for row in banded_rows], "day string, value double, id long"
    )
    assert_rows_equal(
        with_quantile_band(df, ["day"], "value", "id", bands, sort_all=sort_all),
        [row for row in banded_rows if row[0]],
    )


def test_quantile_bands_handle_empty_input(spark):
    df = spark.createDataFrame([], "day string, value double, id long")
    assert_rows_equal(
        with_quantile_band(df, ["day"], "value", "id", 5, sort_all=False), []
    )


def test_shuffles_only_returns_near_portfolio_boundaries(spark):
    num_assets = 25_000
    returns_df = spark.range(num_assets).selectExpr(
        "'stock' AS asset_type",
        "id AS asset_id",
        "explode(array(DATE '2024-01-08', DATE '2024-01-09')) AS price_date",
        "exp(id / 2500) AS return_1d",
    )
    holdings_df = compute_holdings(checkpointed(with_next_return(returns_df)), 5)
    assert {row.asset_id: row.portfolio for row in holdings_df.collect()} == {
        n: 1 + 5 * n // num_assets for n in range(num_assets)
    }
    assert shuffled_bytes(holdings_df) < 16 * num_assets
