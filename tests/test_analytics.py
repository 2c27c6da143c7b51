import math
import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from quotemill.plans.analytics import sketches
from quotemill.plans.analytics.liquidity import compute_concentration
from quotemill.plans.analytics.risk import fit_market_regressions, with_ewma_volatility
from tests.support import assert_rows_equal, query, collect_sorted_rows

START = date(2024, 1, 1)


@pytest.mark.parametrize(("decay", "days"), [(0.94, 13_000), (0.001, 200)])
def test_ewma_volatility_matches_recurrence_over_long_histories(spark, decay, days):
    rng = random.Random(1)
    rows, variance = [], None
    for day in range(days):
        daily_return = rng.gauss(0, 0.03)
        variance = (
            daily_return**2
            if variance is None
            else decay * variance + (1 - decay) * daily_return**2
        )
        rows.append((1, START + timedelta(day), daily_return, math.sqrt(variance)))
    returns_df = spark.createDataFrame(
        [row[:3] for row in rows], "asset_id long, price_date date, return_1d double"
    )
    assert_rows_equal(with_ewma_volatility(returns_df, decay), rows)


def test_concentration_eighty_percent_threshold_is_inclusive(spark):
    rows = [("stock", START, 100.0)] * 15
    concentration_df = compute_concentration(
        spark.createDataFrame(
            rows, "asset_type string, price_date date, volume_usd double"
        )
    )
    assert_rows_equal(
        concentration_df, [("stock", START, 15, 1500.0, 10 / 15, 1 / 15, 12)]
    )


def test_beta_handles_zero_variance_in_asset_or_market(spark):
    series = {
        (1, "crypto"): [0.1, 0.1, 0.1],
        (2, "stock"): [0.1, 0.1, 0.1],
        (3, "stock"): [0.1, 0.3, 0.5],
    }
    rows = [
        (*asset, START + timedelta(day), value)
        for asset in series
        for day, value in enumerate(series[asset])
    ]
    returns_df = spark.createDataFrame(
        rows, "asset_id long, asset_type string, price_date date, return_1d double"
    )
    assert_rows_equal(
        fit_market_regressions(returns_df),
        [(1, 3, None, None, None), (2, 3, 0.0, 0.1, None), (3, 3, 2.0, -0.1, 1.0)],
    )


def assert_approx_quantiles(sorted_values, estimates):
    for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
        first_rank = bisect_left(sorted_values, estimate) + 1
        last_rank = bisect_right(sorted_values, estimate)
        rank_tolerance = 0.002 * len(sorted_values) + 1
        assert first_rank <= last_rank
        assert (
            first_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= last_rank + rank_tolerance
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_source):
    exact_sql = """
        SELECT asset_type, snapshot_ts::DATE, list(return_24h ORDER BY return_24h)
        FROM intraday_price_fact JOIN asset_dim USING (asset_id) WHERE isfinite(return_24h) GROUP BY ALL
    """
    groups = {
        (asset_type, day): values
        for asset_type, day, values in collect_sorted_rows(query(any_source, exact_sql))
    }
    result = collect_sorted_rows(sketches.approx_return_quantiles(spark, any_source))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for asset_type, day, _, *estimates in result:
        assert_approx_quantiles(groups[asset_type, day], estimates)


def test_approx_quantiles_stay_accurate_when_merging_many_sketches(spark):
    num_rows = 500_000
    fact_df = spark.range(num_rows, numPartitions=40).selectExpr(
        "'stock' AS asset_type",
        "timestamp'2024-01-01' AS snapshot_ts",
        f"double(id * 7919 % {num_rows}) AS return_24h",
    )
    ((_, _, _, *estimates),) = collect_sorted_rows(
        sketches.estimate_return_quantiles(fact_df, sketches.DEFAULT_RANK_ERROR)
    )
    assert_approx_quantiles(range(num_rows), estimates)


def test_active_asset_counts_are_exact_at_low_cardinality(spark, any_source):
    exact_sql = """
        WITH active AS (
            SELECT asset_type, snapshot_ts::DATE AS day, asset_id
            FROM intraday_price_fact JOIN asset_dim USING (asset_id)
            WHERE isfinite(close_price) AND close_price > 0
        )
        SELECT asset_type, today, snapshots, count(DISTINCT asset_id) FILTER (day = today),
               count(DISTINCT asset_id) FILTER (day > today - 7), count(DISTINCT asset_id) FILTER (day > today - 30)
        FROM (SELECT asset_type, day AS today, count(*) AS snapshots FROM active GROUP BY ALL)
        JOIN active USING (asset_type) WHERE day <= today GROUP BY ALL
    """
    assert_rows_equal(
        sketches.approx_active_assets(spark, any_source),
        collect_sorted_rows(query(any_source, exact_sql)),
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    assets_df = spark.range(300_000).selectExpr(
        "id AS asset_id", "'crypto' AS asset_type"
    )
    noon = timestamp_seconds(1_704_110_400 + col("asset_id") % 3 * 86_400)
    fact_df = assets_df.select(
        "asset_id", noon.alias("snapshot_ts"), lit(1.0).alias("close_price")
    )

    def estimate_first_two_days(snapshots_df):
        summaries_df = sketches.build_activity_summaries(assets_df, snapshots_df)
        return sketches.estimate_active_assets(
            summaries_df, START, START + timedelta(1)
        ).first()["active"]

    estimate = estimate_first_two_days(fact_df)
    assert estimate == pytest.approx(200_000, rel=0.03)
    assert (
        estimate_first_two_days(
            fact_df.filter("asset_id % 7 = 0").union(fact_df).repartition(5)
        )
        == estimate
    )
