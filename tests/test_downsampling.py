from datetime import timedelta

import pytest

from quotemill.plans.serving.series import chart_downsample, downsample_m4
from quotemill.schemas import PRICE_FACT
from tests.support import (
    INF,
    NAN,
    append_parquet_file,
    assert_rows_equal,
    at,
    shuffled_bytes,
)

START = at("01-05 06:00")


def timestamp_at_minute(minute):
    return START + timedelta(minutes=minute)


def test_keeps_first_last_and_earliest_min_max_per_bucket(spark, source):
    closes = {
        0: NAN,
        1: 2.0,
        2: 9.0,
        3: -1.0,
        4: 9.0,
        5: -1.0,
        6: 3.0,
        7: INF,
        8: None,
        360: 4.0,
    }
    append_parquet_file(
        source,
        PRICE_FACT,
        [
            (1, timestamp_at_minute(minute), closes[minute])
            for minute in reversed(closes)
        ],
    )
    expected_first_bucket = [
        (1, timestamp_at_minute(minute), START, closes[minute])
        for minute in (1, 2, 3, 6)
    ]
    assert_rows_equal(
        chart_downsample(spark, source),
        [
            *expected_first_bucket,
            (1, timestamp_at_minute(360), timestamp_at_minute(360), 4.0),
        ],
    )


def test_removes_duplicates_and_buckets_null_keys_separately(spark, source):
    null_ts_rows = [(1, None, close) for close in (1.0, 2.0, 3.0)]
    append_parquet_file(
        source,
        PRICE_FACT,
        [(1, START, 5.0), (1, START, 5.0), (None, START, 6.0), *null_ts_rows],
    )
    expected_null_ts_rows = [(1, None, None, close) for close in (None, 1.0, 3.0)]
    assert_rows_equal(
        chart_downsample(spark, source),
        [(1, START, START, 5.0), (None, START, START, 6.0), *expected_null_ts_rows],
    )


def test_empty_input_returns_no_rows(spark, source):
    append_parquet_file(source, PRICE_FACT)
    assert_rows_equal(chart_downsample(spark, source), [])


@pytest.mark.parametrize("snapshots", [1, 200])
def test_shuffle_size_per_bucket_is_bounded_regardless_of_snapshot_count(
    spark, snapshots
):
    num_assets = 50
    fact_df = spark.range(0, num_assets * snapshots, numPartitions=2).selectExpr(
        f"id DIV {snapshots} AS asset_id",
        "timestamp_seconds(id) AS snapshot_ts",
        "sin(id) AS close_price",
    )
    downsampled_df = downsample_m4(fact_df, timedelta(hours=6))
    downsampled_df.collect()
    assert 0 < shuffled_bytes(downsampled_df) <= 136 * num_assets
