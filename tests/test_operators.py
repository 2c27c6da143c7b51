"""Test the distributed operators against brute-force Python reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from quotemill.operators import constraints, ranking, timeline
from quotemill.operators.graph import connected_components
from quotemill.operators.keyed import deduplicate_by_max
from quotemill.operators.records import decode_records, is_record_array
from quotemill.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup_join,
    salted_join,
)
from quotemill.schemas import BAR_RECORD
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    get_executed_plan,
    create_session_with_config,
)

with_few_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=[20, 10_000], ids=["one hot key", "no hot key"])
def timelines(spark, request):
    """Return a session, a DataFrame of points skewed toward key 0, and its sorted rows. About half the values are null."""
    rng = random.Random(7)
    minutes_by_key = {
        0: rng.sample(range(3000), 400),
        1: rng.sample(range(3000), 15),
        2: [5],
    }
    points = [
        (key, minute(m), rng.choice([None, rng.randrange(100)]))
        for key in minutes_by_key
        for m in minutes_by_key[key]
    ]
    session = create_session_with_config(spark, {HOT_KEY_ROWS_SETTING: request.param})
    return (
        session,
        session.createDataFrame(points, "key int, time timestamp, value int"),
        sorted(points),
    )


def minute(number):
    return at("03-09 00:00") + timedelta(minutes=number)


def generate_random_ranges(session):
    rng = random.Random(3)
    starts = [(rng.randrange(4), rng.randrange(-100, 3100)) for _ in range(150)] + [
        (2, 5)
    ] * 10
    ranges = [
        (key, minute(start), minute(start + rng.choice([-5, 0, 7, 2000])))
        for key, start in starts
    ]
    return (
        session.createDataFrame(
            ranges, "key int, range_from timestamp, range_to timestamp"
        ),
        ranges,
    )


def test_timeline_columns_span_slice_boundaries(timelines):
    _, points_df, rows = timelines
    result_df = timeline.with_timeline_columns(
        points_df,
        ["key"],
        ["time"],
        previous={"before": "value"},
        following={"after": "value"},
        running={"sum": "key"},
    )
    expected = []
    for key, time, value in rows:
        before = [v for k, t, v in rows if k == key and t < time and v is not None]
        after = [v for k, t, v in rows if k == key and t > time and v is not None]
        total = sum(k for k, t, _ in rows if k == key and t <= time)
        expected.append(
            (
                key,
                time,
                value,
                before[-1] if before else None,
                after[0] if after else None,
                total,
            )
        )
    assert_rows_equal(result_df, expected)


def test_burst_is_split_until_slices_fit_hot_key_threshold(spark):
    session = create_session_with_config(spark, {HOT_KEY_ROWS_SETTING: 100})
    burst = [minute(90) + timedelta(microseconds=200 * i) for i in range(1, 3000)]
    times = sorted([*burst, *map(minute, range(500))])
    df = session.createDataFrame(
        [(1, time, 1) for time in times], "key int, time timestamp, one int"
    )

    _, slices_df = timeline.assign_time_slices(
        df, ["key"], "time", find_hot_keys(df, ["key"])
    )
    assert slices_df.agg(F.max("count")).first()[0] <= 100
    result_df = timeline.with_timeline_columns(
        df, ["key"], ["time"], previous={"before": "time"}, running={"place": "one"}
    )
    assert_rows_equal(
        result_df.select("time", "before", "place"),
        zip(times, [None, *times], range(1, len(times) + 1)),
    )


def test_asof_join_matches_latest_point_at_or_before_timestamp(timelines):
    session, points_df, rows = timelines
    probes_df, ranges = generate_random_ranges(session)
    joined_df = timeline.asof_join(probes_df, points_df, ["key"], "range_from", "time")
    matched_df = joined_df.select("key", "range_from", "match.time")
    latest_times = [
        max((t for k, t, _ in rows if k == key and t <= time), default=None)
        for key, time, _ in ranges
    ]
    assert_rows_equal(
        matched_df,
        [(key, time, match) for (key, time, _), match in zip(ranges, latest_times)],
    )


@pytest.mark.parametrize(
    "broadcast_limit", [0, 100], ids=["all points shuffled", "points pruned"]
)
def test_range_bounds_are_inclusive(timelines, monkeypatch, broadcast_limit):
    monkeypatch.setattr(timeline, "MAX_BROADCAST_KEYS", broadcast_limit)
    session, points_df, rows = timelines
    ranges_df, ranges = generate_random_ranges(session)
    matches_per_range = [
        [(t, v) for k, t, v in rows if k == key and start <= t <= end]
        for key, start, end in ranges
    ]
    expected_pairs = [
        (*range_row, *point)
        for range_row, matches in zip(ranges, matches_per_range)
        for point in matches
    ]
    assert_rows_equal(
        timeline.RangeJoin(points_df, ["key"], "time").join(ranges_df), expected_pairs
    )
    expected_counts = [
        (*range_row, len(matches))
        for range_row, matches in zip(ranges, matches_per_range)
    ]
    assert_rows_equal(
        timeline.count_in_ranges(ranges_df, points_df, ["key"], "time"), expected_counts
    )


@with_few_examples
@given(
    st.lists(
        st.floats(allow_nan=False) | st.sampled_from([0.0, 1.0, 1.0001]),
        min_size=30,
        max_size=60,
    )
)
def test_running_totals_order_by_arbitrary_doubles(spark, values):
    rows = sorted((value, index) for index, value in enumerate(values))
    df = spark.createDataFrame(rows, "value double, n long").withColumn("group", lit(1))
    totals_df = ranking.with_running_totals(df, ["group"], "value", ["n"], ties=["n"])
    indices = [index for _, index in rows]
    assert_rows_equal(
        totals_df.select("n", "n_through"), zip(indices, accumulate(indices))
    )


def test_ties_share_rank_and_nulls_are_unranked(spark):
    values = [5.0, 5.0, -0.0, 0.0, -3.0, INF, None]
    df = spark.createDataFrame(
        [("g", value) for value in values], "group string, value double"
    )
    ranked_df = ranking.with_descending_rank(df, ["group"], "value", "rank")
    assert_rows_equal(ranked_df.drop("group"), zip(values, [2, 2, 4, 4, 6, 1, None]))


def test_global_row_number_is_consecutive_across_partitions(spark):
    session = create_session_with_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = ranking.with_global_row_number(
        session.range(5000).select((5000 - col("id")).alias("n")), ["n"]
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(numbered_df, [(n, n) for n in range(1, 5001)])


def test_deduplicate_by_max_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        (1, None, "a"),
        (1, -INF, "b"),
        (2, INF, "c"),
        (2, NAN, None),
        (3, 1.0, "e"),
        (3, 1.0, "f"),
    ]
    deduplicated_df = deduplicate_by_max(
        spark.createDataFrame(rows, "key int, size double, tag string"),
        ["key"],
        ["size"],
    )
    assert_rows_equal(deduplicated_df, [(1, -INF, "b"), (2, NAN, None), (3, 1.0, "f")])


def test_hot_keys_are_detected_by_row_share_not_absolute_count(spark):
    uniform_counts_df = spark.range(100).withColumn("count", lit(1_000_000))
    assert_rows_equal(find_hot_keys_from_counts(uniform_counts_df, ["id"]), [])
    assert_rows_equal(
        find_hot_keys_from_counts(
            uniform_counts_df.union(spark.sql("SELECT -1, 50000000")), ["id"]
        ),
        [(-1, True)],
    )


def test_lookup_join_splits_skewed_partition(spark):
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    ids_df = create_session_with_config(spark, skew_join_config).range(
        100_000, numPartitions=8
    )
    skewed_df = ids_df.withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    shuffle_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    skewed_df = (
        create_session_with_config(spark, shuffle_join_config)
        .range(100_000)
        .withColumn("key", least("id", lit(10_000)))
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").count(),
        ["key"],
        find_hot_keys(skewed_df, ["key"]),
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 250)),
        (301, 302),
        (302, 303),
        (303, 301),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (400, 400)], "a long, b long")
    )
    expected_components = [range(100), range(200, 251), range(301, 304)]
    assert_rows_equal(
        components_df,
        [
            (node, component[0])
            for component in expected_components
            for node in component[1:]
        ],
    )


def test_constraints_report_all_violating_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "b"), (3, None), (4, None)], "id int, kind string"
    )
    assert_rows_equal(
        constraints.find_rows_with_duplicate_keys(df, ["id"], ["kind"]),
        [(1, "a"), (1, "b"), (2, "b")],
    )
    violations = {
        "domain": constraints.find_invalid_values(df, "kind", ["b"]),
        "required": constraints.find_missing_values(df, ["id"]),
        "parent": constraints.find_orphans(df, spark.range(3), ["id"]),
    }
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce_constraints(violations)
    assert exc_info.value.counts == {"domain": 3, "parent": 2}


def test_is_record_array_accepts_only_json_arrays_of_objects(spark):
    valid = ["[]", " [\n{}\n] ", '[{"a": [1, {"b": "],["}]}, {"a": 1, "a": 2}]']
    # Synthetic payloads, intentionally malformed.
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{},]",
        "[{}, 7]",
        "[null]",
    ]
    invalid += [
        "[[]]",
        '[""]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"unused": "\\q}]',
        '"[]"',
        "[{}]]}",
    ]
    invalid += [
        '[{"id":"a"}]],"x":[',
        '[{}]],"x":[0',
        '[{}]],"closed":true} junk',
        '[{}],[{"unused":"t"}]]} junk',
    ]
    payloads_df = spark.createDataFrame(
        [(body,) for body in valid + invalid], "body string"
    )
    assert_rows_equal(
        payloads_df.filter(is_record_array("body")), [(body,) for body in valid]
    )


def test_decode_records_nulls_only_invalid_fields(spark):
    body = '[{"symbol": "\\u00dc", "datetime": 1704067200000, "close": {"a": 1}, "volume": "7.9"}, {"datetime": "1"}]'
    records_df = decode_records(
        spark.createDataFrame([(body,)], "body string"),
        "body",
        BAR_RECORD,
        epoch_millis=True,
    )
    expected = [(1, "Ü", at("01-01 00:00"), None, 7), (2, None, None, None, None)]
    assert_rows_equal(
        records_df.select("position", "symbol", "datetime", "close", "volume"), expected
    )
