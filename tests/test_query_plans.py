"""Properties of the physical plans that decide whether a job scales."""

import re
from collections import defaultdict
from functools import wraps

import pytest
from pyspark.sql import DataFrameWriter

from quotemill.jobs import get_all_jobs
from quotemill.plans.analytics.relative import prices_in_lead_coin
from quotemill.plans.analytics.risk import rolling_volatility
from quotemill.plans.serving.comparison import indexed_all_assets, indexed_comparison
from quotemill.plans.serving.movers import current_movers
from quotemill.plans.serving.requests import request_coverage
from quotemill.plans.serving.series import price_points
from quotemill.plans.warehouse.daily import daily_close
from quotemill.schemas import API_REQUESTS, ASSET_DIM, PRICE_FACT
from quotemill.sources.warehouse import STAR_SCHEMA, Warehouse
from quotemill.streaming.loads import stream_intraday_load
from tests.support import (
    append_parquet_file,
    at,
    list_active_data_files,
    get_executed_plan,
    requires_extra_arguments,
    create_session_with_config,
)

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if not requires_extra_arguments(job)
}

_RUN_CONFIG_KEY = "test.run"


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Run a job, and give the plans of its result and of all that it writes, checkpoints or collects on the way."""
    plans = defaultdict(list)

    def note(rows):
        plans[rows.sparkSession.conf.get(_RUN_CONFIG_KEY, None)].append(
            rows._jdf.queryExecution().simpleString()
        )

    def noting(action):
        @wraps(action)
        def note_and_run(target, *arguments, **options):
            note(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *arguments, **options)

        return note_and_run

    frame = type(spark.range(0))
    for owner, method in (
        (frame, "checkpoint"),
        (frame, "collect"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(owner, method, noting(getattr(owner, method)))

    def run(job, source):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
        note(
            job(
                create_session_with_config(
                    spark, {**settings, _RUN_CONFIG_KEY: job.__name__}
                ),
                source,
            )
        )
        return "\n".join(plans[job.__name__])

    return run


@pytest.mark.parametrize("name", JOBS)
def test_no_cross_join_row_udf_or_window_over_everything(
    small_sample, plans_of, side_by_side, name
):
    plan = side_by_side(lambda name: plans_of(JOBS[name], small_sample))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_the_daily_close_is_one_shuffle_without_a_sort(spark, sample):
    plan = get_executed_plan(daily_close(spark, sample))
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_analytics_read_only_the_measures_they_use(spark, sample):
    plan = get_executed_plan(rolling_volatility(spark, sample))
    assert (
        "ReadSchema: struct<asset_id:bigint,snapshot_ts:timestamp,return_24h:double>"
        in plan
    )


def test_movers_are_limited_before_their_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit \[asset_type.*Partial",
        get_executed_plan(current_movers(spark, sample)),
    )


def test_a_comparison_makes_one_range_join(small_sample, plans_of):
    assert (
        len(
            re.findall(
                r"SortMergeJoin \[asset_id#\w+, _cell",
                plans_of(indexed_comparison, small_sample),
            )
        )
        == 1
    )


def test_pricing_in_the_lead_coin_scans_the_fact_three_times(small_sample, plans_of):
    assert (
        len(
            re.findall(
                r"FileScan .*intraday_price_fact",
                plans_of(prices_in_lead_coin, small_sample),
            )
        )
        == 3
    )


def test_a_streamed_load_reads_its_deliveries_and_compares_its_names_once(
    small_sample, plans_of
):
    plans = plans_of(stream_intraday_load, small_sample)
    assert len(re.findall(r"FileScan .*streamed_deliveries", plans)) == 1
    (numbering,) = (
        plan
        for plan in plans.split("== Physical Plan ==")
        if "rangepartitioning" in plan
    )
    assert "Join" not in numbering


@pytest.mark.parametrize(
    ("job", "rows"), [(price_points, 1), (indexed_comparison, 1), (request_coverage, 2)]
)
def test_requests_do_not_open_the_days_between_them(
    spark, source, warehouse, job, rows
):
    append_parquet_file(source, ASSET_DIM, [(1, "stock", "A")])
    append_parquet_file(
        source, PRICE_FACT, [(1, at(f"03-0{day} 15:00"), 1.0) for day in (1, 4, 7)]
    )
    house = Warehouse(spark, warehouse, source=source, adopt=STAR_SCHEMA)
    for spec in STAR_SCHEMA:
        house.table(spec).create()
    asked = [
        (day, route, at(f"03-0{day} 00:00"), at(f"03-0{day} 23:00"))
        for day, route in ((1, "prices"), (7, "comparison"))
    ]
    append_parquet_file(
        warehouse,
        API_REQUESTS,
        [
            (day, end, route, "stock", "A", "A", start, end)
            for day, route, start, end in asked
        ],
    )
    # This damage is made up for the test: any read of the day would fail.
    (between,) = list_active_data_files(
        f"{warehouse}/intraday_price_fact.parquet/utc_date=2024-03-04"
    )
    between.write_text("not Parquet")
    assert len(job(spark, warehouse).collect()) == rows


def test_a_time_range_opens_only_its_days_of_a_warehouse(
    spark, small_sample, warehouse
):
    house = Warehouse(spark, warehouse, source=small_sample, adopt=STAR_SCHEMA)
    for spec in STAR_SCHEMA:
        house.table(spec).create()
    week = indexed_all_assets(spark, warehouse)
    days = set(re.findall(r"utc_date=([\d-]+)", " ".join(week.inputFiles())))
    assert days == {f"2024-03-{day:02}" for day in range(6, 14)}
    assert "GreaterThanOrEqual(snapshot_ts" in get_executed_plan(week)
