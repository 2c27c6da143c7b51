"""The daily price fact table, which is the input to nearly all analytics.

Its grain is one row per asset and day, so an asset's row count is bounded by the number of days,
regardless of quote frequency. Windows partitioned by asset are therefore safe on daily rows, unlike
on intraday snapshots, where they are prone to skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from quotemill.functions import ColumnLike
from quotemill.functions.instants import utc_date
from quotemill.functions.numbers import is_finite, is_positive
from quotemill.jobs import job
from quotemill.plans.warehouse.assets import with_asset_columns
from quotemill.schemas import (
    ASSET_DIM,
    DATE,
    MEASURES,
    PRICE_FACT,
    TEXT,
    TableSpec,
    columns,
)
from quotemill.sources.inputs import open_table, read_table
from quotemill.sources.table import Table
from quotemill.sources.warehouse import Warehouse

DAILY_VIEW = "daily_price_fact"
DAILY_MEASURES = ("close_price", "volume", "volume_usd", "return_1d")
ASSET_DAY_KEY = ("asset_id", "price_date")
CLASS_DAY_KEY = ("asset_type", "price_date")

MATERIALIZED_CLOSES = PRICE_FACT.extended(
    columns(price_date=DATE), name="closing_snapshots"
)
MATERIALIZED_CLOSE_VERSIONS = TableSpec(
    "closing_snapshot_versions", columns(price_date=DATE, fact_version=TEXT)
)

# SQL equivalent of ``compute_daily_prices``, used to define the catalog view.
DAILY_VIEW_QUERY = """
    SELECT asset_id, price_date,
           max_by(close_price, snapshot_ts) AS close_price,
           max_by(volume, snapshot_ts) AS volume,
           max_by(volume_usd, snapshot_ts) AS volume_usd,
           max_by(return_24h, snapshot_ts) AS return_1d
    FROM (SELECT *, date_from_unix_date(int(floor(unix_seconds(snapshot_ts) / 86400))) AS price_date FROM {fact})
    GROUP BY asset_id, price_date
"""


@job
def daily_close(spark: SparkSession, source: str) -> DataFrame:
    """Return the last snapshot per asset and UTC day, and register it as the temp view ``daily_price_fact``."""
    daily = read_daily(spark, source)
    daily.createOrReplaceTempView(DAILY_VIEW)
    return daily


@job
def store_daily_prices(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Materialize daily closes for the days that changed since the last run, and return all daily prices.

    Jobs that read this warehouse then skip the intraday rows for those days. If a later load rewrites a day,
    it is recomputed on read until materialized again, so a delayed run affects performance but not correctness.
    """
    wh = Warehouse(spark, warehouse, source=source, adopt=[PRICE_FACT])
    fact = wh.table(PRICE_FACT)
    fact.create()
    versions = fact.versions()
    stale_days = versions.keys() - _get_up_to_date_days(fact)
    wh.table(MATERIALIZED_CLOSES).rewrite_days(
        lambda _: closing_snapshots(fact.read(stale_days)), stale_days
    )
    wh.table(MATERIALIZED_CLOSE_VERSIONS).replace(
        spark.createDataFrame(
            list(versions.items()), MATERIALIZED_CLOSE_VERSIONS.schema
        )
    )
    return read_daily(spark, wh.root.path)


def read_daily(spark: SparkSession, source: str, *asset_columns: str) -> DataFrame:
    """Read daily prices from ``source``, adding any ``asset_columns`` from the asset dimension."""
    fact = open_table(spark, source, PRICE_FACT)
    if materialized_days := _get_up_to_date_days(fact):
        computed = compute_daily_prices(fact.read(fact.days() - materialized_days))
        daily = _to_daily_schema(
            open_table(spark, source, MATERIALIZED_CLOSES).read(materialized_days)
        ).unionByName(computed)
    else:
        daily = compute_daily_prices(fact.read())
    return (
        with_asset_columns(daily, read_table(spark, source, ASSET_DIM), *asset_columns)
        if asset_columns
        else daily
    )


def compute_daily_prices(fact: DataFrame) -> DataFrame:
    """Return each asset's last snapshot per day, valid or not. Measures are point-in-time and are never summed."""
    return _to_daily_schema(closing_snapshots(fact))


def closing_snapshots(fact: DataFrame) -> DataFrame:
    """Return the last snapshot per asset and UTC date, with the date as ``price_date``."""
    return get_last_snapshots(
        fact, ["asset_id", utc_date("snapshot_ts").alias("price_date")]
    )


def get_last_snapshots(
    fact: DataFrame, group_by: Sequence[ColumnLike], *aggregates: Column
) -> DataFrame:
    """Return the latest snapshot for each group of an asset's rows, plus any additional ``aggregates``.

    Timestamps are unique per asset, so every ``max_by`` selects from the same row. Unlike a struct
    aggregate or a window, this needs no sort and lets Spark prune unused measures from the scan.
    """
    measures = (max_by(name, "snapshot_ts").alias(name) for name in MEASURES)
    return fact.groupBy(*group_by).agg(
        F.max("snapshot_ts").alias("snapshot_ts"), *measures, *aggregates
    )


def filter_valid_closes(daily: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive close price."""
    return daily.filter(is_positive("close_price"))


def filter_valid_returns(daily: DataFrame) -> DataFrame:
    """Keep rows with a finite return. Returns come from the feed and are never recomputed from prices."""
    return daily.filter(is_finite("return_1d"))


def filter_valid_turnover(daily: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive dollar volume."""
    return daily.filter(is_positive("volume_usd"))


def asset_date_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by date."""
    return Window.partitionBy("asset_id").orderBy("price_date")


def class_date_window() -> WindowSpec:
    """Return a window partitioned by asset type and ordered by date, for data already aggregated to that grain."""
    return Window.partitionBy("asset_type").orderBy("price_date")


def _to_daily_schema(closes: DataFrame) -> DataFrame:
    return closes.withColumnRenamed("return_24h", "return_1d").select(
        *ASSET_DAY_KEY, *DAILY_MEASURES
    )


def _get_up_to_date_days(fact: Table) -> set[date]:
    """Return the days whose materialized closes match the current version of the fact partition."""
    versions_table = Table(fact.root, MATERIALIZED_CLOSE_VERSIONS)
    if not versions_table.exists():
        return set()
    return {
        day
        for day, _ in fact.versions().items()
        & dict(versions_table.read().collect()).items()
    }
