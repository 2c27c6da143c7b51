"""Tables for the nine panels of the movers dashboard.

The panel functions take mover rows and the key columns that identify a list (``lists``), so the same
code builds both the live dashboard and the panels for every list in the cache log. Window partitions
stay small because a list is short and never larger than one payload.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_last,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    when,
)

from quotemill.jobs import job
from quotemill.operators.keyed import union_all
from quotemill.operators.records import decode_records
from quotemill.operators.reshape import select_and_rename, percent_of_total, pivot_sum
from quotemill.plans.serving.cache import cached_records, mover_writes
from quotemill.plans.serving.movers import current_movers
from quotemill.schemas import MOVER_RECORD
from quotemill.session import checkpointed, run_together
from quotemill.settings import ALL, ASSET_TYPES, CRYPTO, SCOPES, STOCK
from quotemill.sources.warehouse import Warehouse


@job
def movers_boards(spark: SparkSession, source: str) -> DataFrame:
    """Rank each cached mover list by descending return for its bar chart."""
    boards = board(read_cached_movers(spark, source, SCOPES), ["write_id"])
    return boards.select("write_id", "board_position", "scope", "symbol", "return_1d")


@job
def liquidity_momentum_map(spark: SparkSession, source: str) -> DataFrame:
    """Select the return and dollar volume of each mover in every cached crypto or stock list."""
    movers = read_cached_movers(spark, source, ASSET_TYPES)
    return movers.select(
        "write_id", "position", "scope", "symbol", "return_1d", "volume_usd"
    )


@job
def movers_volume_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute each symbol's dollar volume and share of the list total for every cached crypto or stock list."""
    weights = volume_weights(
        read_cached_movers(spark, source, ASSET_TYPES), ["write_id", "scope"]
    )
    return weights.select("write_id", "symbol", "scope", "volume_usd", "percent")


@job
def movers_type_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count movers by asset class in every cached combined list."""
    counts = type_breakdown(
        read_cached_movers(spark, source, [ALL]), ["write_id", "written_at"]
    )
    return counts.select("write_id", "asset_type", "written_at", "mover_count")


@job
def market_bias(spark: SparkSession, source: str) -> DataFrame:
    """Pivot gainer counts by asset class into one row per cached combined list; null for a class with no gainers."""
    movers = decode_records(mover_writes(spark, source, [ALL]), "payload", MOVER_RECORD)
    flagged = movers.withColumn("rising", when(col("return_1d") > 0, 1))
    pivoted = pivot_sum(
        flagged,
        ["write_id", "written_at", "well_formed"],
        "asset_type",
        ASSET_TYPES,
        "rising",
    )
    return pivoted.filter("well_formed").drop("well_formed")


@job
def movers_dashboard_refresh(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rank the current movers once, overwrite the nine panel tables, and return their rows in a common schema."""
    return write_panels(
        Warehouse(spark, warehouse), checkpointed(current_movers(spark, source))
    )


@job
def displayed_panels(spark: SparkSession, source: str) -> DataFrame:
    """Union the nine current panels using chart titles as column names. Columns that a panel lacks are null."""
    movers = checkpointed(current_movers(spark, source))

    def format_panel(panel: Panel) -> DataFrame:
        formatted = format_for_display(panel.build(movers), panel.name, panel.scope)
        return formatted.select(
            lit(panel.name).alias("panel"), lit(panel.scope).alias("scope"), "*"
        )

    return union_all(map(format_panel, PANELS))


@job
def volume_pies(spark: SparkSession, source: str) -> DataFrame:
    """Return one pie chart row per asset class, mapping current movers' symbols to dollar volume and percentage."""
    weights = volume_weights(current_movers(spark, source).filter(col("scope") != ALL))
    map_entries = {
        name: sort_array(collect_list(struct("symbol", name)))
        for name in ("volume_usd", "percent")
    }
    return weights.groupBy("scope").agg(
        *(
            map_from_entries(entries).alias(name)
            for name, entries in map_entries.items()
        )
    )


def write_panels(wh: Warehouse, movers: DataFrame) -> DataFrame:
    """Overwrite the nine panel tables from the three ranked lists, and return their rows in a common schema."""

    def write_panel(panel: Panel) -> DataFrame:
        panel_df = panel.build(movers.filter(col("scope") == panel.scope))
        return wh.store(f"panel_{panel.name}_{panel.scope}", panel_df).select(
            lit(panel.name).alias("panel"),
            "scope",
            "asset_type",
            col(panel.label).alias("label"),
            col(panel.value).cast("double").alias("value"),
            (col(panel.detail) if panel.detail else lit(None))
            .cast("double")
            .alias("detail"),
        )

    return union_all(
        run_together(wh.spark, *(partial(write_panel, panel) for panel in PANELS))
    )


def board(movers: DataFrame, lists: Sequence[str] = ("scope",)) -> DataFrame:
    """Add ``board_position``, ordered by descending signed return: gainers, then losers, then nulls."""
    order_by = [
        desc_nulls_last("return_1d"),
        asc_nulls_last("asset_type"),
        asc_nulls_last("symbol"),
    ]
    return movers.withColumn(
        "board_position",
        row_number().over(Window.partitionBy(*lists).orderBy(*order_by)),
    )


def liquidity_points(movers: DataFrame) -> DataFrame:
    """Select return and dollar volume for the scatter plot, without fitting or scaling."""
    return movers.select("scope", "asset_type", "symbol", "return_1d", "volume_usd")


def volume_weights(
    movers: DataFrame, lists: Sequence[str] = ("scope", "asset_type")
) -> DataFrame:
    """Compute each symbol's dollar volume and its ``percent`` of the list total (not of the whole market)."""
    valid_movers = movers.filter(col("symbol").isNotNull()).repartition(*lists)
    volumes = valid_movers.groupBy(*lists, "symbol").agg(
        F.sum("volume_usd").alias("volume_usd")
    )
    return volumes.withColumn("percent", percent_of_total("volume_usd", lists))


def type_breakdown(movers: DataFrame, lists: Sequence[str] = ("scope",)) -> DataFrame:
    """Compute ``mover_count`` per asset class. Classes with no movers are omitted."""
    valid_movers = movers.filter(col("asset_type").isNotNull())
    return valid_movers.groupBy(*lists, "asset_type").agg(
        count("*").alias("mover_count")
    )


def rising_breakdown(movers: DataFrame) -> DataFrame:
    """Apply ``type_breakdown`` to the movers with a positive return."""
    return type_breakdown(movers.filter(col("return_1d") > 0))


@dataclass(frozen=True)
class Panel:
    """A chart definition: the function that builds its table, the columns it plots and their display titles."""

    name: str
    scope: str
    build: Callable[[DataFrame], DataFrame]
    label: str
    value: str
    detail: str | None
    titles: Mapping[str, str]


def _make_board_panel(scope: str, symbol_title: str) -> Panel:
    titles = {"symbol": symbol_title, "return_1d": "Return (24h)"}
    return Panel("board", scope, board, "symbol", "return_1d", "board_position", titles)


# Display titles for the chart columns.
_LIQUIDITY_TITLES = {
    "symbol": "Symbol",
    "return_1d": "Return(24h)",
    "volume_usd": "Volume",
}
_WEIGHT_TITLES = {"symbol": "Symbol", "volume_usd": "Volume", "percent": "Percent"}
_COUNT_TITLES = {"asset_type": "Type", "mover_count": "Count"}

PANELS = (
    _make_board_panel(CRYPTO, "Coin"),
    _make_board_panel(STOCK, "Stock"),
    _make_board_panel(ALL, "Symbol"),
    Panel(
        "liquidity",
        CRYPTO,
        liquidity_points,
        "symbol",
        "return_1d",
        "volume_usd",
        _LIQUIDITY_TITLES,
    ),
    Panel(
        "liquidity",
        STOCK,
        liquidity_points,
        "symbol",
        "return_1d",
        "volume_usd",
        _LIQUIDITY_TITLES,
    ),
    Panel(
        "weights",
        CRYPTO,
        volume_weights,
        "symbol",
        "volume_usd",
        "percent",
        _WEIGHT_TITLES,
    ),
    Panel(
        "weights",
        STOCK,
        volume_weights,
        "symbol",
        "volume_usd",
        "percent",
        _WEIGHT_TITLES,
    ),
    Panel(
        "breakdown",
        ALL,
        type_breakdown,
        "asset_type",
        "mover_count",
        None,
        _COUNT_TITLES,
    ),
    Panel(
        "bias", ALL, rising_breakdown, "asset_type", "mover_count", None, _COUNT_TITLES
    ),
)


def format_for_display(df: DataFrame, name: str, scope: str) -> DataFrame:
    """Sort the panel rows of one live or cached list in chart order and rename the columns to their display titles."""
    panel = next(
        (panel for panel in PANELS if (panel.name, panel.scope) == (name, scope)), None
    )
    if panel is None:
        raise ValueError(f"the dashboard has no {name!r} panel for the scope {scope!r}")
    if "scope" in df.columns:
        df = df.filter(col("scope") == scope)
    return select_and_rename(
        df.orderBy("board_position" if panel.build is board else panel.label),
        panel.titles,
    )


def read_cached_movers(
    spark: SparkSession, source: str, scopes: Sequence[str]
) -> DataFrame:
    """Read the records of every well-formed cached list in ``scopes``, with ``write_id``, ``scope`` and ``position``."""
    return cached_records(mover_writes(spark, source, scopes), MOVER_RECORD)
