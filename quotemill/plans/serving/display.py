"""Display-formatted dashboard tables for every cached mover list.

A display table has the list's ``write_id`` and a 1-based ``line``. Its other columns are named after the
chart's headings. When the headings come from the data, such as the symbols in a pie chart, each list has one
row whose ``cells`` column maps headings to values. Every window and map is scoped to a single list.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_entries,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
)

from quotemill.jobs import job
from quotemill.operators.keyed import union_all
from quotemill.operators.reshape import select_and_rename
from quotemill.plans.serving.dashboard import (
    PANELS,
    Panel,
    board,
    read_cached_movers,
    type_breakdown,
    volume_weights,
)
from quotemill.session import cached, run_together
from quotemill.settings import SCOPES
from quotemill.sources.warehouse import Warehouse

_LIST_KEY = ["write_id"]
_DISPLAY_COLUMNS = (
    "write_id",
    "scope",
    "position",
    "asset_type",
    "symbol",
    "return_1d",
    "volume_usd",
)


@job
def dashboard_as_displayed(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the nine panels for all cached lists to ``display_<panel>_<scope>``, and return one row per cell.

    Text cells populate ``label`` and numeric cells populate ``value``. Null cells and duplicate records are kept.
    """
    wh = Warehouse(spark, warehouse)

    def write_display_table(movers: DataFrame, panel: Panel) -> DataFrame:
        return unpivot_to_cells(
            wh.store(
                f"display_{panel.name}_{panel.scope}",
                build_display_table(movers, panel),
            ),
            panel,
        )

    with cached(
        read_cached_movers(spark, source, SCOPES).select(*_DISPLAY_COLUMNS)
    ) as movers:
        return union_all(
            run_together(
                spark,
                *(partial(write_display_table, movers, panel) for panel in PANELS),
            )
        )


def build_display_table(movers: DataFrame, panel: Panel) -> DataFrame:
    """Build the panel's table, with headings and line numbers, for each list in ``movers`` that matches its scope."""
    return _LAYOUTS[panel.name](movers.filter(col("scope") == panel.scope), panel)


def unpivot_to_cells(table: DataFrame, panel: Panel) -> DataFrame:
    """Unpivot a display table to one row per cell, using a schema common to all panels."""

    def make_cell(
        heading: Column, label: Column | None = None, value: Column | None = None
    ) -> Column:
        return struct(
            heading.alias("heading"),
            lit(panel.scope).alias("scope"),
            lit(label).cast("string").alias("label"),
            lit(value).cast("double").alias("value"),
        )

    def column_to_cell(name: str, title: str) -> Column:
        return (
            make_cell(lit(title), label=table[title])
            if name == panel.label
            else make_cell(lit(title), value=table[title])
        )

    if "cells" in table.columns:
        cells = transform(
            map_entries("cells"),
            lambda entry: make_cell(entry["key"], value=entry["value"]),
        )
    else:
        cells = array(
            *(column_to_cell(name, title) for name, title in panel.titles.items())
        )
    return table.select(
        "write_id", lit(panel.name).alias("panel"), "line", inline(cells)
    )


def _layout_board(movers: DataFrame, panel: Panel) -> DataFrame:
    return _format_as_rows(board(movers, _LIST_KEY), col("board_position"), panel)


def _layout_liquidity(movers: DataFrame, panel: Panel) -> DataFrame:
    return _format_as_rows(movers, col("position"), panel)


def _layout_volume_weights(movers: DataFrame, panel: Panel) -> DataFrame:
    return _pivot_to_single_row(volume_weights(movers, _LIST_KEY), panel)


def _layout_type_counts(movers: DataFrame, panel: Panel) -> DataFrame:
    grouped = (
        movers.filter(col("asset_type").isNotNull())
        .repartition(*_LIST_KEY)
        .groupBy(*_LIST_KEY, "asset_type")
    )
    counts = grouped.agg(
        count("*").alias("mover_count"), F.min("position").alias("first_position")
    )
    return _format_as_rows(
        counts,
        row_number().over(Window.partitionBy(*_LIST_KEY).orderBy("first_position")),
        panel,
    )


def _layout_gainers_by_type(movers: DataFrame, panel: Panel) -> DataFrame:
    return _pivot_to_single_row(
        type_breakdown(
            movers.filter(col("return_1d") > 0).repartition(*_LIST_KEY), _LIST_KEY
        ),
        panel,
    )


def _format_as_rows(df: DataFrame, line_number: Column, panel: Panel) -> DataFrame:
    return select_and_rename(
        df.withColumn("line", line_number),
        {"write_id": "write_id", "line": "line", **panel.titles},
    )


def _pivot_to_single_row(df: DataFrame, panel: Panel) -> DataFrame:
    cells = map_from_entries(sort_array(collect_list(struct(panel.label, panel.value))))
    return df.groupBy(*_LIST_KEY).agg(lit(1).alias("line"), cells.alias("cells"))


_LAYOUTS = {
    "board": _layout_board,
    "liquidity": _layout_liquidity,
    "weights": _layout_volume_weights,
    "breakdown": _layout_type_counts,
    "bias": _layout_gainers_by_type,
}
