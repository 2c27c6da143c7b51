"""Order-dependent operations per key: lag and lead values, as-of joins and range joins.

One key may hold a third of a table, so a plain window partitioned by key would suffer from skew. These
operators count rows per key first and split hot keys into time slices that are processed in parallel.
Values that cross a slice boundary come from a summary with one row per slice. Results are the
same whether or not a key is split. Keys and timestamps must not be null.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from quotemill.functions.aggregates import first_not_null, last_not_null
from quotemill.functions.instants import DAY, HOUR, floor_time, interval_index
from quotemill.operators.keyed import union_all
from quotemill.operators.skew import (
    MAX_BROADCAST_KEYS,
    get_hot_key_thresholds,
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup_join,
)
from quotemill.session import checkpointed

# A hot key is split into hourly slices. A slice that is still hot is split again by the next width, and so on.
SLICE_WIDTHS = [timedelta(seconds=seconds) for seconds in (3600, 60, 1, 0.01)]

# Only slices above this share of the hot rows are split again, which bounds the number of slices per key.
_MIN_RESLICE_SHARE = 1e-4


def with_timeline_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, whose first column is a timestamp.

    Each mapping is from output column to input column. ``previous`` and ``following`` give the nearest
    non-null value before and after the row, at any distance; ``running`` gives the cumulative sum
    including the row. Pass ``hot`` when ``find_hot_keys`` is cheaper to run on an upstream table.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    slice_keys = [*keys, "_slice"]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    agg_exprs = [
        *(
            last_not_null(input_col, sort_key).alias(name)
            for name, input_col in previous.items()
        ),
        *(
            first_not_null(input_col, sort_key).alias(name)
            for name, input_col in following.items()
        ),
        *(F.sum(input_col).alias(name) for name, input_col in running.items()),
    ]
    sliced_df, summary_df = assign_time_slices(
        df, keys, order[0], find_hot_keys(df, keys) if hot is None else hot, agg_exprs
    )

    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_values = struct(
        *(_nearest("lag", name, cross_slice_window).alias(name) for name in previous),
        *(_nearest("lead", name, cross_slice_window).alias(name) for name in following),
        *(_running_sum(name, cross_slice_window, -1).alias(name) for name in running),
    )
    boundary_df = summary_df.select(*slice_keys, cross_slice_values.alias("_border"))

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    boundary = col("_border")
    return sliced_df.join(boundary_df, slice_keys, "left").select(
        *df.columns,
        *(
            coalesce(_nearest("lag", input_col, slice_window), boundary[name]).alias(
                name
            )
            for name, input_col in previous.items()
        ),
        *(
            coalesce(_nearest("lead", input_col, slice_window), boundary[name]).alias(
                name
            )
            for name, input_col in following.items()
        ),
        *(
            (
                _running_sum(input_col, slice_window, 0) + zeroifnull(boundary[name])
            ).alias(name)
            for name, input_col in running.items()
        ),
    )


def assign_time_slices(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    hot: DataFrame,
    agg_exprs: Sequence[Column] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with each row's slice start in ``_slice``, and ``agg_exprs`` computed per slice of each hot key.

    A key that is not hot forms a single slice.
    """
    slice_keys = [*keys, "_slice"]

    def split_hot_slices(
        sliced_df: DataFrame, hot_slices_df: DataFrame, width: timedelta
    ) -> DataFrame:
        flagged_df = sliced_df.join(
            hot_slices_df, hot_slices_df.drop("_hot").columns, "left"
        )
        slice_start = when(col("_hot"), floor_time(time, width)).otherwise(
            col("_slice")
        )
        return flagged_df.withColumn("_slice", slice_start).drop("_hot")

    def summarize_slices(sliced_df: DataFrame) -> DataFrame:
        return sliced_df.groupBy(*slice_keys).agg(count("*").alias("count"), *agg_exprs)

    # Safe to broadcast: a hot key must hold a minimum share of the rows, which bounds the number of hot keys.
    hot_slices_df = broadcast(checkpointed(hot))
    all_rows_df = df.withColumn("_slice", timestamp_seconds(lit(0)))
    hot_rows_df = all_rows_df.join(hot_slices_df, list(keys), "left_semi")
    summary_df = summarize_slices(all_rows_df.limit(0))
    for width in SLICE_WIDTHS:
        if hot_slices_df.isEmpty():
            break
        all_rows_df = split_hot_slices(all_rows_df, hot_slices_df, width)
        hot_rows_df = split_hot_slices(hot_rows_df, hot_slices_df, width)
        summary_df = checkpointed(summarize_slices(hot_rows_df))
        hot_slices_df = find_hot_keys_from_counts(
            summary_df, slice_keys, _MIN_RESLICE_SHARE
        )
    return all_rows_df, summary_df


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right row is returned in the struct ``match``, which is null if there is none. Ties between right
    rows are broken by their other columns. Both sides are unioned and sorted, so no candidate pairs are
    generated. Deduplicate ``left_df`` first if many of its rows may share a key and timestamp.
    """
    right_struct = struct(
        right_time,
        *(name for name in right_df.columns if name not in (*keys, right_time)),
    )
    events_df = union_all(
        [
            left_df.withColumns({"_at": col(left_time), "_probe": lit(True)}),
            right_df.select(
                *keys,
                col(right_time).alias("_at"),
                lit(False).alias("_probe"),
                right_struct.alias("_point"),
            ),
        ]
    )
    matched_df = with_timeline_columns(
        events_df,
        keys,
        ["_at", "_probe", "_point"],
        previous={"match": "_point"},
        hot=hot,
    )
    return matched_df.filter("_probe").select(*left_df.columns, "match")


class RangeJoin:
    """Binned range join between time ranges and points with the same key.

    The join key includes a time bin (``_cell``): the day, or the hour for a hot key. A range is therefore
    compared only with points in the bins it overlaps, and a hot key is spread across many tasks.
    ``extents`` holds each key's ``count`` of points and their ``first_time`` and ``last_time``.
    """

    def __init__(self, points_df: DataFrame, keys: Sequence[str], time: str):
        self._keys, self._time = list(keys), col(time)
        extent_aggs = (
            count("*").alias("count"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )
        self.extents = checkpointed(points_df.groupBy(*keys).agg(*extent_aggs))
        self._point_count, max_key_count = (
            self.extents.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        min_rows, min_share = get_hot_key_thresholds(points_df.sparkSession)
        # If no key is hot, the literal false filter lets the optimizer eliminate the joins with this DataFrame.
        self._hot = find_hot_keys_from_counts(self.extents, keys).filter(
            lit(max_key_count > max(min_rows, min_share * self._point_count))
        )
        flagged_df = points_df.join(self._hot, self._keys, "left")
        self._points = flagged_df.select(
            *points_df.columns, _cell(self._time).alias("_cell")
        )

    def join(self, ranges: DataFrame) -> DataFrame:
        """Return one row per range and point between its ``range_from`` and ``range_to``, inclusive."""
        start = greatest("range_from", "first_time")
        end = least("range_to", "last_time")
        cells = (
            lookup_join(ranges, self.extents, self._keys)
            .filter(start <= end)
            .join(self._hot, self._keys, "left")
            .select(
                *ranges.columns,
                explode(sequence(_cell(start), _cell(end))).alias("_cell"),
            )
        )
        # Size estimates ignore the explode above, so the hint keeps Spark from broadcasting its output.
        candidates_df = cells.hint("merge").join(
            self._points_in(cells), [*self._keys, "_cell"]
        )
        return candidates_df.filter(
            self._time.between(col("range_from"), col("range_to"))
        ).drop("_cell")

    def _points_in(self, cells: DataFrame) -> DataFrame:
        """Return the points to shuffle, pruning a large input to ``cells`` if those are few enough to broadcast."""
        distinct_cells_df = cells.select(*self._keys, "_cell").distinct()
        if (
            self._point_count <= MAX_BROADCAST_KEYS
            or distinct_cells_df.count() > MAX_BROADCAST_KEYS
        ):
            return self._points
        return self._points.join(
            broadcast(distinct_cells_df), distinct_cells_df.columns, "left_semi"
        )


def count_in_ranges(
    ranges: DataFrame, points_df: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Add ``points``, the number of the key's points between ``range_from`` and ``range_to``, inclusive.

    It is the difference of a running count at the two endpoints, so wide ranges cost no more than narrow ones.
    """
    range_keys = [*keys, "range_from", "range_to"]
    endpoints = array(
        struct(col("range_from").alias("_at"), lit(-1).alias("_side")),
        struct(col("range_to").alias("_at"), lit(1).alias("_side")),
    )
    valid_ranges_df = (
        ranges.filter(col("range_from") <= col("range_to"))
        .select(*range_keys)
        .distinct()
    )
    events_df = union_all(
        [
            valid_ranges_df.select(
                *range_keys, inline(endpoints), lit(0).alias("_weight")
            ),
            points_df.select(
                *keys,
                col(time).alias("_at"),
                lit(0).alias("_side"),
                lit(1).alias("_weight"),
            ),
        ]
    )
    counts_df = (
        with_timeline_columns(
            events_df, keys, ["_at", "_side"], running={"_seen": "_weight"}
        )
        .filter(col("_side") != 0)
        .groupBy(*range_keys)
        .agg(F.sum(col("_side") * col("_seen")).alias("points"))
    )
    return lookup_join(ranges, counts_df, range_keys, "left").select(
        *ranges.columns, zeroifnull("points").alias("points")
    )


def _cell(time: Column) -> Column:
    return when(col("_hot"), interval_index(time, HOUR)).otherwise(
        interval_index(time, DAY)
    )


def _nearest(function_name: str, name: str, window: WindowSpec) -> Column:
    """Apply ``lag`` or ``lead`` with ``IGNORE NULLS``, which only their SQL form supports."""
    return expr(f"{function_name}(`{name}`) IGNORE NULLS").over(window)


def _running_sum(name: str, window: WindowSpec, frame_end: int) -> Column:
    return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, frame_end))
