"""Exact row numbers, ranks and quantiles for groups too large to sort in a single task.

One asset class or day can hold a large share of a table, and a window partitioned by it would run in
a single task. These operators split each group into ordered buckets, process the buckets in parallel,
and add the cumulative offset of the preceding buckets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    least,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quotemill.functions import ColumnLike
from quotemill.functions.numbers import ceil_div
from quotemill.operators.skew import (
    broadcast_if_small,
    find_hot_keys_from_counts,
    lookup_join,
)
from quotemill.session import checkpointed
from quotemill.sources.scratch import Materializer

# Bounds on the natural logarithm of the magnitude of any non-zero double.
_LEAST_LOG, _GREATEST_LOG = -746.0, 710.0

# Keeps values in a bucket within 1.6% of each other, with fewer than 200,000 buckets per group.
_BUCKETS_PER_LOG_UNIT = 64


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], materialize: Materializer = checkpointed
) -> DataFrame:
    """Add a consecutive, 1-based row number across the whole table as ``position``.

    Range partition boundaries are sampled and can change on recomputation, so the sorted partitions are
    materialized before they are counted. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_id, _), start in zip(
        partition_stats, accumulate((size for *_, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = start - min_id
    offset = from_json(lit(str(offsets)), "array<long>")[col("_range")]
    return indexed.select(*df.columns, (col("_serial") + offset).alias("position"))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``weight_cols`` per group, in ascending order of numeric ``value_col``, then ``ties``.

    For each weight ``w``, adds ``w_through`` (the running total including the current row) and ``w_total``.
    The first column in ``ties`` must also be numeric; it is used to spread a hot value's rows across tasks.
    """
    bucket_keys = [*group_cols, "_bucket"]
    bucketed = df.withColumn("_bucket", _magnitude_bucket(col(value_col)))
    if ties:
        bucketed = _split_hot_values(bucketed, bucket_keys, value_col, ties[0])
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *bucket_keys,
            *(
                coalesce(F.sum(weight).over(preceding_window), lit(0)).alias(
                    f"_{weight}"
                )
                for weight in weight_cols
            ),
            *(
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weight_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(value_col, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns,
        *(
            (col(f"_{weight}") + F.sum(weight).over(running_window)).alias(
                f"{weight}_through"
            )
            for weight in weight_cols
        ),
        *(f"{weight}_total" for weight in weight_cols),
    )


def with_quantile_band(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_col: str,
    num_bands: int,
    *,
    sort_all: bool = True,
) -> DataFrame:
    """Add a 1-based ``band``: ``ceil(num_bands * i / n)`` for row i of a group's n, by ``value_col`` and ``tie_col``.

    The input is scanned several times, so checkpoint it first if it is expensive to compute. With
    ``sort_all=False``, only rows near a band boundary are shuffled and sorted. The bands are identical, but the
    row order differs, which can change the last bit of a downstream floating-point sum.
    """
    if num_bands < 1:
        raise ValueError("there must be at least one band")
    if not sort_all:
        return _assign_bands_by_bucket(df, group_cols, value_col, tie_col, num_bands)
    ranked = with_running_totals(
        df.withColumn("place", lit(1)), group_cols, value_col, ["place"], ties=[tie_col]
    )
    band = _band_for_rank(col("place_through"), col("place_total"), num_bands)
    return ranked.select(*df.columns, band.alias("band"))


def value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts with one row per group and distinct value, so ties cannot cause skew.

    ``copies`` is the value's row count, ``ranked_total`` is the number of non-null values in the group,
    and ``ranked_through`` is the number of those that are less than or equal to this value.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    non_null_count = when(col(value_col).isNotNull(), col("copies")).otherwise(0)
    return with_running_totals(
        counts.withColumn("ranked", non_null_count), group_cols, value_col, ["ranked"]
    ).drop("ranked")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate over a ``value_distribution`` group that selects the value at 1-based ascending ``rank``."""
    return F.min(when(col("ranked_through") >= rank, col(value_col)))


def with_descending_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a greater value. Null values get a null rank."""
    distribution = value_distribution(
        df.filter(col(value_col).isNotNull()), group_cols, value_col
    )
    ranks = distribution.select(
        *group_cols,
        value_col,
        (col("ranked_total") - col("ranked_through") + 1).alias(rank_col),
    )
    return lookup_join(df, ranks, [*group_cols, value_col], "left").select(
        *df.columns, rank_col
    )


def _assign_bands_by_bucket(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_col: str,
    num_bands: int,
) -> DataFrame:
    """Assign bands from bucket counts, ranking individual rows only in buckets that cross a band boundary."""
    bucketed = df.withColumn("_bucket", _magnitude_bucket(col(value_col)))
    spans = broadcast_if_small(_compute_band_spans(bucketed, group_cols, num_bands))
    with_spans = bucketed.join(spans, list(group_cols)).filter(
        "_bucket BETWEEN _first_bucket AND _last_bucket"
    )
    in_one_band = col("_first_band") == col("_last_band")
    single_band_rows = with_spans.filter(in_one_band).select(
        *df.columns, col("_first_band").alias("band")
    )

    boundary_rows = checkpointed(
        with_spans.filter(~in_one_band).select(*df.columns, "_before", "_total")
    )
    ranked = with_running_totals(
        boundary_rows.withColumn("place", lit(1)),
        [*group_cols, "_before"],
        value_col,
        ["place"],
        ties=[tie_col],
    )
    band = _band_for_rank(
        col("_before") + col("place_through"), col("_total"), num_bands
    )
    return single_band_rows.unionByName(ranked.select(*df.columns, band.alias("band")))


def _compute_band_spans(
    bucketed: DataFrame, group_cols: Sequence[str], num_bands: int
) -> DataFrame:
    """Merge each group's buckets into fewer than ``2 * num_bands`` spans.

    A span is either a run of buckets within one band or a single bucket that crosses a band boundary.
    ``_total`` is the group's row count, and ``_before`` is the number of rows in earlier spans.
    """
    group_window = Window.partitionBy(*group_cols)
    size = col("_size")
    offset = col("_before")
    total = col("_total")
    buckets = (
        bucketed.groupBy(*group_cols, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn("_before", F.sum(size).over(group_window.orderBy("_bucket")) - size)
        .withColumn("_total", F.sum(size).over(group_window))
    )
    first_band = _band_for_rank(offset + 1, total, num_bands)
    last_band = _band_for_rank(offset + size, total, num_bands)
    return buckets.groupBy(
        *group_cols,
        total,
        first_band.alias("_first_band"),
        last_band.alias("_last_band"),
    ).agg(
        F.min("_bucket").alias("_first_bucket"),
        F.max("_bucket").alias("_last_bucket"),
        F.min(offset).alias("_before"),
    )


def _band_for_rank(rank: Column, total: Column, num_bands: int) -> Column:
    return ceil_div(rank * num_bands, total).cast("int")


def _split_hot_values(
    bucketed: DataFrame, bucket_keys: Sequence[str], value_col: str, tie_col: str
) -> DataFrame:
    """Split each ``_bucket`` at its hot values and each hot value's rows by ``tie_col``, preserving bucket order."""
    counts = bucketed.groupBy(*bucket_keys, value_col).agg(
        count("*").alias("count"), F.min(tie_col).alias("_least")
    )
    split_point = struct(col(value_col).alias("value"), col("_least").alias("least"))
    hot_values = find_hot_keys_from_counts(counts, [*bucket_keys, value_col, "_least"])
    split_points = hot_values.groupBy(*bucket_keys).agg(
        collect_list(split_point).alias("_cuts")
    )

    num_splits_below = zeroifnull(
        array_size(F.filter("_cuts", lambda point: point["value"] < col(value_col)))
    )
    matching_split = get(
        F.filter("_cuts", lambda point: point["value"] == col(value_col)), 0
    )
    tie_bucket = _magnitude_bucket(
        col(tie_col).cast("double") - matching_split["least"] + 1
    )
    composite_bucket = array(
        *(part.cast("long") for part in (col("_bucket"), num_splits_below, tie_bucket))
    )
    return (
        bucketed.join(split_points, list(bucket_keys), "left")
        .withColumn("_bucket", composite_bucket)
        .drop("_cuts")
    )


def _magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value`` and independent of other rows."""
    magnitude = floor(
        (least(log(F.abs(value)), lit(_GREATEST_LOG)) - _LEAST_LOG)
        * _BUCKETS_PER_LOG_UNIT
    )
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
