"""Return correlations between assets that users view on the same comparison chart."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from quotemill.jobs import job
from quotemill.operators.skew import lookup_join, repartition_for_parallelism
from quotemill.plans.models.series import (
    centre_rows,
    to_return_matrix,
    build_return_series,
)
from quotemill.plans.serving.requests import (
    COMPARISON_ROUTE,
    resolve_requested_assets,
    read_request_tables,
)
from quotemill.plans.warehouse.daily import read_daily
from quotemill.session import checkpointed

_PAIR_KEY = ("asset_id_a", "asset_id_b")
_LEFT_IDS_PER_TASK = 64


@job
def comparison_correlations(
    spark: SparkSession, source: str, *, min_days: int = 10
) -> DataFrame:
    """Correlate the daily returns of each pair of assets that appear in the same request."""
    requests, assets, _ = read_request_tables(spark, source, COMPARISON_ROUTE)
    pairs = count_compared_pairs(resolve_requested_assets(requests, assets))
    return correlate_pairs(
        pairs,
        checkpointed(build_return_series(read_daily(spark, source), min_days=1)),
        min_days,
    )


def count_compared_pairs(requested_assets: DataFrame) -> DataFrame:
    """Count the ``requests`` in which each pair of assets co-occurs.

    List length is bounded only by user input. Identical lists are aggregated first so each is exploded
    only once, and long lists are split across tasks in chunks of left-side IDs.
    """
    id_lists = requested_assets.groupBy("request_id").agg(
        sort_array(collect_list("asset_id")).alias("ids")
    )
    distinct_lists = id_lists.groupBy("ids").agg(count("*").alias("requests"))
    return (
        explode_pairs(distinct_lists)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("requests").alias("requests"))
    )


def explode_pairs(id_lists: DataFrame) -> DataFrame:
    """Explode each ``ids`` array into one row per unordered pair."""
    chunk_starts = explode(sequence(lit(1), size("ids"), lit(_LEFT_IDS_PER_TASK)))
    suffixes = id_lists.withColumn("start", chunk_starts).withColumn(
        "ids", F.slice("ids", col("start"), size("ids"))
    )
    left_ids = posexplode(F.slice("ids", 1, _LEFT_IDS_PER_TASK)).alias(
        "index", "asset_id_a"
    )
    right_ids = explode(F.slice("ids", col("index") + 2, size("ids")))
    return (
        repartition_for_parallelism(suffixes, ["ids"])
        .select("*", left_ids)
        .withColumn("asset_id_b", right_ids)
        .drop("ids", "start", "index")
    )


def correlate_pairs(pairs: DataFrame, series: DataFrame, min_days: int) -> DataFrame:
    """Add each pair's ``common_days`` and, if there are at least ``min_days``, its Pearson ``correlation``.

    Each pair is joined to two packed series, so the joins shuffle one row per pair rather than per pair and day.
    """
    joined = pairs
    for side, join_key in zip("ab", _PAIR_KEY):
        packed_series = series.select(
            col("asset_id").alias(join_key), struct("days", "returns").alias(side)
        )
        joined = lookup_join(joined, packed_series, [join_key], "left")
    schema = f"{pairs.schema.toDDL()}, common_days BIGINT, correlation DOUBLE"
    return joined.select(*pairs.columns, "a", "b").mapInArrow(
        lambda batches: _correlate_batches(batches, min_days), schema
    )


def _correlate_batches(
    batches: Iterator[pa.RecordBatch], min_days: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, returns = to_return_matrix(
            pa.Table.from_struct_array(pa.chunked_array([batch["a"], batch["b"]]))
        )
        a, b = np.split(returns, 2)
        overlap_mask = ~np.isnan(a) & ~np.isnan(b)
        x = centre_rows(np.where(overlap_mask, a, np.nan))
        y = centre_rows(np.where(overlap_mask, b, np.nan))
        common_days = overlap_mask.sum(axis=1)
        norm_product = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        is_undefined = (common_days < min_days) | (norm_product == 0)
        correlation = pa.array(
            (x * y).sum(axis=1) / np.where(is_undefined, 1, norm_product),
            mask=is_undefined,
        )
        output_batch = batch.drop_columns(["a", "b"]).append_column(
            "common_days", pa.array(common_days)
        )
        yield output_batch.append_column("correlation", correlation)
