"""Co-movement groups: connected components of the asset correlation graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from quotemill.jobs import job
from quotemill.operators.graph import connected_components
from quotemill.operators.skew import lookup_join
from quotemill.plans.models import correlation
from quotemill.plans.models.correlation import (
    map_tiles,
    deduplicate_series,
    iter_tile_correlations,
    with_canonical_ids,
)
from quotemill.plans.models.reach import TILE_KEY, build_candidate_tiles
from quotemill.plans.models.series import read_class_series
from quotemill.schemas import ASSET_DIM
from quotemill.sources.inputs import read_table

_EDGE_SCHEMA = "asset_id long, root long"


@job
def comovement_groups(
    spark: SparkSession, source: str, *, threshold: float = 0.85
) -> DataFrame:
    """Group assets of the same class that are transitively connected by correlations of at least ``threshold``.

    One missed edge can split a group, so a tile of pairs is pruned only when a bound proves it has no edges.
    Pruning requires tightly clustered series that share a calendar. Otherwise, compute and shuffle volume
    are quadratic in the number of series, though the tiles can be distributed over any number of executors.
    """
    return group_assets(
        read_table(spark, source, ASSET_DIM),
        read_class_series(spark, source),
        threshold,
    )


def group_assets(
    assets_df: DataFrame, series_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each asset's group ID (the smallest member ID) and group size. Isolated assets form singleton groups."""
    series_df = with_canonical_ids(series_df)
    tiles_df = build_candidate_tiles(
        deduplicate_series(series_df), threshold, correlation.TILE_SIDE
    )
    edges_df = map_tiles(
        tiles_df,
        TILE_KEY,
        lambda tile: _find_spanning_edges(tile, threshold),
        _EDGE_SCHEMA,
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "original_id"
    )
    members_df = (
        assets_df.join(series_df.select("asset_id", "original_id"), "asset_id", "left")
        .withColumn("original_id", coalesce("original_id", "asset_id"))
        .join(components_df, "original_id", "left")
        .select("asset_id", coalesce("component", "original_id").alias("group_id"))
    )
    group_sizes_df = members_df.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members_df, group_sizes_df, ["group_id"]).select(
        "asset_id", "group_id", "group_size"
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each asset to the smallest ID in its component within the tile, using union-find.

    This emits at most one edge per asset, regardless of how dense the component is.
    """
    asset_ids = np.unique(tile["asset_id"].to_numpy())
    root = np.arange(len(asset_ids))
    for query_ids, candidate_ids, correlations in iter_tile_correlations(tile):
        row_idx, col_idx = np.nonzero(correlations >= threshold)
        left = np.searchsorted(asset_ids, query_ids)[row_idx]
        right = np.searchsorted(asset_ids, candidate_ids)[col_idx]
        while (needs_merge := root[left] != root[right]).any():
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
    is_non_root = asset_ids != asset_ids[root]
    return pa.table(
        {"asset_id": asset_ids[is_non_root], "root": asset_ids[root][is_non_root]}
    )
