"""Prune tiles of series pairs that cannot reach a correlation threshold.

Once centred and normalized, series that share a calendar are points on the unit sphere, where a correlation of c
is a distance of sqrt(2 - 2c). The series are sorted so that similar ones are adjacent, then split into shards.
Each shard has a *bounding ball*. By the triangle inequality, the distance between members of two balls is at
least the distance between their centres minus both radii.

The bound does not hold for correlations computed over only the overlapping days, so shards with different
calendars are always compared. The sort order affects performance but never the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from quotemill.operators.keyed import union_all
from quotemill.operators.ranking import with_global_row_number
from quotemill.plans.models.series import MIN_DAYS, centre_rows, to_return_matrix
from quotemill.session import checkpointed

TILE_KEY = ("asset_type", "row", "column")

_BOUNDING_BALL_SCHEMA = "asset_type string, shard long, days array<int>, centre array<double>, radius double"

# Safety margin, well above the floating-point error in a distance.
_PRUNING_TOLERANCE = 1e-6


def build_candidate_tiles(
    series_df: DataFrame, threshold: float, side: int
) -> DataFrame:
    """Assign non-constant series to tiles so that every same-class pair that may reach ``threshold`` shares a tile.

    Each tile has at most ``side`` query series (``seeks`` is true) and at most ``side`` candidate series.
    """
    keyed_df = series_df.withColumns(
        {"calendar": xxhash64("days"), "rises": _locality_signature()}
    )
    ordered_df = with_global_row_number(
        keyed_df, ["asset_type", "calendar", "rises", "asset_id"]
    )
    shard = floor((col("position") - 1) / side)
    sharded_df = ordered_df.select(
        "asset_type", "asset_id", "days", "returns", shard.alias("shard")
    )
    tiles_df = checkpointed(
        _find_candidate_shard_pairs(
            sharded_df.groupBy("asset_type", "shard").applyInArrow(
                _compute_bounding_ball, _BOUNDING_BALL_SCHEMA
            ),
            threshold,
        )
    )

    def assign_to_tiles(axis: str) -> DataFrame:
        assigned_df = sharded_df.withColumnRenamed("shard", axis).join(
            tiles_df, ["asset_type", axis]
        )
        return assigned_df.withColumn("seeks", lit(axis == "row"))

    return union_all(map(assign_to_tiles, ("row", "column")))


def _locality_signature() -> Column:
    """Flag whether each of the first returns exceeds the previous one. Correlated series agree on most flags."""
    prev_returns, curr_returns = (
        F.slice("returns", start, MIN_DAYS - 1) for start in (1, 2)
    )
    return zip_with(prev_returns, curr_returns, lambda prev, curr: curr > prev)


def _compute_bounding_ball(shard: pa.Table) -> pa.Table:
    """Return a shard's bounding ball as one row. ``radius`` is null if its series have different calendars."""
    calendar, returns = to_return_matrix(shard)
    points = centre_rows(returns)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centre = points.mean(axis=0)
    radius = np.linalg.norm(points - centre, axis=1).max()
    is_bounded = np.isfinite(radius) and not np.isnan(returns).any()
    return pa.table(
        {
            "asset_type": shard["asset_type"][:1],
            "shard": shard["shard"][:1],
            "days": [calendar],
            "centre": [centre],
            "radius": pa.array([radius if is_bounded else None], pa.float64()),
        }
    )


def _find_candidate_shard_pairs(
    bounding_balls_df: DataFrame, threshold: float
) -> DataFrame:
    """Pair each shard (``row``) with itself and later shards (``column``), unless their bounding balls are too distant."""
    shards_df = bounding_balls_df.select(
        "asset_type", "shard", struct("days", "centre", "radius")
    )
    shard_pairs_df = (
        shards_df.toDF("asset_type", "row", "one")
        .withColumn("last", F.max("row").over(Window.partitionBy("asset_type")))
        .withColumn("column", explode(sequence("row", "last")))
        .join(shards_df.toDF("asset_type", "column", "other"), ["asset_type", "column"])
    )
    squared_diffs = zip_with("one.centre", "other.centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    max_distance = (
        col("one.radius")
        + col("other.radius")
        + math.sqrt(max(2 - 2 * threshold, 0))
        + _PRUNING_TOLERANCE
    )
    can_prune = (col("one.days") == col("other.days")) & (distance > max_distance)
    return shard_pairs_df.filter(~can_prune.eqNullSafe(True)).select(*TILE_KEY)
