"""Approximate nearest neighbour (ANN) search for correlated assets, using an inverted file (IVF) index.

K-means clusters the n series of an asset class into about sqrt(n) cells, and each asset probes only its
nearest cells. The probe count needed depends on the market, so it is calibrated against an exact search
on a sample of assets. The sample size grows with the number of cells, and no cap is applied.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    pandas_udf,
    percentile,
)

from quotemill.plans.models.correlation import (
    SimilaritySearch,
    find_top_matches,
    pack_into_blocks,
)
from quotemill.session import checkpointed, run_together

TARGET_RECALL = 0.97

_CALIBRATION_ASSETS_PER_CELL = 16
_SERIES_PER_TASK = 10_000

# The centroids are sent to every task. With ten years of daily data, this limit allows five billion series per class.
_MAX_CENTROID_VALUES = 1 << 28


def build_ann_searches(series: DataFrame, matches: int) -> list[SimilaritySearch]:
    """Build one search per asset class, tuned to find about ``TARGET_RECALL`` of its assets' top ``matches``."""
    class_sizes = series.groupBy("asset_type").count().collect()
    if not class_sizes:
        empty_blocks = pack_into_blocks(series.withColumn("cell", lit(0)))
        return [SimilaritySearch(empty_blocks, empty_blocks)]
    builders = (
        partial(
            _build_class_search,
            series.where(col("asset_type") == asset_type),
            size,
            matches,
        )
        for asset_type, size in class_sizes
    )
    return run_together(series.sparkSession, *builders)


def _build_class_search(series: DataFrame, size: int, matches: int) -> SimilaritySearch:
    """Pack each series twice: as a query with the cells it probes, and as a target with its assigned ``cell``."""
    # Partition and sort by ID only, so that the fit is reproducible on any cluster.
    partitioned = series.repartition(
        math.ceil(size / _SERIES_PER_TASK), "asset_id"
    ).sortWithinPartitions("asset_id")
    normalized = checkpointed(
        partitioned.withColumn("direction", _to_unit_vector(series))
    )
    num_cells = max(2, math.isqrt(size))
    if (
        num_cells * normalized.select(F.size("direction")).first()[0]
        > _MAX_CENTROID_VALUES
    ):
        raise ValueError(
            "the cell centres would be too large to send to every task; use a shorter history"
        )
    vectors = normalized.select(array_to_vector(col("direction")).alias("features"))
    centroids = np.array(
        KMeans(k=num_cells, initMode="random", maxIter=5, seed=0)
        .fit(vectors)
        .clusterCenters()
    )

    clustered = checkpointed(
        normalized.withColumn("cell", _nearest_cells(centroids, 1)[0]).drop(
            "asset_type"
        )
    )
    targets = pack_into_blocks(clustered.drop("direction"))
    sample_hash = F.abs(F.hash("asset_id", lit("sample")) / 2**31)
    sample = clustered.where(
        sample_hash <= _CALIBRATION_ASSETS_PER_CELL * num_cells / size
    )
    return SimilaritySearch(
        _build_query_blocks(
            clustered,
            centroids,
            _calibrate_probe_count(sample, clustered, targets, centroids, matches),
        ),
        targets,
    )


def _calibrate_probe_count(
    sample: DataFrame,
    clustered: DataFrame,
    targets: DataFrame,
    centroids: np.ndarray,
    matches: int,
) -> int:
    """Estimate how many of its nearest cells an asset must probe to reach ``TARGET_RECALL``."""
    exact_matches = (
        find_top_matches(
            [
                SimilaritySearch(
                    _build_query_blocks(sample, centroids, len(centroids)), targets
                )
            ],
            matches + 1,
        )
        .where(col("asset_id") != col("match_id"))
        .join(clustered.select(col("asset_id").alias("match_id"), "cell"), "match_id")
        .join(
            sample.select(
                "asset_id", _nearest_cells(centroids, len(centroids)).alias("cells")
            ),
            "asset_id",
        )
    )
    (probe_count,) = exact_matches.agg(
        percentile(array_position("cells", col("cell")), TARGET_RECALL)
    ).first()
    # Probe at least two cells, or an asset on a cell boundary would miss even a near-duplicate just across it.
    return max(2, math.ceil(probe_count or len(centroids)))


def _to_unit_vector(series: DataFrame) -> Column:
    """Convert each series to a mean-centred unit vector over its class's calendar, zero-filling missing days."""
    calendar = np.sort(
        [day for (day,) in series.select(explode("days")).distinct().collect()]
    )

    @pandas_udf("array<float>")
    def unit_vector_udf(days: pd.Series, returns: pd.Series) -> pd.Series:
        vectors = np.zeros((len(days), len(calendar)), np.float32)
        for vector, asset_days, asset_returns in zip(vectors, days, returns):
            centred = asset_returns - asset_returns.mean()
            vector[np.searchsorted(calendar, asset_days)] = centred / np.linalg.norm(
                centred
            )
        return pd.Series(list(vectors))

    return unit_vector_udf("days", "returns")


def _build_query_blocks(
    clustered: DataFrame, centroids: np.ndarray, probe_count: int
) -> DataFrame:
    """Pack series into query blocks, each series with a bitmask of its ``probe_count`` nearest cells."""
    unit_centroids = _normalize_centroids(centroids)

    @pandas_udf("binary")
    def probe_mask_udf(vectors: pd.Series) -> pd.Series:
        mask = np.zeros((len(vectors), unit_centroids.shape[1]), bool)
        np.put_along_axis(
            mask,
            _rank_cells_by_distance(vectors, unit_centroids)[:, :probe_count],
            True,
            axis=1,
        )
        return pd.Series([bits.tobytes() for bits in np.packbits(mask, axis=1)])

    return pack_into_blocks(
        clustered.withColumn("searched", probe_mask_udf("direction")).drop("direction")
    )


def _nearest_cells(centroids: np.ndarray, count: int) -> Column:
    unit_centroids = _normalize_centroids(centroids)

    @pandas_udf("array<int>")
    def nearest_cells_udf(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _rank_cells_by_distance(vectors, unit_centroids)[:, :count].astype(
                    np.int32
                )
            )
        )

    return nearest_cells_udf("direction")


def _normalize_centroids(centroids: np.ndarray) -> np.ndarray:
    return (
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-12)
    ).T.astype(np.float32)


def _rank_cells_by_distance(
    vectors: pd.Series, unit_centroids: np.ndarray
) -> np.ndarray:
    return np.argsort(-np.stack(vectors) @ unit_centroids, axis=1)
