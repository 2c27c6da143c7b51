"""Asset segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log10,
    stddev_pop,
    stddev_samp,
    when,
)

from quotemill.jobs import job
from quotemill.plans.warehouse.daily import (
    read_daily,
    filter_valid_returns,
    filter_valid_turnover,
)
from quotemill.session import checkpointed
from quotemill.sources.warehouse import Warehouse

FEATURES = ("momentum", "volatility", "liquidity")
MIN_DAYS = 20

_MIN_TASKS = 4
_POINTS_PER_TASK = 200_000
_MAX_ATTEMPTS = 10

# A standard deviation below this fraction of a feature's magnitude is floating-point noise from summation order.
_STDDEV_TOLERANCE = 1e-12

Point = Sequence[float]


@job
def asset_segments(
    spark: SparkSession, source: str, *, count: int = 5, warehouse: str | None = None
) -> DataFrame:
    """Cluster assets into ``count`` segments by momentum, volatility and liquidity, numbered by ascending volatility.

    The scaling statistics and centroids are stored so that other assets can be assigned to segments later.
    """
    wh = Warehouse(spark, warehouse)
    profiles_df = checkpointed(build_asset_profiles(read_daily(spark, source)))
    points_df = profiles_df.withColumn(
        "point",
        _standardize_features(
            wh.store("asset_segment_scaling", compute_scaling_stats(profiles_df))
        ),
    )
    clustered_df = points_df.withColumn(
        "cluster", _nearest(fit_centroids(points_df, count))
    )

    feature_means = (avg(name).alias(name) for name in FEATURES)
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("assets"), *feature_means
    )
    clusters_by_volatility = [
        row["cluster"]
        for row in centroids_df.orderBy("volatility", *FEATURES).take(count)
    ]
    segment = (
        array_position(lit(clusters_by_volatility), col("cluster"))
        .cast("int")
        .alias("segment")
    )
    wh.store("asset_segment_centres", centroids_df.select(segment, "assets", *FEATURES))
    return clustered_df.select("asset_id", *FEATURES, segment)


def build_asset_profiles(daily_df: DataFrame) -> DataFrame:
    """Compute each asset's mean return, volatility and mean log dollar volume over days with valid return and volume."""
    profiles_df = (
        filter_valid_returns(filter_valid_turnover(daily_df))
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("days"),
            avg("return_1d").alias("momentum"),
            stddev_samp("return_1d").alias("volatility"),
            avg(log10("volume_usd")).alias("liquidity"),
        )
    )
    return profiles_df.filter(col("days") >= MIN_DAYS).drop("days")


def compute_scaling_stats(profiles_df: DataFrame) -> DataFrame:
    """Compute each feature's ``mean`` and standard ``deviation`` across assets. Constant features get a deviation of 0."""
    stddev = stddev_pop("value")
    return (
        profiles_df.unpivot([], list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            avg("value").alias("mean"),
            when(stddev > _STDDEV_TOLERANCE * F.max(F.abs("value")), stddev)
            .otherwise(0.0)
            .alias("deviation"),
        )
    )


def fit_centroids(points_df: DataFrame, count: int) -> list[Point]:
    """Fit ``count`` centroids with no empty clusters, or return the distinct points if there are at most ``count``.

    Spark's k-means samples per partition, so the points are partitioned and sorted by value. This makes
    the result deterministic regardless of the Spark cluster or the input order.
    """
    weighted_df = checkpointed(
        points_df.groupBy("point").agg(F.count("*").alias("weight"))
    )
    num_points = weighted_df.count()
    if num_points <= count:
        return sorted(row["point"] for row in weighted_df.collect())
    partitioned_df = weighted_df.repartition(
        _MIN_TASKS + num_points // _POINTS_PER_TASK, "point"
    ).sortWithinPartitions("point")
    train_df = partitioned_df.withColumn("features", array_to_vector(col("point")))
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=count, seed=seed, maxIter=200, tol=1e-3, weightCol="weight"
        ).fit(train_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        if weighted_df.select(_nearest(centroids)).distinct().count() == count:
            return centroids
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )


def _standardize_features(scaling_df: DataFrame) -> Column:
    stats = {
        feature: (mean, stddev)
        for feature, mean, stddev in scaling_df.collect()
        if stddev
    }
    z_scores = (
        (col(name) - stats[name][0]) / stats[name][1] if name in stats else lit(0.0)
        for name in FEATURES
    )
    return array(*(F.round(value, 9) for value in z_scores))


def _nearest(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to ``point``, or 0 if there are no centroids."""
    point = col("point")
    squared_distances = array(
        *(
            sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
            for centroid in centroids
        )
    )
    return (
        array_position(squared_distances, array_min(squared_distances))
        if centroids
        else lit(0)
    )
