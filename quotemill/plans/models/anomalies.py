"""Detect anomalous snapshots by their Mahalanobis distance from each asset's baseline profile."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from quotemill.functions.numbers import is_finite
from quotemill.jobs import job
from quotemill.operators.constraints import any_null
from quotemill.operators.skew import find_hot_keys_from_counts, salted_join
from quotemill.plans.quality.prices import with_neighbouring_closes
from quotemill.schemas import ASSET_DIM, ASSET_KEY, PRICE_FACT
from quotemill.session import checkpointed
from quotemill.sources.inputs import read_table
from quotemill.sources.warehouse import Warehouse

FEATURES = ("price", "return", "turnover")
_FEATURE_PAIRS = tuple(combinations(FEATURES, 2))

# Weight of the asset-class prior, in snapshots, when shrinking an asset's profile towards it.
PRIOR_SNAPSHOT_COUNT = 10

# Exclude a snapshot from the fit if its price is off by this factor, or a feature by this many standard deviations.
_PRICE_OUTLIER_THRESHOLD = 2.0
_TRIM_STDDEVS = 4.0

# Log ratio to the neighbouring closes that is imputed for a non-positive price.
_INVALID_PRICE_LOG_RATIO = math.log(1e-4)


@job
def snapshot_anomaly_scores(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = 8.0,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute a multivariate anomaly score for each snapshot from its price, return and dollar volume.

    ``score`` is in standard deviations, and ``cause`` is the feature with the largest absolute z-score. Market
    data has heavy tails, hence the high ``threshold``. The fitted per-asset profiles are stored in the warehouse.
    """
    features = checkpointed(
        compute_snapshot_features(read_table(spark, source, PRICE_FACT))
    )
    profiles = fit_baseline_profiles(features, read_table(spark, source, ASSET_DIM))
    scored = score_snapshots(
        features, Warehouse(spark, warehouse).store("snapshot_profiles", profiles)
    )
    return scored.withColumn("is_anomaly", col("score") > threshold)


def compute_snapshot_features(price_fact: DataFrame) -> DataFrame:
    """Compute three features per snapshot. A feature is null when its input is missing.

    Prices drift, so ``price`` is the log ratio to whichever neighbouring close is nearer in value. An
    isolated bad tick is far from both neighbours, while the valid ticks next to it are still close to one.
    """
    close = col("close_price")
    prev_log_ratio, next_log_ratio = (
        log(close / col(name)) for name in ("previous_close", "next_close")
    )
    log_ratio = when(
        prev_log_ratio.isNull() | (F.abs(next_log_ratio) < F.abs(prev_log_ratio)),
        next_log_ratio,
    ).otherwise(prev_log_ratio)
    return with_neighbouring_closes(price_fact.drop("volume")).select(
        *PRICE_FACT.keys,
        when(close <= 0, _INVALID_PRICE_LOG_RATIO)
        .when(is_finite(log_ratio), log_ratio)
        .alias("price"),
        when(is_finite("return_24h"), col("return_24h")).alias("return"),
        when(is_finite("volume_usd"), log1p(greatest("volume_usd", lit(0.0)))).alias(
            "turnover"
        ),
    )


def fit_baseline_profiles(features: DataFrame, assets: DataFrame) -> DataFrame:
    """Fit each asset's feature means, standard deviations and correlations, excluding outliers.

    Shrinkage towards the asset-class prior keeps the covariance invertible for pegged coins and short histories.
    """
    valid_features = features.filter(
        ~any_null(FEATURES) & (F.abs("price") < math.log(_PRICE_OUTLIER_THRESHOLD))
    )
    untrimmed_moments = checkpointed(_compute_moments(valid_features))
    inliers = salted_join(
        valid_features,
        untrimmed_moments,
        ["asset_id"],
        find_hot_keys_from_counts(untrimmed_moments, ["asset_id"]),
    )
    for name in FEATURES:
        limit = _TRIM_STDDEVS * sqrt(f"variance_{name}")
        inliers = inliers.filter(
            (limit == 0) | (F.abs(col(name) - col(f"mean_{name}")) <= limit)
        )
    asset_moments = checkpointed(
        assets.select("asset_id", *ASSET_KEY).join(
            _compute_moments(inliers), "asset_id", "left"
        )
    )

    # Variances span orders of magnitude, so the class prior uses their geometric mean.
    class_priors = asset_moments.groupBy("asset_type").agg(
        *(avg(f"mean_{name}").alias(f"class_mean_{name}") for name in FEATURES),
        *(
            exp(avg(log(f"variance_{name}"))).alias(f"class_variance_{name}")
            for name in FEATURES
        ),
    )
    asset_weight = zeroifnull(col("count") / (col("count") + PRIOR_SNAPSHOT_COUNT))

    def shrunk_stddev(name: str) -> Column:
        prior_variance = coalesce(f"class_variance_{name}", lit(1e-6))
        return sqrt(
            asset_weight * zeroifnull(f"variance_{name}")
            + (1 - asset_weight) * prior_variance
        )

    def shrunk_correlation(a: str, b: str) -> Column:
        return (
            asset_weight
            * zeroifnull(f"covariance_{a}_{b}")
            / (shrunk_stddev(a) * shrunk_stddev(b))
        )

    return asset_moments.join(broadcast(class_priors), "asset_type").select(
        "asset_id",
        *ASSET_KEY,
        *(
            coalesce(f"mean_{name}", f"class_mean_{name}").alias(f"mean_{name}")
            for name in ("price", "return")
        ),
        # Turnover varies too much between assets to fall back to the class mean.
        "mean_turnover",
        *(shrunk_stddev(name).alias(f"deviation_{name}") for name in FEATURES),
        *(
            shrunk_correlation(a, b).alias(f"correlation_{a}_{b}")
            for a, b in _FEATURE_PAIRS
        ),
    )


def score_snapshots(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the Mahalanobis distance over non-null features. If all are null, the score is 0 and the cause null."""
    standardized = features.join(profiles, "asset_id").withColumns(
        {
            name: (col(name) - col(f"mean_{name}")) / col(f"deviation_{name}")
            for name in FEATURES
        }
    )
    x, y, z = (zeroifnull(name) for name in FEATURES)
    xy, xz, yz = (
        when(any_null([a, b]), 0.0).otherwise(col(f"correlation_{a}_{b}"))
        for a, b in _FEATURE_PAIRS
    )
    # Unrolled Cholesky solve: each feature contributes its residual after regressing on the preceding features.
    y_residual, y_variance = y - xy * x, 1 - xy * xy
    z_on_y = (yz - xy * xz) / y_variance
    z_residual = z - xz * x - z_on_y * y_residual
    z_variance = 1 - xz * xz - z_on_y * z_on_y * y_variance
    score = sqrt(
        x * x
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )

    max_abs_zscore = greatest(*map(F.abs, FEATURES))
    cause = coalesce(*(when(F.abs(name) == max_abs_zscore, name) for name in FEATURES))
    return standardized.select(
        "asset_id",
        *ASSET_KEY,
        "snapshot_ts",
        score.alias("score"),
        cause.alias("cause"),
    )


def _compute_moments(features: DataFrame) -> DataFrame:
    return features.groupBy("asset_id").agg(
        count("*").alias("count"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(var_pop(name).alias(f"variance_{name}") for name in FEATURES),
        *(covar_pop(a, b).alias(f"covariance_{a}_{b}") for a, b in _FEATURE_PAIRS),
    )
