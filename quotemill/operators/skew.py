"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from quotemill.session import checkpointed
from quotemill.sources.scratch import Materializer

# A key is hot if it exceeds both one task's share of the rows and this count, below which sorting is cheap.
MIN_HOT_KEY_ROWS = 20_000

# Set this config to use a fixed row count as the hot key threshold instead.
HOT_KEY_ROWS_SETTING = "spark.quotemill.hotKeyRows"

# In both cases a hot key must also exceed this fraction of all rows, which bounds the broadcast size.
_MIN_HOT_SHARE = 1e-5

NUM_SALTS = 512

# Roughly 100 MB as a hash table of short keys.
MAX_BROADCAST_KEYS = 1_000_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with a ``_hot`` flag and a broadcast hint."""
    return find_hot_keys_from_counts(df.groupBy(*keys).count(), keys)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], min_share: float = _MIN_HOT_SHARE
) -> DataFrame:
    """Like ``find_hot_keys``, but using a precomputed ``count`` per key. Returns fewer than ``1 / min_share`` keys."""
    row_threshold, share_threshold = get_hot_key_thresholds(
        counts.sparkSession, min_share
    )
    threshold = greatest(
        lit(row_threshold), counts.agg(F.sum("count") * share_threshold).scalar()
    )
    return broadcast(
        counts.filter(col("count") > threshold).select(*keys, lit(True).alias("_hot"))
    )


def get_hot_key_thresholds(
    spark: SparkSession, min_share: float = _MIN_HOT_SHARE
) -> tuple[int, float]:
    """Return the row count and the fraction of all rows that a key must exceed to be hot."""
    if configured_threshold := spark.conf.get(HOT_KEY_ROWS_SETTING, None):
        return int(configured_threshold), min_share
    return MIN_HOT_KEY_ROWS, max(min_share, 1 / _task_count(spark))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a computed lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Splitting requires both join sides to be plain shuffles, which a lookup
    still partitioned by its own aggregation is not. The rebalance hint restores that plan shape.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def broadcast_if_small(
    keys: DataFrame, materialize: Materializer = checkpointed
) -> DataFrame:
    """Materialize ``keys`` and add a broadcast hint if it is small, to avoid shuffling the other side of a join."""
    keys = materialize(keys)
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Inner join with salted hot keys. Use instead of ``lookup_join`` when the result is next grouped by the join keys.

    AQE skips skew handling for such a join to avoid an extra shuffle. Instead, each hot key's rows are spread
    over ``NUM_SALTS`` salt values by row hash, and its lookup row is replicated for each salt.
    """
    num_salts = when(col("_hot"), NUM_SALTS).otherwise(1)
    salted_df = df.join(hot, list(keys), "left").withColumn(
        "_salt", pmod(F.hash(*df.columns), num_salts)
    )
    replicated_lookup = lookup.join(hot, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_hot")
        .join(replicated_lookup.drop("_hot"), [*keys, "_salt"])
        .drop("_salt")
    )


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data across all tasks, so Spark does not coalesce it into a few."""
    return df.repartition(_task_count(df.sparkSession), *keys)


def _task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
