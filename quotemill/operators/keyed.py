"""Union DataFrames, and deduplicate and upsert rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_cols`` for each key. Null sorts lowest and NaN highest.

    The remaining columns break ties, so the result does not depend on input order. Using an aggregate
    rather than a window means each task shuffles only one row per key, however skewed the data.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``target`` rows whose key is in ``updates`` and insert new keys. Nulls overwrite existing values."""
    return (
        target.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )
