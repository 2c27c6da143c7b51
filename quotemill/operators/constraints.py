"""Relational constraint checks, expressed as queries that return the violating rows."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quotemill.operators.keyed import union_all
from quotemill.operators.skew import broadcast_if_small


class ConstraintError(ValueError):
    """Raised when a constraint violation prevents publishing. ``counts`` maps each rule to its violation count."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        super().__init__(
            "; ".join(f"{rule}: {count}" for rule, count in sorted(counts.items()))
        )


def any_null(col_names: Sequence[str]) -> Column:
    """Return a predicate that is true where any of the given columns is null."""
    return reduce(operator.or_, (col(name).isNull() for name in col_names))


def find_missing_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column."""
    return df.filter(any_null(required_cols))


def find_invalid_values(
    df: DataFrame, col_name: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return rows where ``col_name`` is null or not in ``allowed_values``."""
    return df.filter(col(col_name).isNull() | ~col(col_name).isin(*allowed_values))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key, with its row count in ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(col("copies") > 1)


def find_rows_with_duplicate_keys(
    df: DataFrame, *unique_keys: Sequence[str]
) -> DataFrame:
    """Return all rows that share any of ``unique_keys`` with another row. Null keys never match."""
    count_cols = [f"_copies_{index}" for index in range(len(unique_keys))]
    flagged = df
    for keys, count_col in zip(unique_keys, count_cols):
        duplicate_keys = broadcast_if_small(
            find_duplicate_keys(df, keys).withColumnRenamed("copies", count_col)
        )
        flagged = flagged.join(duplicate_keys, list(keys), "left")
    return flagged.filter(coalesce(*count_cols).isNotNull()).select(*df.columns)


def find_orphans(df: DataFrame, parent_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose foreign key has no match in ``parent_df``."""
    return df.join(parent_df, list(keys), "left_anti").select(*df.columns)


def enforce_constraints(violations_by_rule: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any rule has violating rows. All rules are evaluated in a single query."""
    violations = union_all(
        df.select(lit(rule).alias("rule")) for rule, df in violations_by_rule.items()
    )
    raise_on_violation_counts(dict(violations.groupBy("rule").count().collect()))


def raise_on_violation_counts(counts: Mapping[str, int | None]) -> None:
    """Raise ``ConstraintError`` if any rule has a non-zero violation count."""
    if failed_rules := {rule: count for rule, count in counts.items() if count}:
        raise ConstraintError(failed_rules)
