"""Aggregate expressions. All support map-side partial aggregation, so skewed keys add no extra cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from quotemill.functions import ColumnLike, as_column


def first_not_null(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Return the non-null ``value`` with the smallest ``order_by``. Zero and NaN are not treated as missing."""
    return min_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def last_not_null(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Return the non-null ``value`` with the largest ``order_by``. Zero and NaN are not treated as missing."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, or null if the weights sum to zero."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def has_distinct_values(value: ColumnLike) -> Column:
    """Return true unless all values are equal. Avoids variance, which rounding error can make nonzero."""
    return F.min(value) < F.max(value)


def pearson_correlation(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Pearson correlation of paired values, or null if either is constant (``corr`` would raise)."""
    denominator = stddev_pop(left) * stddev_pop(right)
    return when(
        has_distinct_values(left) & has_distinct_values(right),
        try_divide(covar_pop(left, right), denominator),
    )
