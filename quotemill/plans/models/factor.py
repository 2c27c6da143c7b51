"""First principal component of daily returns for each asset class."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date

from quotemill.jobs import job
from quotemill.plans.models.series import (
    centre_rows,
    read_class_series,
    to_return_matrix,
)


@job
def market_factor(spark: SparkSession, source: str) -> DataFrame:
    """Return each asset class's first principal component of daily returns and its explained variance ratio."""
    return compute_leading_factors(read_class_series(spark, source))


def compute_leading_factors(series_df: DataFrame) -> DataFrame:
    """Compute the leading right singular vector of each class's asset-by-day matrix, with one row per day.

    This equals the leading eigenvector of the day-by-day Gram matrix, which is a sum over assets. Each
    task can therefore pre-aggregate its own assets, and only one calendar-sized matrix per class is decomposed.
    """
    partial_gram_df = series_df.mapInArrow(
        _compute_gram_entries,
        "asset_type string, day int, other_day int, product double",
    )
    gram_df = partial_gram_df.groupBy("asset_type", "day", "other_day").agg(
        F.sum("product").alias("product")
    )
    factors_df = gram_df.groupBy("asset_type").applyInArrow(
        _leading_eigenvector,
        "asset_type string, day int, factor double, explained_share double",
    )
    return factors_df.select(
        "asset_type",
        date_from_unix_date("day").alias("price_date"),
        "factor",
        "explained_share",
    )


def _compute_gram_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of the partial Gram matrix for each batch and asset class."""
    for batch in batches:
        for asset_type in batch["asset_type"].unique():
            calendar, returns = to_return_matrix(
                batch.filter(pc.equal(batch["asset_type"], asset_type))
            )
            centred_returns, (row_idx, col_idx) = centre_rows(returns), np.tril_indices(
                len(calendar)
            )
            products = (centred_returns.T @ centred_returns)[row_idx, col_idx]
            arrays = [
                pa.repeat(asset_type, len(row_idx)),
                calendar[row_idx],
                calendar[col_idx],
                products,
            ]
            yield pa.record_batch(
                arrays, names=["asset_type", "day", "other_day", "product"]
            )


def _leading_eigenvector(cells: pa.Table) -> pa.Table:
    """Return the leading unit eigenvector of a class's Gram matrix, or no rows if the class has zero variance.

    The sign is chosen so that the entry with the largest magnitude (the earliest on ties) is positive.
    """
    days = cells["day"].to_numpy()
    other_days = cells["other_day"].to_numpy()
    calendar = np.unique(days)
    gram = np.zeros((len(calendar), len(calendar)))
    gram[np.searchsorted(calendar, days), np.searchsorted(calendar, other_days)] = (
        cells["product"].to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    factor, trace = eigenvectors[:, -1], gram.trace()
    result = {
        "asset_type": pa.repeat(cells["asset_type"][0], len(calendar)),
        "day": calendar,
        "factor": factor * np.sign(factor[np.abs(factor).round(12).argmax()]),
        "explained_share": np.full(len(calendar), eigenvalues[-1] / (trace or 1.0)),
    }
    return pa.table(result).slice(0, len(calendar) if trace else 0)
