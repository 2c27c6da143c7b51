"""Exact top-k inner product search, with norm and rotation bounds for pruning (Li et al., 2017).

Items are sorted by descending norm and partitioned into bands. Searching the first band gives each query
a score threshold (``floor``), its k-th best score so far. Items whose norm is too small to reach any
threshold are pruned before they are shuffled. Each task then searches one band for one block of queries.
It works in the basis of the items' singular vectors, where the leading coordinates account for most of an
inner product and, by the Cauchy-Schwarz inequality, the rest add at most the product of the residual norms.
Only pairs that can still reach the threshold are scored, in exact integer arithmetic.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from quotemill.llm.blocks import (
    Columns,
    map_groups,
    offsets_to_parent_indices,
    flatten_list_array,
)
from quotemill.llm.expressions import bounded_sample
from quotemill.operators.ranking import with_global_row_number, top_n_per_group
from quotemill.operators.skew import repartition_for_parallelism
from quotemill.session import checkpointed

_MAX_SCORE = np.iinfo(np.int64).max

# Bounds are relaxed by this fraction of the product of the norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9

# Maximum batch sizes within a task: queries, items, and vector components scored at a time.
_QUERY_STEP = 512
_ITEM_STEP = 2048
_PAIR_VALUES = 1 << 20

# Number of stages for accumulating partial sums, and the fraction of remaining pairs at which to stop early.
_STAGES, _FEW_PAIRS = 4, 0.02


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. A vector with a null or non-finite component becomes null."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    *,
    tile_values: int = 1 << 20,
    rotation_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` items for each query, as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Items with the query's
    own id are excluded. Ties are broken by the smaller id. Rows with a null id, vector or component are
    dropped. Duplicate items are separate candidates, and duplicate queries each get their own results.
    Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped.

    Each item band or query block holds about ``tile_values`` components. The rotation is fitted on at most
    ``rotation_rows`` items; it affects performance only, never the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = with_global_row_number(
        _with_vector_norm(items).withColumn("order", -col("length")),
        ["order", "vec_id"],
    )
    queries = checkpointed(
        _with_vector_norm(queries).withColumn("position", monotonically_increasing_id())
    )
    dimensions = items.agg(F.max(size("vector"))).first()[0] or 1
    tile_rows = max(tile_values // dimensions, k + 1)
    num_blocks = queries.count() // tile_rows + 1
    sample = bounded_sample(
        items.select("vec_id", "vector"), rotation_rows, col("vec_id")
    ).toArrow()
    search = partial(
        _search_tile, rotation=_singular_vectors(_to_matrix(sample, dimensions)), k=k
    )

    def search_bands(
        query_df: DataFrame, item_df: DataFrame, min_band: int, max_band: int
    ) -> DataFrame:
        query_df = query_df.withColumn(
            "block", pmod(F.hash("position"), lit(num_blocks))
        )
        query_df = query_df.withColumn(
            "band", explode(sequence(lit(min_band), lit(max_band)))
        )
        replicated_items = item_df.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        tiles = repartition_for_parallelism(
            query_df.unionByName(replicated_items, allowMissingColumns=True),
            ["band", "block"],
        )
        return map_groups(
            tiles,
            ["band", "block"],
            "query long, query_id long, vec_id long, score long",
            search,
        )

    items = items.drop("order").withColumn(
        "band", floor((col("position") - 1) / tile_rows)
    )
    no_threshold = lit(float("-inf"))
    candidates = checkpointed(
        search_bands(
            queries.withColumn("floor", no_threshold), items.filter("band = 0"), 0, 0
        )
    )
    kth_score = when(count("*") == k, F.min("score"))
    thresholds = candidates.groupBy(col("query").alias("position")).agg(
        kth_score.alias("floor")
    )
    queries = queries.join(thresholds, "position", "left").withColumn(
        "floor", coalesce("floor", no_threshold)
    )

    required_norm = when(
        col("floor") > 0, col("floor") / col("length") * (1 - _BOUND_TOLERANCE)
    ).otherwise(0)
    min_norm = queries.agg(F.min(required_norm)).first()[0] or 0
    remaining_items = items.filter((col("band") > 0) & (col("length") >= min_norm))
    if last_band := remaining_items.agg(F.max("band")).first()[0]:
        candidates = candidates.union(
            search_bands(queries, remaining_items, 1, last_band)
        )
    top_k = top_n_per_group(candidates, ["query"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _with_vector_norm(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.withColumn("length", sqrt(squared_norm)).dropna()


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    values, offsets = flatten_list_array(table["vector"])
    rows = offsets_to_parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    in_bounds = columns < dimensions
    matrix = np.zeros((len(table), dimensions), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _singular_vectors(sample: np.ndarray) -> np.ndarray:
    """Return an orthogonal matrix whose columns are the right singular vectors, by descending singular value."""
    sample = sample.astype(float)
    return np.linalg.svd(sample.T @ sample, hermitian=True).U


class _TileVectors:
    """The query or item vectors of a tile. ``rest[:, s]`` is the residual norm after the first s stages."""

    def __init__(self, table: pa.Table, rotation: np.ndarray):
        self.ids = table["vec_id"].to_numpy()
        self.exact = _to_matrix(table, len(rotation))
        rotated = self.exact.astype(float) @ rotation
        stage_offsets = np.linspace(0, len(rotation), _STAGES + 1).astype(int)
        self.stages = [rotated[:, start:end] for start, end in pairwise(stage_offsets)]
        self.rest = np.stack(
            [np.linalg.norm(rotated[:, offset:], axis=1) for offset in stage_offsets],
            axis=1,
        )


def _search_tile(tile: pa.Table, rotation: np.ndarray, k: int) -> Columns:
    is_query = pc.is_valid(tile["floor"])
    queries = tile.filter(is_query)
    item_rows = tile.filter(pc.invert(is_query)).sort_by("position")
    items = _TileVectors(_drop_excess_duplicates(item_rows, len(rotation), k), rotation)
    results = [np.empty((4, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_STEP):
        batch = queries.slice(start, _QUERY_STEP)
        rows, ids, scores = _scan(
            _TileVectors(batch, rotation), items, batch["floor"].to_numpy().copy(), k
        )
        results.append(
            np.stack(
                [
                    batch["position"].to_numpy()[rows],
                    batch["vec_id"].to_numpy()[rows],
                    ids,
                    scores,
                ]
            )
        )
    return list(np.concatenate(results, axis=1))


def _drop_excess_duplicates(items: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Keep only the ``k + 1`` smallest ids among identical vectors. The extra id allows for the query's own.

    Bounds cannot prune ties, so every query near a large group of duplicates would otherwise score them all.
    """
    matrix = _to_matrix(items, dimensions)
    _, vector_indices = np.unique(
        matrix.view(f"V{matrix.itemsize * dimensions}").ravel(), return_inverse=True
    )
    vector_id_pairs, pair_indices = np.unique(
        np.stack([vector_indices, items["vec_id"].to_numpy()], axis=1),
        axis=0,
        return_inverse=True,
    )
    id_ranks = np.arange(len(vector_id_pairs)) - np.searchsorted(
        vector_id_pairs[:, 0], vector_id_pairs[:, 0]
    )
    return items.filter(id_ranks[pair_indices] <= k)


def _scan(
    queries: _TileVectors, items: _TileVectors, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Scan the items in growing batches, raising ``thresholds`` in place.

    Returns the query row indices, item ids and scores of each query's top ``k`` matches.
    """
    top_k = np.empty((3, 0), np.int64)
    start, batch_size = 0, 32
    while start < len(items.ids):
        upper_bounds = queries.rest[:, 0] * items.rest[start, 0]
        min_scores = thresholds - _BOUND_TOLERANCE * upper_bounds
        active_rows = np.flatnonzero(upper_bounds >= min_scores)
        if not len(active_rows):
            break
        rows, columns = _find_candidate_pairs(
            queries, active_rows, items, slice(start, start + batch_size), min_scores
        )
        scored = np.stack(
            [
                rows,
                items.ids[columns],
                _exact_products(queries.exact, rows, items.exact, columns),
            ]
        )
        top_k = np.concatenate(
            [top_k, scored[:, scored[2] >= min_scores[rows]]], axis=1
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        kth_rows, _, kth_scores = top_k[:, ranks == k - 1]
        thresholds[kth_rows] = np.maximum(thresholds[kth_rows], kth_scores)
        top_k = top_k[:, ranks < k]
        start = start + batch_size
        batch_size = min(2 * batch_size, _ITEM_STEP)
    return top_k


def _find_candidate_pairs(
    queries: _TileVectors,
    active_rows: np.ndarray,
    items: _TileVectors,
    item_slice: slice,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose partial sum plus the upper bound on the remaining coordinates reaches ``min_scores``."""
    is_candidate = queries.ids[active_rows, None] != items.ids[item_slice]
    partial_sums = np.zeros(is_candidate.shape)
    for stage in range(_STAGES):
        partial_sums += (
            queries.stages[stage][active_rows] @ items.stages[stage][item_slice].T
        )
        is_candidate &= (
            partial_sums
            + np.outer(
                queries.rest[active_rows, stage + 1], items.rest[item_slice, stage + 1]
            )
            >= min_scores[active_rows, None]
        )
        if is_candidate.mean() <= _FEW_PAIRS:
            break
    rows, columns = np.nonzero(is_candidate)
    return active_rows[rows], item_slice.start + columns


def _exact_products(
    queries: np.ndarray, rows: np.ndarray, items: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_PAIR_VALUES // queries.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        left = queries[rows[start : start + batch_size]]
        right = items[columns[start : start + batch_size]]
        if _max_abs(left) * _max_abs(right) * left.shape[1] > _MAX_SCORE:
            left = left.astype(object)
        scores[start : start + batch_size] = (
            (left * right).sum(axis=1).clip(-_MAX_SCORE, _MAX_SCORE)
        )
    return scores


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
