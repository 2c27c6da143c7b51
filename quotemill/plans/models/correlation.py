"""Compute pairwise asset correlations with tiled matrix multiplication.

Series are partitioned into tiles of bounded size. Each task multiplies a tile and keeps only a few rows
per asset, so the full set of pairs is never materialized. A search packs its series into blocks and
shuffles each block once to each task that needs it, however many cells and tiles use it in that task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    col,
    desc,
    explode,
    from_json,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.operators.keyed import union_all
from quotemill.operators.ranking import top_n_per_group
from quotemill.operators.skew import lookup_join, repartition_for_parallelism
from quotemill.plans.models.series import MIN_DAYS, centre_rows, to_return_matrix
from quotemill.session import checkpointed

# Approximate maximum number of series per tile side. Tiles are multiplied in chunks to limit memory use.
TILE_SIDE = 4096
_MAX_CHUNK_ELEMENTS = 200_000

# Approximate maximum number of returns per block. A block is one row, so longer histories mean fewer series in it.
_BLOCK_RETURNS = 1 << 20

# Minimum side length of a search's task grid. The grid is larger on clusters with enough cores.
_MIN_GRID_SIDE = 4

# Each task holds its grid column's packed targets, so columns are added when those would exceed this many bytes.
_COLUMN_BYTES = 256 << 20

_BLOCK_SCHEMA = 4

_BLOCK_SCHEMA = "block int, cells array<int>, series binary"
_MATCH_SCHEMA = "asset_id long, match_id long, correlation double"

# A variance this small relative to the sum of squares is floating-point cancellation error: the series is constant.
_VARIANCE_TOLERANCE = 1e-12


class SimilaritySearch(NamedTuple):
    """Query (``seekers``) and target blocks from ``pack_into_blocks``. Each query scans all targets in its probed cells."""

    seekers: DataFrame
    targets: DataFrame


def with_canonical_ids(series: DataFrame) -> DataFrame:
    """Drop constant series and add ``original_id``, the smallest asset ID among identical series.

    Wrapped and cross-listed assets have duplicate series. Searching only the canonical assets avoids
    comparing large groups of duplicates with each other. The result is checkpointed.
    """
    dedup_key = ["asset_type", "days", "returns"]
    non_constant = series.filter(array_min("returns") < array_max("returns"))
    canonical_ids = non_constant.groupBy(*dedup_key).agg(
        F.min("asset_id").alias("original_id")
    )
    return checkpointed(lookup_join(non_constant, canonical_ids, dedup_key))


def deduplicate_series(series: DataFrame) -> DataFrame:
    """Keep the canonical asset for each distinct series in the output of ``with_canonical_ids``."""
    return series.filter(col("asset_id") == col("original_id")).drop("original_id")


def pack_into_blocks(series: DataFrame) -> DataFrame:
    """Checkpoint series as one compressed row per block, with the ``cells`` that the block contains or probes.

    Each series must have its assigned ``cell``. Query series also have ``searched``, a bitmask of probed cells.
    Blocks are filled in cell order, so small cells share a block and large cells span several.
    """
    cell_stats = sorted(
        series.groupBy("cell").agg(F.count("*"), F.max(F.size("days"))).collect()
    ) or [(0, 1, 1)]
    cell_sizes = [0] * (cell_stats[-1][0] + 1)
    for cell, size, _ in cell_stats:
        cell_sizes[cell] = size
    series_per_block = min(
        TILE_SIDE,
        math.ceil(_BLOCK_RETURNS / max(max_days for *_, max_days in cell_stats)),
    )
    grid_side = _compute_grid_side(series)
    num_blocks = grid_side * math.ceil(sum(cell_sizes) / series_per_block / grid_side)
    cell_offsets = from_json(
        lit(str(list(accumulate(cell_sizes, initial=0)))), "array<long>"
    )
    start = cell_offsets[col("cell")]
    end = cell_offsets[col("cell") + 1]
    position = start + pmod(xxhash64("asset_id"), end - start)
    with_block_ids = series.withColumn(
        "block", (position * num_blocks / sum(cell_sizes)).cast("int")
    )
    return checkpointed(
        with_block_ids.repartitionById(num_blocks, "block").mapInArrow(
            _serialize_blocks, _BLOCK_SCHEMA
        )
    )


def find_top_matches(searches: Iterable[SimilaritySearch], count: int) -> DataFrame:
    """Return each query's ``count`` most correlated targets, including self-matches. Ties are broken by smallest ID."""
    candidates = union_all(
        _build_tiles(search).mapInArrow(
            partial(_top_matches_in_tiles, count), _MATCH_SCHEMA
        )
        for search in searches
    )
    return top_n_per_group(
        candidates, ["asset_id"], [desc("correlation"), "match_id"], count
    ).drop("position")


def map_tiles(
    df: DataFrame,
    tile_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group rows into tiles by ``tile_cols`` and apply ``func`` to each tile."""
    return (
        repartition_for_parallelism(df, tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(func, schema)
    )


def _compute_grid_side(df: DataFrame) -> int:
    return max(
        _MIN_GRID_SIDE,
        math.ceil(math.sqrt(df.sparkSession.sparkContext.defaultParallelism)),
    )


def _build_tiles(search: SimilaritySearch) -> DataFrame:
    """Join blocks that share a cell, on a grid of tasks. A query block's tiles are contiguous within a task.

    Queries are replicated along grid rows and targets along columns, so replication depends only on the grid size.
    """
    (target_bytes,) = search.targets.agg(F.sum(length("series"))).first()
    grid_rows = _compute_grid_side(search.seekers)
    grid_cols = max(grid_rows, math.ceil((target_bytes or 0) / _COLUMN_BYTES))

    def replicate_to_tasks(
        blocks: DataFrame, first_task: Column, count: int, step: int
    ) -> DataFrame:
        task_ids = sequence(first_task, first_task + (count - 1) * step, lit(step))
        return blocks.withColumn("task", explode(task_ids)).repartitionById(
            grid_rows * grid_cols, "task"
        )

    queries = search.seekers.toDF("block", "searched", "seekers")
    targets = search.targets.toDF("target_block", "held", "targets")
    replicated_queries = replicate_to_tasks(
        queries, col("block") % grid_rows * grid_cols, grid_cols, 1
    )
    replicated_targets = replicate_to_tasks(
        targets, col("target_block") % grid_cols, grid_rows, grid_cols
    )
    pairs = replicated_queries.join(replicated_targets.hint("merge"), "task").filter(
        arrays_overlap("searched", "held")
    )
    return pairs.select("block", "seekers", "targets")


def iter_tile_correlations(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile in chunks of query IDs, all target IDs in ascending order, and their correlation matrix.

    Each value is the Pearson correlation over the pair's overlapping days. It is ``-inf`` if there
    are too few overlapping days, or if either series is constant over them.
    """
    tile = tile.sort_by("asset_id")
    ids = tile["asset_id"].to_numpy()
    is_query = tile["seeks"].to_numpy()
    if is_query.all():
        return
    for chunk, correlations in _iter_correlation_chunks(
        *_centre_and_mask(tile), np.flatnonzero(is_query), np.flatnonzero(~is_query)
    ):
        yield ids[chunk], ids[~is_query], correlations


def _centre_and_mask(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred returns and a mask that is 1 where a return is present."""
    _, returns = to_return_matrix(series)
    return centre_rows(returns), (~np.isnan(returns)).astype(float)


def _iter_correlation_chunks(
    values: np.ndarray,
    mask: np.ndarray,
    query_indices: np.ndarray,
    target_indices: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``query_indices`` and their correlations with the rows at ``target_indices``."""
    y = values[target_indices].T.copy()
    mask_y = mask[target_indices].T.copy()
    y_squared = y * y
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // y.shape[1])
    for start in range(0, len(query_indices), chunk_size):
        chunk = query_indices[start : start + chunk_size]
        x, mask_x = values[chunk], mask[chunk]
        common_days = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        sum_sq_x = (x * x) @ mask_y
        sum_sq_y = mask_x @ y_squared
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_x = sum_x / common_days
            sum_sq_dev_x, sum_sq_dev_y = (
                sum_sq_x - sum_x * mean_x,
                sum_sq_y - sum_y * sum_y / common_days,
            )
            correlations = (x @ y - mean_x * sum_y) / np.sqrt(
                sum_sq_dev_x * sum_sq_dev_y
            )
        is_defined = (
            (common_days >= MIN_DAYS)
            & (sum_sq_dev_x > _VARIANCE_TOLERANCE * sum_sq_x)
            & (sum_sq_dev_y > _VARIANCE_TOLERANCE * sum_sq_y)
        )
        correlations[~is_defined] = -np.inf
        yield chunk, correlations


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    series = pa.Table.from_batches(batches).sort_by("asset_id")
    is_query = "searched" in series.column_names
    cells = (
        np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(_decode_probe_mask(series))))
        if is_query
        else series["cell"]
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, series.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(series)
    row = {
        "block": series["block"][0],
        "cells": np.unique(cells).tolist(),
        "series": sink.getvalue().to_pybytes(),
    }
    schema = pa.schema(
        {"block": pa.int32(), "cells": pa.list_(pa.int32()), "series": pa.binary()}
    )
    yield pa.RecordBatch.from_pylist([row], schema)


def _deserialize_block(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_py()).read_all()


def _decode_probe_mask(queries: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(queries["searched"].to_pylist()), np.uint8).reshape(
        len(queries), -1
    )


def _top_matches_in_tiles(
    count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (tile for batch in batches for tile in zip(*batch.columns))
    for _, block_tiles in groupby(tiles, lambda tile: tile[0]):
        top_matches = None
        for _, queries, targets in block_tiles:
            top_matches = top_matches or _TopKMatches(
                _deserialize_block(queries), count
            )
            top_matches.meet(_deserialize_block(targets))
        yield top_matches.rows()


class _TopKMatches:
    """Running top-k matches for a query block, sorted by descending correlation. Empty slots hold ``-inf``."""

    def __init__(self, queries: pa.Table, count: int) -> None:
        self.seekers = queries.select(["asset_id", "days", "returns"])
        self.searched = _decode_probe_mask(queries)
        self.ids = np.zeros((len(queries), count), np.int64)
        self.best = np.full((len(queries), count), -np.inf)

    def meet(self, targets: pa.Table) -> None:
        tile = pa.concat_tables(
            [
                self.seekers,
                targets.select(self.seekers.column_names).cast(self.seekers.schema),
            ]
        )
        ids = tile["asset_id"].to_numpy()
        cells = targets["cell"].to_numpy()
        values_and_mask = _centre_and_mask(tile)
        for cell in np.unique(cells).tolist():
            query_indices = np.flatnonzero(
                self.searched[:, cell // 8] & (0x80 >> cell % 8)
            )
            target_indices = len(self.seekers) + np.flatnonzero(cells == cell)
            for chunk, correlations in _iter_correlation_chunks(
                *values_and_mask, query_indices, target_indices
            ):
                has_candidate = (
                    correlations.max(axis=1).clip(-1, 1) >= self.best[chunk, -1]
                )
                self._admit(
                    chunk[has_candidate],
                    ids[target_indices],
                    correlations[has_candidate],
                )

    def rows(self) -> pa.RecordBatch:
        is_filled = self.best > -np.inf
        query_ids = np.repeat(
            self.seekers["asset_id"].to_numpy(), is_filled.sum(axis=1)
        )
        return pa.record_batch(
            {
                "asset_id": query_ids,
                "match_id": self.ids[is_filled],
                "correlation": self.best[is_filled],
            }
        )

    def _admit(
        self,
        query_indices: np.ndarray,
        target_ids: np.ndarray,
        correlations: np.ndarray,
    ) -> None:
        rows = np.arange(len(query_indices))
        count = self.best.shape[1]
        candidates = [(self.ids[query_indices], self.best[query_indices])]
        for _ in range(count):
            columns = correlations.argmax(axis=1)
            scores = correlations[rows, columns]
            candidates.append(
                (
                    target_ids[columns],
                    np.where(scores > -np.inf, scores.clip(-1, 1), -np.inf),
                )
            )
            correlations[rows, columns] = -np.inf
        ids, scores = map(np.column_stack, zip(*candidates))
        top_k_indices = rows[:, None], np.lexsort((ids, -scores))[:, :count]
        self.ids[query_indices], self.best[query_indices] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )
