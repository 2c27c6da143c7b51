"""Exact set-similarity comparisons within groups, split into tiles of bounded size regardless of group size.

Each row of ``seats`` assigns a set to a ``group`` as a query (``asks``), a member (``answers``), or both.
A *link* is a pair of sets whose Jaccard similarity meets the threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.blocks import (
    Columns,
    map_groups,
    offsets_to_parent_indices,
    flatten_list_array,
)
from quotemill.operators.skew import (
    broadcast_if_small,
    lookup_join,
    repartition_for_parallelism,
)
from quotemill.sources.scratch import Materializer

# Each side of a tile holds about a million tokens. A set counts as at least 2,048, capping a side at about 512 sets.
_TILE_TOKENS, _MIN_WEIGHT = 1 << 20, 2048

# Maximum number of cells in the dense matrices that a tile multiplies at a time.
_MAX_DENSE_CELLS = 1 << 22


def find_all_links(seats: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each query ``set_id`` with every member ``other_id`` of its group that meets the similarity threshold."""

    def find_pairs(tile: pa.Table) -> Columns:
        ids = tile["set_id"].to_numpy()
        return [ids[rows] for rows in _find_linked_rows(tile, threshold)]

    return map_groups(
        repartition_for_parallelism(_assign_tiles(seats), ["tile"]),
        ["tile"],
        "set_id long, other_id long",
        find_pairs,
    )


def count_linked_copies(seats: DataFrame, threshold: Fraction) -> DataFrame:
    """For each linked ``set_id``, sum the ``copies`` of the sets it links to, without materializing pairs as rows.

    A link between two members of a group is found in both directions. A link from a non-member query is found
    only once, so it is counted for both endpoints.
    """

    def sum_linked_copies(tile: pa.Table) -> Columns:
        query_rows, member_rows = _find_linked_rows(tile, threshold)
        copies = tile["copies"].to_numpy()
        is_non_member = ~tile["is_member"].to_numpy()[query_rows]
        endpoints = np.append(query_rows, member_rows[is_non_member])
        neighbors = np.append(member_rows, query_rows[is_non_member])
        totals = np.bincount(endpoints, copies[neighbors], len(tile)).astype(np.int64)
        return tile["set_id"].to_numpy()[totals > 0], totals[totals > 0]

    tiles = repartition_for_parallelism(
        _assign_tiles(seats.withColumn("is_member", col("answers"))), ["tile"]
    )
    partial_counts = map_groups(
        tiles, ["tile"], "set_id long, linked long", sum_linked_copies
    )
    return partial_counts.groupBy("set_id").agg(F.sum("linked").alias("linked"))


def find_spanning_links(
    seats: DataFrame, sets: DataFrame, threshold: Fraction, materializer: Materializer
) -> DataFrame:
    """Return a linear number of (``set_id``, ``other_id``) edges with the same components as ``find_all_links``.

    The first pass compares every query with one tile's worth of its group's members, the *pilots*, which resolves
    all but oversized groups. In those, the sets now connected to the most central member form the *core* and are
    not compared with each other, so a large cluster of near-duplicates takes linear work. Pairs of *weak* sets are
    also skipped, because they have too many unique tokens to be the smaller side of a link.
    """
    is_link = col("set_id") != col("other_id")
    numerator = threshold.numerator
    is_weak_set = (numerator + threshold.denominator) * size("tokens").cast(
        "long"
    ) < 2 * numerator * col("size")
    pilot_tiles = _assign_pilot_tiles(
        seats.withColumn("weak", is_weak_set), materializer
    )
    first_pass = materializer(
        _connect(pilot_tiles, threshold).filter(is_link | col("waits"))
    )
    links = first_pass.select("set_id", "other_id").filter(is_link)
    pending = first_pass.filter("waits")
    if pending.filter(~col("in_core")).isEmpty():
        return links

    kinds = [
        (in_core, is_weak) for in_core in (False, True) for is_weak in (False, True)
    ]
    kind = explode(array(*(array(*map(lit, flags)) for flags in kinds)))
    regrouped = pending.withColumn("kind", kind).select(
        "set_id",
        "size",
        struct("group", "kind").alias("group"),
        (~(col("in_core") & col("kind")[0]) & ~(col("weak") & col("kind")[1])).alias(
            "asks"
        ),
        (col("is_member") & (col("kind") == array("in_core", "weak"))).alias("answers"),
    )
    tiles = (
        _assign_tiles(regrouped)
        .join(sets.select("set_id", "tokens"), "set_id")
        .withColumn("leads", lit(False))
    )
    return links.union(
        _connect(tiles, threshold).select("set_id", "other_id").filter(is_link)
    )


def _compute_tile_grids(seats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each group's tile grid: ``rows`` of queries by ``columns`` of members. Drop groups missing a side."""
    weight = greatest("size", lit(_MIN_WEIGHT))
    num_rows, num_columns = (
        ceil(F.sum(when(col(side), weight)) / _TILE_TOKENS)
        for side in ("asks", "answers")
    )
    return (
        seats.groupBy("group")
        .agg(num_rows.alias("rows"), num_columns.alias("columns"), *extra_aggs)
        .dropna()
    )


def _own(dimension_col: str) -> Column:
    return pmod(xxhash64("set_id", lit(dimension_col)), col(dimension_col))


def _index_range(dimension_col: str) -> Column:
    return sequence(lit(0), col(dimension_col) - 1)


def _assign_tiles(seats: DataFrame) -> DataFrame:
    """Replicate rows with a ``tile`` key so that each query-member pair in a group shares exactly one tile."""

    def build_assignment(row: Column, column: Column, is_query: bool) -> Column:
        return struct(
            xxhash64("group", row, column).alias("tile"),
            lit(is_query).alias("is_query"),
        )

    query_tiles = transform(
        _index_range("columns"),
        lambda column: build_assignment(_own("rows"), column, True),
    )
    member_tiles = transform(
        _index_range("rows"), lambda row: build_assignment(row, _own("columns"), False)
    )
    assignments = flatten(
        array_compact(
            array(when(col("asks"), query_tiles), when(col("answers"), member_tiles))
        )
    )
    tiled = lookup_join(seats, _compute_tile_grids(seats), ["group"]).select(
        *seats.drop("group").columns, inline(assignments)
    )
    return tiled.withColumns({"asks": col("is_query"), "answers": ~col("is_query")})


def _assign_pilot_tiles(seats: DataFrame, materializer: Materializer) -> DataFrame:
    """Add a ``tile`` key that pairs each query with its group's pilots. ``waits`` flags rows with comparisons left."""
    most_central = F.max(when(col("answers"), struct("centrality", "set_id")))["set_id"]
    oversized_groups = broadcast_if_small(
        _compute_tile_grids(seats, most_central.alias("leader")).filter("rows > 1"),
        materializer,
    )
    with_grids = seats.join(oversized_groups, "group", "left").fillna(
        1, ["rows", "columns"]
    )

    is_leader = col("set_id").eqNullSafe(col("leader"))
    is_pilot = col("answers") & (is_leader | (_own("columns") == 0))
    is_query = col("row") == _own("rows")
    row_indices = when(is_pilot, _index_range("rows")).otherwise(array(_own("rows")))
    return with_grids.withColumn("row", explode(row_indices)).select(
        *("set_id", "size", "tokens", "group", "weak"),
        xxhash64("group", "row").alias("tile"),
        col("answers").alias("is_member"),
        is_query.alias("asks"),
        is_pilot.alias("answers"),
        is_leader.alias("leads"),
        (~is_pilot & (col("columns") > 1)).alias("waits"),
    )


def _connect(seats: DataFrame, threshold: Fraction) -> DataFrame:
    """Label each row with its connected component within its tile.

    ``other_id`` is the component's minimum set id, and ``in_core`` is true if the component contains the group leader.
    """
    passthrough = seats.drop("tokens", "tile")
    column_names = passthrough.columns

    def label_components(tile: pa.Table) -> Columns:
        ids, nodes = np.unique(tile["set_id"].to_numpy(), return_inverse=True)
        roots = _find_component_roots(
            len(ids), *(nodes[rows] for rows in _find_linked_rows(tile, threshold))
        )[nodes]
        in_core = np.isin(roots, roots[tile["leads"].to_numpy()][:1])
        return (
            *(tile[name].combine_chunks() for name in column_names),
            ids[roots],
            in_core,
        )

    schema = (
        f"{passthrough.schema.toNullable().toDDL()}, other_id long, in_core boolean"
    )
    return map_groups(
        repartition_for_parallelism(seats, ["tile"]), ["tile"], schema, label_components
    )


def _find_linked_rows(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked query-member pairs, computing overlaps by chunked incidence matrix products."""
    queries, members = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("asks", "answers")
    )
    tokens, offsets = flatten_list_array(tile["tokens"])
    vocabulary, columns = np.unique(tokens, return_inverse=True)
    rows = offsets_to_parent_indices(offsets)
    chunk_width = min(max(_MAX_DENSE_CELLS // len(tile), 1), len(vocabulary))
    overlaps = np.zeros((len(queries), len(members)), np.int64)
    for start in range(0, len(vocabulary), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        chunk = np.zeros((len(tile), chunk_width), np.float32)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (chunk[queries] @ chunk[members].T).astype(np.int64)

    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    union_sizes = np.add.outer(sizes[queries], sizes[members]) - overlaps
    is_similar = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    query_indices, member_indices = np.nonzero(
        is_similar & (ids[queries, None] != ids[members])
    )
    return queries[query_indices], members[member_indices]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component, given the edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
