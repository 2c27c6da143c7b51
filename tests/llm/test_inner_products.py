import math
import random

import numpy as np
import pyarrow as pa

from quotemill.llm import inner_products
from quotemill.llm.inner_products import top_inner_products
from quotemill.llm.queries import nearest_embeddings
from tests.llm.corpus import read, write
from tests.support import INF, NAN, assert_rows_equal

_EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "score": pa.string()}
)
_VECTORS_SCHEMA = "vec_id long, vector array<long>"


def _brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def test_report_matches_brute_force(spark, source, sample):
    rows = read(sample, "embeddings", "vec_id", "embedding")
    rows += [
        (-100, [0.0] * 64),
        (700, []),
        (701, [2.0**30] * 64),
        (702, rows[0][1]),
        rows[1],
    ]
    invalid_rows = [
        (800, None),
        (900, [1.0, None]),
        (1000, [NAN] * 64),
        (1001, [INF] * 64),
        (None, [9.0] * 64),
    ]
    write(source, "embeddings", _EMBEDDINGS_SCHEMA, rows + invalid_rows)
    items = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert_rows_equal(
        nearest_embeddings(spark, source),
        _brute_force_top_k([row for row in items if row[0] % 100 == 0], items, 10),
    )


def test_top_k_across_tiles_with_varying_norms_ties_and_duplicate_vectors(spark):
    rng = random.Random(9)
    items = [
        (n, [int(rng.gauss(0, 1 + n % 40) / (1 + axis)) for axis in range(6)])
        for n in range(400)
    ]
    items += [(1000 + n, [40, 9, 0, 0, 0, 1]) for n in range(200)]
    queries = [*items[::5], items[0]]
    result_df = top_inner_products(
        *(spark.createDataFrame(rows, _VECTORS_SCHEMA) for rows in (queries, items)),
        7,
        tile_values=300
    )
    assert_rows_equal(result_df, _brute_force_top_k(queries, items, 7))


def test_bounds_prune_most_exact_products(monkeypatch):
    rng = np.random.default_rng(10)
    mixing_matrix = (
        np.linalg.qr(rng.normal(size=(32, 32))).Q * 0.8 ** np.arange(32)[:, None]
    )
    vectors = (
        rng.normal(size=(5000, 32)) @ mixing_matrix * rng.lognormal(5, 1, (5000, 1))
    ).astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    table = pa.table({"vec_id": range(5000), "vector": vectors.tolist()})
    rotation = inner_products._singular_vectors(vectors)
    pair_counts = []
    original_exact_products = inner_products._exact_products
    monkeypatch.setattr(
        inner_products,
        "_exact_products",
        lambda *args: pair_counts.append(len(args[1]))
        or original_exact_products(*args),
    )
    queries = inner_products._TileVectors(table[-50:], rotation)
    items = inner_products._TileVectors(table, rotation)
    _, _, scores = inner_products._scan(queries, items, np.full(50, -INF), 3)
    assert np.array_equal(
        scores.reshape(50, 3), -np.sort(-vectors[-50:] @ vectors.T)[:, :3]
    )
    assert sum(pair_counts) < 0.02 * 50 * 5000


def test_dropping_excess_duplicates_preserves_top_k():
    items = [
        (1, [5, 0]),
        (1, [5, 0]),
        (2, [3, 4]),
        *((n, [5, 0]) for n in range(3, 900)),
        (900, [3, 4]),
    ]
    table = pa.table(list(zip(*items)), names=["vec_id", "vector"])
    retained_items = [
        tuple(row.values())
        for row in inner_products._drop_excess_duplicates(table, 2, 2).to_pylist()
    ]
    assert [vec_id for vec_id, _ in retained_items] == [1, 1, 2, 3, 4, 900]
    assert list(_brute_force_top_k(items[:9], retained_items, 2)) == list(
        _brute_force_top_k(items[:9], items, 2)
    )


def test_handles_fewer_than_k_items_score_overflow_and_empty_input(spark):
    items_df = spark.createDataFrame(
        [(1, [2**40, 1]), (2, [2**40]), (3, [2**20, 1])], _VECTORS_SCHEMA
    )
    assert_rows_equal(
        top_inner_products(items_df.filter("vec_id = 1"), items_df),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**60 + 1)],
    )
    assert top_inner_products(items_df, items_df.limit(0)).collect() == []
    assert top_inner_products(items_df.limit(0), items_df).collect() == []
