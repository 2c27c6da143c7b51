import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from quotemill.llm import set_tiles, token_groups
from quotemill.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_classes,
)
from quotemill.llm.queries import near_duplicate_report
from quotemill.operators import graph, skew
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read,
    tokenize_on_whitespace,
    write,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def _build_shingles(text, width):
    words = tokenize_on_whitespace(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def _links(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if (
            left
            and right
            and min(len(left), len(right))
            >= 0.99 * float(threshold) * max(len(left), len(right))
        ):
            if (overlap := len(left & right)) and overlap >= threshold * (
                len(left) + len(right) - overlap
            ):
                yield left_id, right_id


def brute_force_connected_components(rows, width=5, threshold=Fraction(4, 5)):
    shingle_sets = {doc_id: _build_shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in _links(shingle_sets, threshold):
        if components[left_id] is not components[right_id]:
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id, _ in rows
    ]


def _generate_near_duplicate_texts(rng, count):
    """Generate texts derived from one another by small edits, with shuffled IDs. Many share a common passage."""
    shared_passage = generate_random_words(rng, 20)
    texts = []
    for _ in range(count):
        if not texts or rng.random() < 0.04:
            words = generate_random_words(
                rng, rng.randrange(3, 50)
            ) + shared_passage * rng.randrange(2)
        else:
            words = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = generate_random_words(
                    rng, rng.randrange(3), 6
                )
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


def test_report_matches_brute_force(spark, source, sample):
    words = [f"edge{n}" for n in range(104)]
    boundary_texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
        "a b",
        "A\tb ",
        "a b c",
    ]
    edge_cases = [*boundary_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "the same " * 9]
    rows = [
        *read(sample, "documents", "doc_id", "text"),
        *enumerate(edge_cases, 5000),
        (5000, edge_cases[0]),
    ]
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    assert_rows_equal(
        near_duplicate_report(spark, source).drop("class_id"),
        brute_force_connected_components(rows),
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate a large corpus by forcing small tiles, many frequent tokens and no broadcast hints."""
    monkeypatch.setattr(set_tiles, "_TILE_TOKENS", 5 * set_tiles._MIN_WEIGHT)
    monkeypatch.setattr(token_groups, "_RARE_SETS", 10)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(graph, "MAX_BROADCAST_EDGES", 0)


def test_components_include_transitive_matches_across_tiles(spark, as_if_large):
    rows = _generate_near_duplicate_texts(random.Random(11), 500)
    rows += rows[::9]
    result_df = near_duplicate_components(
        documents(spark, rows, "size", "document", "set_id"), width=3, threshold=0.75
    )
    assert_rows_equal(
        result_df.drop("class_id"),
        brute_force_connected_components(rows, 3, Fraction(3, 4)),
    )


def test_finds_all_similar_class_pairs(spark, as_if_large):
    rows = _generate_near_duplicate_texts(random.Random(12), 700)
    class_ids = {
        _build_shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected = list(
        _links(
            {doc_id: shingles for shingles, doc_id in class_ids.items()}, Fraction(4, 5)
        )
    )
    assert len(expected) > 300
    assert_rows_equal(find_similar_classes(documents(spark, rows), width=2), expected)


def test_link_counts_match_brute_force(spark, as_if_large):
    rows = [
        *_generate_near_duplicate_texts(random.Random(12), 400),
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 400),
    ]
    rows += rows[::9]
    shingle_sets = {
        row_index: _build_shingles(text, 2) for row_index, (_, text) in enumerate(rows)
    }
    link_counts = Counter(
        endpoint for link in _links(shingle_sets, Fraction(4, 5)) for endpoint in link
    )
    class_ids = {
        _build_shingles(text, 2): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    expected = [
        (
            doc_id,
            class_ids[shingle_sets[n]] if shingle_sets[n] else doc_id,
            link_counts[n],
        )
        for n, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(
        count_links(documents(spark, rows, "copies", "n_links"), width=2), expected
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "_TILE_TOKENS", 20 * set_tiles._MIN_WEIGHT)
    row_counts = []
    original_connect = set_tiles._connect
    monkeypatch.setattr(
        set_tiles,
        "_connect",
        lambda df, threshold: row_counts.append(df.count())
        or original_connect(df, threshold),
    )
    words = generate_random_words(random.Random(14), 200)
    rows = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]]))
        for n in range(1000)
    ]
    assert set(
        collect_sorted_rows(
            near_duplicate_components(documents(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(row_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (2, "a b", "y"),
        (2, "a b", "x"),
        (3, "A B"),
        (None, "a b"),
        (None, "own"),
        (2, "other"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "row", "document"))
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "row", "document"]
    expected = [
        (2, "a b", "x"),
        (None, "own", None),
        (2, "other", None),
        (4, None, None),
        (5, "", None),
    ]
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "lang"), expected
    )


def test_handles_empty_input(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
    assert count_links(documents(spark, [])).collect() == []
