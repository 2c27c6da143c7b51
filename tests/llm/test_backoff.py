import math
import random
from collections import Counter

import numpy as np
import pytest

from quotemill.llm import backoff
from quotemill.llm.backoff import compute_backoff_scores
from quotemill.llm.queries import fluency_scores
from quotemill.session import checkpointed, get_shared_folder
from quotemill.sources.folders import Folder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_random_words,
    read,
    tokenize_on_whitespace,
    build_rows_with_edge_cases,
    write,
)
from tests.support import assert_rows_equal, shuffled_bytes


def _count_ngrams(text, order):
    words = tuple(tokenize_on_whitespace(text))
    counts = Counter(
        words[start : start + n]
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def _brute_force_backoff_scores(rows, order):
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(_count_ngrams(text, order))
    for doc_id, text in rows:
        words = tuple(tokenize_on_whitespace(text))
        doc_counts = _count_ngrams(text, order)
        log_score, backoff_count, unseen_count = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = full_ngram = words[max(end - order, 0) : end]
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            log_score += math.log10(
                0.4 ** (len(full_ngram) - len(ngram))
                * count
                / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            backoff_count = backoff_count + (ngram != full_ngram)
            unseen_count = unseen_count + (not ngram)
        yield doc_id, len(words), backoff_count, unseen_count, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def test_fluency_scores_match_brute_force(spark, source, small_sample):
    rows = build_rows_with_edge_cases(
        text for (text,) in read(small_sample, "documents", "text")
    )
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    assert_rows_equal(
        fluency_scores(spark, source), _brute_force_backoff_scores(rows, 3)
    )


def test_handles_skewed_ngrams_across_chunks_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(backoff, "_PARTITION_NGRAMS", 9000)
    rng = random.Random(13)
    rows = build_rows_with_edge_cases(
        " ".join(["of the"] * 5 + generate_random_words(rng, n % 30, 6))
        for n in range(300)
    )
    result = compute_backoff_scores(
        documents(spark, rows, "n_words", "data", "chunk"), order=5, chunk_bytes=700
    )
    assert_rows_equal(result, _brute_force_backoff_scores(rows, 5))


def test_two_relay_levels_match_brute_force(spark, monkeypatch):
    rng = random.Random(14)
    rows = [
        (n, " ".join(["of the"] * 2 + generate_random_words(rng, n % 12, 6)))
        for n in range(80)
    ] + [(80, None)]
    monkeypatch.setattr(
        backoff,
        "_PARTITION_NGRAMS",
        3 * sum(len(tokenize_on_whitespace(text)) for _, text in rows) // 20,
    )
    monkeypatch.setattr(backoff, "_FAN_OUT", 3)
    assert_rows_equal(
        compute_backoff_scores(documents(spark, rows), chunk_bytes=200),
        _brute_force_backoff_scores(rows, 3),
    )


@pytest.mark.parametrize(
    "partition_ngrams", [1000, 5], ids=["directly", "through relays"]
)
def test_scores_with_training_corpus_match_hand_computed_values(
    spark, monkeypatch, partition_ngrams
):
    monkeypatch.setattr(backoff, "_PARTITION_NGRAMS", partition_ngrams)
    monkeypatch.setattr(backoff, "_FAN_OUT", 4)
    training_df = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "b d e")])
    expected_score = math.log10(
        2 / 9 * 2 / 2 * 1 / 2 * 1 / 2 * (0.4**2 * 1 / 9) * (0.4**2 * 0.4 / 9)
    )
    assert_rows_equal(
        compute_backoff_scores(documents(spark, [(7, "A b d e c new")]), training_df),
        [(7, 6, 2, 1, expected_score, 10 ** (-expected_score / 6))],
    )


def test_ngrams_with_48_bit_hash_prefix_collision_are_counted_separately(spark):
    rows = list(enumerate(["w1613 w6437", "w4244 w6716", "w955 w4861", "w2844 w4603"]))
    assert_rows_equal(
        compute_backoff_scores(documents(spark, rows)),
        _brute_force_backoff_scores(rows, 3),
    )


def test_handles_empty_and_single_document_corpora(spark):
    assert compute_backoff_scores(documents(spark, [])).collect() == []
    assert_rows_equal(
        compute_backoff_scores(documents(spark, [(1, "a a")]), order=1),
        _brute_force_backoff_scores([(1, "a a")], 1),
    )


def test_shuffles_ngrams_but_not_document_text(spark, monkeypatch):
    # Use a few very long random words so that text accounts for nearly all bytes.
    rng = random.Random(15)
    rows = [
        (n, " ".join(rng.randbytes(2000).hex() for _ in range(3))) for n in range(50)
    ]
    checkpointed_dfs = []
    monkeypatch.setattr(
        backoff,
        "checkpointed",
        lambda df: checkpointed_dfs.append(df) or checkpointed(df),
    )
    scores = compute_backoff_scores(checkpointed(documents(spark, rows)))
    assert len(scores.collect()) == len(rows)
    assert (
        0
        < sum(map(shuffled_bytes, [*checkpointed_dfs, scores]))
        < 0.05 * sum(len(text) for _, text in rows)
    )


def test_scores_chunks_without_words_and_cleans_up_temporary_tables(spark):
    rows = [(1, None), (2, " ")]
    tables_before = spark.catalog.listTables()
    scores = compute_backoff_scores(documents(spark, rows))
    assert spark.catalog.listTables() == tables_before and not Folder(
        spark, get_shared_folder(spark)
    ).names("buckets-*")
    assert_rows_equal(scores, _brute_force_backoff_scores(rows, 3))


@pytest.mark.parametrize("bits", [0, 8, 9, 43, 64])
def test_bit_packing_round_trips_with_low_overhead(bits):
    numbers = np.random.default_rng(16).integers(1 << bits, size=9000, dtype=np.uint64)
    packed = backoff._pack(numbers)
    assert backoff._unpack(packed).tolist() == numbers.tolist()
    assert 8 * len(packed) < (bits + 1) * len(numbers)
