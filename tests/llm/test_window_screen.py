import random

import pyarrow as pa
import pytest

from quotemill.llm.window_screen import WindowFilter
from quotemill.llm.words import NOT_ALPHANUMERIC, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, alphanumeric_words, generate_random_words


def _tokenize_texts(texts):
    return split_words(pa.array(texts, pa.string()).fill_null(""), NOT_ALPHANUMERIC)


def _find_candidate_passages(items, texts, window, text_bytes):
    window_filter = WindowFilter(window, text_bytes)
    for shard in (items[::2], [], items[1::2]):
        window_filter.add(_tokenize_texts(shard))
    rows, starts, passages = window_filter.passages(_tokenize_texts(texts))
    return [
        (row, start, alphanumeric_words(text.decode()))
        for row, start, text in zip(rows, starts, passages)
    ]


@pytest.mark.parametrize("text_bytes", [0, 10_000], ids=["overfull", "roomy"])
@pytest.mark.parametrize("window", [1, 4])
def test_every_matching_ngram_is_contained_in_a_candidate_passage(window, text_bytes):
    rng = random.Random(window)
    items = [
        None,
        "",
        "Straße 😀",
        *(" ".join(generate_random_words(rng, count, 6)) for count in (2, 3, 4, 9, 30)),
    ]
    texts = [
        *EDGE_CASE_TEXTS[:8],
        "A STRAßE, 😀!",
        *(", ".join(generate_random_words(rng, count, 8)) for count in range(60)),
    ]
    ngrams = {
        tuple(words[offset : offset + window])
        for words in filter(None, map(alphanumeric_words, items))
        for offset in range(max(len(words) - window + 1, 1))
    }
    passages = _find_candidate_passages(items, texts, window, text_bytes)
    for row, words in enumerate(map(alphanumeric_words, texts)):
        row_passages = [
            (start, passage)
            for passage_row, start, passage in passages
            if passage_row == row
        ]
        assert all(
            words[start : start + len(passage)] == passage
            for start, passage in row_passages
        )
        for offset in range(len(words)):
            for ngram in (
                ngram
                for ngram in ngrams
                if tuple(words[offset : offset + len(ngram)]) == ngram
            ):
                assert any(
                    start <= offset and offset + len(ngram) <= start + len(passage)
                    for start, passage in row_passages
                )


def test_false_positive_rate_is_low_on_clean_corpus():
    rng = random.Random(3)
    items, texts = (
        [" ".join(generate_random_words(rng, 500)) for _ in range(200)]
        for _ in range(2)
    )
    passages = _find_candidate_passages(items, texts, 13, sum(map(len, items)))
    assert sum(len(passage) for *_, passage in passages) < 0.002 * 500 * 200


def test_empty_items_or_texts_return_no_passages():
    assert (
        _find_candidate_passages([], ["some words"], 13, 0)
        == _find_candidate_passages(["some words"], [], 13, 10)
        == []
    )
