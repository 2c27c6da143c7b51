import random

from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import decontamination
from quotemill.llm.decontamination import decontaminate
from quotemill.llm.queries import contamination_report
from quotemill.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    documents,
    read,
    sha256_hex,
    table,
    build_rows_with_edge_cases,
    write,
)
from tests.support import assert_rows_equal, collect_sorted_rows

_WORD_IDS_STRATEGY = st.lists(st.integers(0, 2), max_size=9)


def _brute_force_contamination(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = corpus.alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = corpus.alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@settings(max_examples=800, deadline=None)
@given(st.lists(_WORD_IDS_STRATEGY, max_size=5), _WORD_IDS_STRATEGY, st.integers(1, 4))
def test_automaton_finds_all_matching_windows_and_longest_match(items, words, window):
    def occurs_in(ngram, item):
        return bytes(ngram) in bytes(item)

    def longest_match_ending_at(end):
        return max(
            end - start
            for start in range(end)
            for item in items
            if occurs_in(words[start:end], item)
        )

    expected = {
        (start, start + width, item_id, longest_match_ending_at(start + width))
        for item_id, item in enumerate(items)
        if (width := min(len(item), window))
        for start in range(len(words) - width + 1)
        if occurs_in(words[start : start + width], item)
    }
    automaton = SuffixAutomaton(enumerate(items), window)
    matches = automaton.occurrences(words)
    assert {
        (start, end, item_id, longest_match)
        for start, end, state, longest_match in matches
        for item_id in automaton.items[state]
    } == expected


def test_report_matches_brute_force(spark, source, sample):
    edge_case_items = [
        (900, None),
        (901, "?"),
        (1000, "Short, ITEM"),
        (99, "short item"),
        (99, "short item"),
        (None, "x"),
    ]
    items = [
        *read(sample, "benchmark", "item_id", "text"),
        *edge_case_items,
        (7, "the same " * 7),
    ]
    boundary_texts = [
        "short item" + " filler" * 38,
        "short item" + " filler" * 39,
        "ends short",
        "item begins",
    ]
    rows = build_rows_with_edge_cases(
        [*boundary_texts, *(text for (text,) in read(sample, "documents", "text"))]
    )
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    write(source, "benchmark", BENCHMARK_SCHEMA, items)
    expected = [
        (*fields, len(ids), sha256_hex(",".join(ids)), is_contaminated)
        for *fields, ids, is_contaminated in _brute_force_contamination(rows, items)
    ]
    assert sum(row[-1] for row in expected) > 8
    assert_rows_equal(
        contamination_report(spark, source).drop("longest_match"), expected
    )


def test_sharded_benchmark_matches_brute_force(spark):
    rng = random.Random(2)
    items = [
        (n, " ".join(corpus.generate_random_words(rng, rng.randrange(2, 9), 4)))
        for n in range(12)
    ]
    rows = build_rows_with_edge_cases(
        " ".join(corpus.generate_random_words(rng, 40, 5)) for _ in range(30)
    )
    docs_df = documents(spark, rows, "n_hit", "found", "digest")
    benchmark_df = spark.createDataFrame(table(BENCHMARK_SCHEMA, items))
    result_df = decontaminate(docs_df, benchmark_df, window=4, shard_bytes=70)
    assert_rows_equal(
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        _brute_force_contamination(rows, items, 4),
    )


def test_sharded_benchmark_is_not_collected_to_driver(spark, sample, monkeypatch):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = collect_sorted_rows(decontaminate(docs_df, benchmark_df))
    collected_columns = []
    original_to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    monkeypatch.setattr(decontamination, "_LANE_BYTES", 200)
    text_bytes = sum(len(text or "") for (text,) in read(sample, "benchmark", "text"))
    result_df = decontaminate(docs_df, benchmark_df, shard_bytes=text_bytes // 3)
    assert "text" not in collected_columns
    assert_rows_equal(result_df, expected)


def test_removes_spans_based_on_length_or_coverage(spark):
    benchmark_df = spark.createDataFrame(
        table(BENCHMARK_SCHEMA, [(1, "a b ç d e"), (2, "tiny")])
    )
    filler = " zz" * 200
    texts = [f"É: A, b ç-d! so tiny{filler}", "so tiny.", None]
    result_df = decontaminate(
        documents(spark, enumerate(texts)), benchmark_df, window=3
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "longest_match", "clean_text"
    ) == [
        (0, False, 4, f"É: ! so tiny{filler}"),
        (1, True, 1, "so ."),
        (2, False, 0, ""),
    ]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    empty_benchmark_df = spark.createDataFrame(table(BENCHMARK_SCHEMA, []))
    assert decontaminate(documents(spark, []), empty_benchmark_df).collect() == []
    assert collect_sorted_rows(
        decontaminate(documents(spark, [(1, "a b")]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
