import random
from itertools import pairwise
from os.path import commonprefix

from quotemill.llm.line_dedup import remove_repeated_lines
from quotemill.llm.queries import deduplicated_lines
from quotemill.llm.suffix_array import build_suffix_array
from quotemill.session import checkpointed
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force_deduplicate_lines(rows, min_chars=50):
    """Deduplicate lines by comparing the suffix at each line with every earlier suffix that starts with that line."""
    suffixes_by_line, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = text.split("\n") if text else [], set()
        for start, line in enumerate(lines):
            earlier_suffixes = suffixes_by_line.setdefault(line, [])
            longest_match = max(
                (commonprefix([lines[start:], suffix]) for suffix in earlier_suffixes),
                key=len,
                default=[],
            )
            if (
                any(map(str.isalnum, "".join(longest_match)))
                or sum(len(line) + 1 for line in longest_match) >= min_chars
            ):
                removed.update(range(start, start + len(longest_match)))
            earlier_suffixes.append(lines[start:])
        deduplicated_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            sorted(removed),
            text and deduplicated_text,
        )
    return [results[row] for row in rows]


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(6)
    sequences = [rng.choices("ab", k=rng.randrange(1, 14)) for _ in range(25)] + [
        ["a"] * 15,
        ["c", "d"],
    ]
    sequences += sequences[:3]
    sequences_df = spark.createDataFrame(
        enumerate(sequences), "sequence int, symbols array<string>"
    )
    suffix_rows = build_suffix_array(
        sequences_df.withColumn("notes", sequences_df["symbols"]), checkpointed, head=2
    ).collect()

    def get_suffix(position):
        return sequences[position.sequence][position.offset :]

    sorted_suffixes = sorted(
        symbols[start:] for symbols in sequences for start in range(len(symbols))
    )
    actual = sorted(
        (row.rank, get_suffix(row.previous), get_suffix(row.suffix), row.lcp)
        for row in suffix_rows
    )
    assert all(row.note == get_suffix(row.suffix)[0] for row in suffix_rows)
    assert actual == [
        (rank, *pair, len(commonprefix(pair)))
        for rank, pair in enumerate(pairwise(sorted_suffixes), 2)
    ]


def test_nested_and_overlapping_repeats_match_brute_force(spark):
    rng = random.Random(7)
    lines = ["", "}", "ab", "abc", "a longer one", "é😀", "ab\r"]
    texts = [
        "\n".join(
            rng.choice([*lines, f"u{rng.random()}"])
            for _ in range(rng.randrange(1, 25))
        )
        for _ in range(120)
    ]
    rows = list(
        enumerate(
            [*texts, *texts[:10], *[texts[11]] * 60, "z\n" * 40, *EDGE_CASE_TEXTS], -5
        )
    )
    rows += [rows[0], rows[125], (None, texts[1])]
    result_df = remove_repeated_lines(
        documents(spark, rows, "document", "removed_lines", "n_lines", "lines"),
        min_chars=9,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "document",
        "lines",
        "removed_lines",
        "n_lines",
    ]
    assert_rows_equal(
        collect_sorted_rows(result_df, "doc_id", "n_lines", "removed_lines", "text"),
        brute_force_deduplicate_lines(rows, 9),
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = brute_force_deduplicate_lines(
        read(sample, "documents", "doc_id", "text")
    )
    assert 50 < sum(bool(removed) for _, _, removed, _ in expected) < len(expected)
    assert_rows_equal(deduplicated_lines(spark, sample).drop("n_removed"), expected)


def test_removes_isolated_short_duplicates_but_keeps_formatting_lines(spark):
    removable_lines = ["Share this page with a friend.", "Menu", "漢", "7", "-" * 49]
    formatting_lines = ["", "}", "* * *", "-" * 48]
    lines = removable_lines + formatting_lines
    rows = [(n, f"before {n}\n{line}\nafter {n}") for n, line in enumerate(lines * 2)]
    removed_by_doc_id = dict(
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "removed_lines"
        )
    )
    assert [removed_by_doc_id[n] for n, _ in rows] == [[]] * len(lines) + [[1]] * len(
        removable_lines
    ) + [[]] * len(formatting_lines)


def test_keeps_shared_line_once_when_texts_have_same_doc_id(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "common\nfirst"), (1, "common\nsecond")]), min_chars=1
    )
    assert sorted(
        removed for (removed,) in collect_sorted_rows(result_df, "removed_lines")
    ) == [[], [0]]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
