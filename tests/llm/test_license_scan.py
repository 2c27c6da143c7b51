import random

import pytest

from quotemill.llm.license_scan import scan_licenses
from quotemill.llm.license_texts import TEMPLATES
from quotemill.llm.queries import license_report
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    alphanumeric_words,
    documents,
    read,
    build_rows_with_edge_cases,
    write,
)
from tests.support import assert_rows_equal, collect_sorted_rows

_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def test_base_phrases_match_brute_force_and_appear_in_final_labels(
    spark, source, sample
):
    rng = random.Random(8)
    fragments = [
        "MIT",
        "MİT",
        "Apache",
        "general",
        "Public",
        "LICENSE",
        "licenses",
        " ",
        " ",
        "-",
        "\n",
        " ",
        "_",
    ]
    random_texts = (" ".join(rng.choices(fragments, k=25)) for _ in range(300))
    sample_texts = [text for (text,) in read(sample, "documents", "text")]
    rows = build_rows_with_edge_cases(
        ["Under the MIT license. " * 3000, *sample_texts, *random_texts]
    )
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    report = collect_sorted_rows(license_report(spark, source))
    expected = []
    for doc_id, text in rows:
        words = tuple(alphanumeric_words(text))
        labels_by_pos = {
            pos: label
            for pos in range(len(words))
            for phrase, label in _LICENSE_PHRASES.items()
            if words[pos : pos + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(labels_by_pos.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_pos),
                min(labels_by_pos, default=None),
                max(labels_by_pos, default=None),
                labels,
            )
        )
    assert_rows_equal([row[:6] for row in report], expected)
    for doc_id, *_, base_labels, labels, score in report:
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(labels) == (score > 0)
        if doc_id in range(1, len(sample_texts) + 1):
            assert bool(labels) == any(
                keyword in sample_texts[doc_id - 1].lower()
                for keyword in ("license", "rights reserved")
            )


def test_detects_every_template_with_correct_label(spark):
    result_df = scan_licenses(
        documents(
            spark,
            [(n, f"Two words. {text} More.") for n, (_, text) in enumerate(TEMPLATES)],
        )
    )
    notices_by_doc_id = dict(collect_sorted_rows(result_df, "doc_id", "notices"))
    for doc_id, (label, text) in enumerate(TEMPLATES):
        assert notices_by_doc_id[doc_id] == [
            {
                "start": 2,
                "end": 2 + len(alphanumeric_words(text)),
                "label": label,
                "similarity": 1,
            }
        ]


def test_merges_edited_notices_across_diagonals_and_rejects_fragments(spark):
    words = [f"w{n}" for n in range(40)]
    variants = [
        ([*words[:10], "new", "words", *words[10:25], *words[26:]], [(0, 41, 37 / 40)]),
        ([*words[:10], "new", *words[10:20], *words[21:]], [(0, 40, 38 / 40)]),
        ([*words[:20], "other", *words[21:]], [(0, 40, 39 / 40)]),
        (words + words, [(0, 40, 1), (40, 80, 1)]),
        (words[:32], [(0, 32, 0.8)]),
        (words[:31], []),
        (words[20:] + words[:20], []),
    ]
    docs_df = documents(
        spark,
        [(n, " ".join(text)) for n, (text, _) in enumerate(variants)],
        "words",
        "start",
        "notices",
    )
    notices_by_doc_id = dict(
        collect_sorted_rows(
            scan_licenses(docs_df, [("own", " ".join(words))]), "doc_id", "notices"
        )
    )
    for doc_id, (_, expected) in enumerate(variants):
        assert [
            (span["start"], span["end"], span["similarity"])
            for span in notices_by_doc_id[doc_id]
        ] == expected


def _scan_license_notices(spark, texts, templates=TEMPLATES):
    notices_by_doc_id = dict(
        collect_sorted_rows(
            scan_licenses(documents(spark, enumerate(texts)), templates),
            "doc_id",
            "notices",
        )
    )
    return [
        [tuple(notice.values()) for notice in notices_by_doc_id[n]]
        for n in range(len(texts))
    ]


def test_match_extends_past_edits_near_notice_boundaries(spark):
    # These notices are synthetic; each differs from its template by one word.
    texts = [
        "Licensed under CC BY-SA 3.0",
        "See: Distributed under a Boost Software License, Version 1.0 here",
    ]
    assert _scan_license_notices(spark, texts) == [
        [(0, 7, "cc-by-sa", 6 / 7)],
        [(1, 10, "boost", 8 / 9)],
    ]


def test_matches_template_with_repeated_ngrams(spark):
    assert _scan_license_notices(
        spark, ["so a b c a b c a b"], [("own", "a b c a b c a b")]
    ) == [[(1, 9, "own", 1)]]


def test_similarity_matches_optimal_semi_global_alignment(spark):
    rng = random.Random(9)
    template = [f"w{n}" for n in (*range(12), *range(4), *range(12, 22), *range(5, 9))]
    texts, expected = [], []
    for _ in range(400):
        words = list(template)
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(3)
        words = ["before"] * rng.randrange(9) + words + ["after"] * rng.randrange(9)
        distances = [0] * (len(words) + 1)
        for template_word in template:
            prev_distances = distances
            distances = [distances[0] + 1]
            for pos, word in enumerate(words):
                distances.append(
                    min(
                        distances[pos] + 1,
                        prev_distances[pos + 1] + 1,
                        prev_distances[pos] + (word != template_word),
                    )
                )
        texts.append(" ".join(words))
        expected.append([(30 - min(distances)) / 30] if min(distances) <= 6 else [])
    notices_per_text = _scan_license_notices(
        spark, texts, [("own", " ".join(template))]
    )
    assert [
        [similarity for *_, similarity in notices] for notices in notices_per_text
    ] == expected


def test_handles_empty_input_and_rejects_oversized_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates may have"):
        scan_licenses(documents(spark, []), [("long", "word " * 10_000)])
