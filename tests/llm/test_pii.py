"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.pii import (
    estimate_accuracies,
    detect_pii,
    train_span_model,
    label_candidates,
)
from quotemill.llm.pii_candidates import BASE_KINDS, find_base_spans
from quotemill.llm.queries import personal_data_report
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read,
    sha256_hex,
    format_spans,
    build_rows_with_edge_cases,
    write,
)
from tests.support import assert_rows_equal, collect_sorted_rows

_TEXT_FRAGMENTS = [
    *"@@..+-_ (a)019é",
    "255",
    "256",
    "1.2.",
    "b.c",
    "4111 1111 1111 1111",
    "+1 555",
    "0100",
]


def _find_expected_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert list(find_base_spans(text)) == _find_expected_pii_spans(text)


def test_report_includes_all_base_spans_without_false_positives(spark, source, sample):
    tricky_texts = [
        "😀 a@b.c_d@e.f 1.2.3.4.5 256.1.1.1.1 0001.2.3.4",
        "+1.22.33.44.55 and 4111-1111-1111-1111, 4111111111111112",
    ]
    rows = build_rows_with_edge_cases(
        [*tricky_texts, *(text for (text,) in read(sample, "documents", "text"))]
    )
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    expected = []
    for doc_id, text in rows:
        spans = [] if text in EDGE_CASE_TEXTS else _find_expected_pii_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (doc_id, *counts, sha256_hex(format_spans(spans)), format_spans(spans))
        )
    assert_rows_equal(personal_data_report(spark, source), expected)


def test_classifier_detects_spans_supported_by_labeling_functions(spark):
    cases = {
        "Please ask Mr John Smith about it": ["John Smith"],
        "The patient was born 1984-03-07 in town": ["1984-03-07"],
        "The patch was released 2021-03-07": [],
        "My SSN is 219-09-9998.": ["219-09-9998"],
        "See invoice 000-00-0000": [],
        "Call me on (202) 555-0143": ["(202) 555-0143"],
        "IBAN DE89 3704 0044 0532 0130 00 please": ["DE89 3704 0044 0532 0130 00"],
        "write to jo [at] gmail [dot] com": ["jo [at] gmail [dot] com"],
        "I live at 12 Maple Street": ["12 Maple Street"],
        "by the Free Software Foundation": [],
        "it was Very Nice indeed": [],
    }
    texts = list(cases)
    spans_by_doc_id = dict(
        collect_sorted_rows(
            detect_pii(
                documents(spark, enumerate(texts), "spans", "candidates", "kind")
            )
        )
    )
    assert {
        text: [text[s["start"] : s["end"]] for s in spans_by_doc_id[n]]
        for n, text in enumerate(texts)
    } == cases


def test_classifier_learns_names_missing_from_gazetteer(spark):
    texts = [
        f"{cue} Zorblat Quinn was here"
        for cue in ("dear", "signed", "patient", "author")
        for _ in range(50)
    ]
    model = train_span_model(
        label_candidates(documents(spark, enumerate([*texts, *["so Very Nice"] * 50])))
    )
    result_df = detect_pii(
        documents(spark, [(0, "and Zorblat Quinn was"), (1, "and Very Nice was")]),
        model,
        threshold=0,
    )
    (_, [name_span]), (_, [non_name_span]) = collect_sorted_rows(result_df)
    assert name_span["probability"] > non_name_span["probability"] + 0.2


def test_expectation_maximisation_recovers_labeling_function_accuracies():
    rng = random.Random(1)
    true_accuracies = [0.95, 0.85, 0.7, 0.6]
    labels = [1 if rng.random() < 0.25 else -1 for _ in range(30_000)]
    votes = [
        [
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in true_accuracies
        ]
        for label in labels
    ]
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_accuracies, abs=0.02)


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).collect() == []
