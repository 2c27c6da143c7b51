import random
import zlib

import numpy as np
import pytest

from quotemill.llm.language import (
    LanguageModel,
    design_codewords,
    identify_languages,
    train_language_model,
)
from quotemill.llm.queries import language_report
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    read,
    build_rows_with_edge_cases,
    write,
)
from tests.support import collect_sorted_rows


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_without_label_leakage(spark, source, sample):
    rows = read(sample, "documents", "doc_id", "text", "lang")
    write(
        source,
        "documents",
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "leak" if _is_held_out(doc_id) else lang)
            for doc_id, text, lang in rows
        ],
    )
    report = collect_sorted_rows(language_report(spark, source))
    true_labels = {doc_id: lang for doc_id, _, lang in rows}
    assert len(report) == len(rows)
    assert all(
        held_out == _is_held_out(doc_id) and 0 <= score <= 1 and lang_pred != "leak"
        for doc_id, held_out, lang_pred, score, _ in report
    )
    assert (
        np.mean(
            [
                lang_pred == true_labels[doc_id]
                for doc_id, held_out, lang_pred, *_ in report
                if held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([ambiguous for *_, ambiguous in report]) <= 0.01


@pytest.mark.parametrize("languages", [4, 7, 20])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = design_codewords(languages)
    model = LanguageModel(
        list(map(str, range(languages))),
        codewords,
        np.empty(0),
        np.ones(codewords.shape),
    )
    for bit in range(codewords.shape[1]):
        corrupted = codewords * np.where(np.arange(codewords.shape[1]) == bit, -1, 1)
        assert model.losses(corrupted).argmin(axis=1).tolist() == list(range(languages))


def test_identifies_many_languages_and_flags_mixed_text_as_ambiguous(spark):
    rng = random.Random(5)
    syllables = [
        ["".join(rng.choices("abcdefghijklmnopqrstuäöñçж", k=2)) for _ in range(15)]
        for _ in range(12)
    ]

    def generate_text(language, n_words=60):
        return " ".join(
            "".join(rng.choices(syllables[language], k=3)) for _ in range(n_words)
        )

    model = train_language_model(
        documents(spark, [(n, generate_text(n % 12), f"l{n % 12}") for n in range(360)])
    )
    unseen_rows = [
        *((n, generate_text(n, 25)) for n in range(12)),
        (99, generate_text(0, 900) + " " + generate_text(1, 900)),
    ]
    result_df = identify_languages(documents(spark, unseen_rows), model, min_margin=0.3)
    *monolingual_rows, mixed_row = sorted(
        collect_sorted_rows(result_df, "doc_id", "lang_pred", "ambiguous")
    )
    assert monolingual_rows == [(n, f"l{n}", False) for n in range(12)]
    assert mixed_row[1] in ("l0", "l1") and mixed_row[2]


def test_handles_edge_case_rows_and_ties(spark):
    model = train_language_model(
        documents(
            spark, [(1, "same", "b"), (2, "same", "a"), (3, "1", "c"), (4, "zz", None)]
        )
    )
    rows = build_rows_with_edge_cases(["same"])
    result_df = identify_languages(documents(spark, rows, "score", "lang_pred"), model)
    assert model.languages == ["a", "b"]
    predictions = collect_sorted_rows(
        result_df, "text", "lang_pred", "score", "ambiguous"
    )
    assert len(predictions) == len(rows)
    for text, *prediction in predictions:
        assert prediction == (
            ["a", 0.5, True] if any(map(str.isalpha, text or "")) else ["und", 0, True]
        )


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0, True)), ([(1, "one", "en")], ("en", 1, False))],
)
def test_handles_zero_or_one_training_language(spark, labelled, expected):
    model = train_language_model(documents(spark, labelled))
    result_df = identify_languages(documents(spark, [(1, "text")]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score", "ambiguous") == [
        expected
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
