"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from quotemill.llm.queries import secret_report
from quotemill.llm.secret_scan import (
    BASE_KINDS,
    generate_labelled_samples,
    scan_secrets,
    train_markov_models,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    read,
    sha256_hex,
    format_spans,
    build_rows_with_edge_cases,
    write,
)
from tests.support import assert_rows_equal, collect_sorted_rows

_SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def models(spark, small_sample):
    return train_markov_models(
        generate_labelled_samples(
            spark.read.parquet(f"{small_sample}/documents.parquet")
        )
    )


def _find_expected_secret_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(_SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_and_appear_in_final_spans(
    spark, source, sample
):
    rng = random.Random(3)
    fragments = [
        *"=: \"'😀\n",
        "Token",
        "secret",
        "API_KEY",
        "toKen",
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "a" * 15,
    ]
    random_texts = ("".join(rng.choices(fragments, k=30)) for _ in range(500))
    sample_texts = [text for (text,) in read(sample, "documents", "text")]
    rows = build_rows_with_edge_cases(
        [
            *sample_texts,
            *random_texts,
            "token=secret: abcdefghij",
            "passwd=12345678 " * 5000,
        ]
    )
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    report = collect_sorted_rows(secret_report(spark, source))
    expected = []
    for doc_id, text in rows:
        spans = _find_expected_secret_spans(text or "")
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (doc_id, *counts, sha256_hex(format_spans(spans)), format_spans(spans))
        )

    def keep_base_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )

    assert_rows_equal(
        [(*fields, keep_base_spans(spans)) for *fields, spans in report], expected
    )
    assert not [
        row
        for row in report
        if row[0] in range(len(sample_texts)) and "random" in row[-1]
    ]


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark, models):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(150)
    ]
    identifiers = [
        name
        for module in (F, pytest, spark.catalog, spark.range(0))
        for name in dir(module)
        if len(name) >= 20
    ]
    docs_df = documents(
        spark,
        [(n, f"é {value}.") for n, value in enumerate(keys + identifiers)],
        "secrets",
        "value",
    )
    secrets_by_doc_id = dict(
        collect_sorted_rows(scan_secrets(docs_df, models), "doc_id", "secrets")
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in secrets_by_doc_id[n]]
        for n in range(len(secrets_by_doc_id))
    ]
    assert len(identifiers) > 40
    assert spans[: len(keys)].count([("random", 2, 34)]) >= 0.97 * len(keys)
    assert spans[len(keys) :].count([]) >= 0.97 * len(identifiers)


def test_detects_short_keys_but_not_short_identifiers(spark, models):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in range(8, 20)
        for _ in range(50)
    ]
    modules = F, pytest, spark.catalog, spark.range(0)
    identifiers = [
        name for module in modules for name in dir(module) if 8 <= len(name) < 20
    ]
    docs_df = documents(
        spark, [(n, f"Bearer {value}") for n, value in enumerate(keys + identifiers)]
    )
    result_rows = collect_sorted_rows(scan_secrets(docs_df, models), "text", "secrets")
    flagged_values = {
        text[span["start"] : span["end"]]
        for text, spans in result_rows
        for span in spans
    }
    assert len(identifiers) > 100
    assert len(flagged_values.intersection(keys)) >= 0.9 * len(keys)
    assert len(flagged_values.intersection(identifiers)) <= 0.01 * len(identifiers)


def test_scan_plan_is_projection_without_python_udfs_or_shuffles(
    spark, models, small_sample, capsys
):
    scan_secrets(
        spark.read.parquet(f"{small_sample}/documents.parquet"), models
    ).explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and not re.search("Python|Arrow|Exchange", plan)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        scan_secrets(
            empty_df, train_markov_models(generate_labelled_samples(empty_df))
        ).collect()
        == []
    )
