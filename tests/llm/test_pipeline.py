import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from quotemill.llm.bpe import read_vocabulary
from tests.llm.corpus import BENCHMARK_SCHEMA, EDGE_CASE_TEXTS, read, table, write
from tests.llm.test_jaccard import brute_force_connected_components
from tests.llm.test_line_dedup import brute_force_deduplicate_lines

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_BENCHMARK_ITEM = " ".join(f"the question{n}" for n in range(8))
_ORIGINAL, _NEAR_COPY, _CONTAMINATED, _QUOTING, _FIRST_ODD = range(1000, 1005)


@pytest.fixture(scope="module")
def stages(spark, small_sample, tmp_path_factory):
    """Run the pipeline and return the input rows and each stage's output rows, keyed by stage name."""
    rows = read(small_sample, "documents", *_DOCUMENTS_SCHEMA.names)
    english_words = " ".join(
        text for _, text, lang, *_ in rows if lang == "en"
    ).split()[::-7]
    synthetic_docs = {
        _ORIGINAL: english_words[:300],
        _NEAR_COPY: [*english_words[:299], "changed"],
        _CONTAMINATED: [*english_words[300:400], _BENCHMARK_ITEM],
        _QUOTING: [*english_words[400:800], _BENCHMARK_ITEM, *english_words[800:900]],
    }
    rows += [
        (doc_id, " ".join(words), None, None, None)
        for doc_id, words in synthetic_docs.items()
    ]
    rows += [
        rows[-4],
        *(
            (doc_id, text, None, "odd", 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, _FIRST_ODD)
        ),
    ]
    source, output = (
        str(tmp_path_factory.mktemp(name)) for name in ("corpus", "stages")
    )
    write(
        source,
        "documents",
        _DOCUMENTS_SCHEMA.append(pa.field("ambiguous", pa.string())),
        rows,
    )
    write(source, "benchmark", BENCHMARK_SCHEMA, [(1, _BENCHMARK_ITEM)])

    encoded_rows = corpus_pipeline.run(spark, source, output=output).collect()
    stage_outputs = {
        name: read(output, name, *_DOCUMENTS_SCHEMA.names)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    return {"input": rows, **stage_outputs, "encoded": encoded_rows}


def _get_texts_by_doc_id(rows):
    return {doc_id: text for doc_id, text, *_ in rows}


def test_language_stage_keeps_prose_and_drops_texts_without_letters(stages):
    retained_texts = _get_texts_by_doc_id(stages["language_id"])
    assert {
        doc_id for doc_id, text, lang, *_ in stages["input"] if lang and len(text) > 200
    } <= retained_texts.keys()
    assert all(any(map(str.isalpha, text)) for text in retained_texts.values())
    assert {
        lang for doc_id, _, lang, *_ in stages["language_id"] if doc_id == _ORIGINAL
    } == {"en"}


def test_line_dedup_stage_removes_duplicate_lines_and_empty_documents(stages):
    deduplicated_rows = brute_force_deduplicate_lines(
        [row[:2] for row in stages["language_id"]]
    )
    assert _get_texts_by_doc_id(stages["line_dedup"]) == {
        doc_id: text for doc_id, _, _, text in deduplicated_rows if text.strip()
    }
    assert all(
        n_chars == len(text)
        for doc_id, text, *_, n_chars in stages["line_dedup"]
        if doc_id < _ORIGINAL
    )


def test_near_duplicate_stage_keeps_one_document_per_component(stages):
    components = brute_force_connected_components(
        [row[:2] for row in stages["line_dedup"]]
    )
    retained_ids = sorted(doc_id for doc_id, *_ in stages["near_duplicates"])
    assert retained_ids == sorted({component for *_, component in components})
    assert (
        _NEAR_COPY in _get_texts_by_doc_id(stages["line_dedup"])
        and _NEAR_COPY not in retained_ids
    )


def test_decontamination_stage_removes_only_contaminated_documents_and_spans(stages):
    expected = _get_texts_by_doc_id(stages["near_duplicates"])
    del expected[_CONTAMINATED]
    expected[_QUOTING] = expected[_QUOTING].replace(_BENCHMARK_ITEM, "")
    assert _get_texts_by_doc_id(stages["decontamination"]) == expected


def test_token_ids_decode_to_final_texts(stages):
    vocabulary = read_vocabulary()
    decoded = {
        row.doc_id: b"".join(
            vocabulary[token_id] for token_id in row.token_ids
        ).decode()
        for row in stages["encoded"]
    }
    assert decoded == _get_texts_by_doc_id(stages["decontamination"])
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in stages["encoded"]
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, source, tmp_path, monkeypatch
):
    write(source, "documents", _DOCUMENTS_SCHEMA, [(1, "one"), (2, "two")])
    output, stage_calls = str(tmp_path / "stages"), []

    def make_append_stage(suffix):
        def stage(_spark, docs_df, _source):
            stage_calls.append(suffix)
            should_fail = lit(stage_calls == ["!", "?"]) & (col("doc_id") == 2)
            return docs_df.withColumn(
                "text",
                concat(
                    "text", when(should_fail, raise_error("stopped")).otherwise(suffix)
                ),
            )

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_append_stage("!")), ("second", make_append_stage("?"))],
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, source, output=output)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, source, output=output)
    resumed_df = corpus_pipeline.run(spark, source, output=output, resume=True)
    assert _get_texts_by_doc_id(resumed_df.collect()) == {1: "one!?", 2: "two!?"}
    assert stage_calls == ["!", "?", "?"]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_and_all_null_row(
    spark, small_sample, side_by_side, name
):
    def count_output_rows(stage_name):
        input_dfs = (
            spark.createDataFrame(table(_DOCUMENTS_SCHEMA, rows)).withColumn(
                "changed", lit(1)
            )
            for rows in ([], [()])
        )
        return [
            len(
                dict(corpus_pipeline.STAGES)[stage_name](
                    spark, docs_df, small_sample
                ).collect()
            )
            for docs_df in input_dfs
        ]

    assert side_by_side(count_output_rows) == [0, int(name != "language_id")]
