"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the source directory. All but the last
return the same schema: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
Other columns are dropped to avoid name collisions. Empty input produces empty output.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from quotemill.llm.bpe import encode_and_decode, read_vocabulary
from quotemill.llm.decontamination import decontaminate
from quotemill.llm.jaccard import drop_near_duplicates
from quotemill.llm.language import identify_languages, train_language_model
from quotemill.llm.line_dedup import remove_repeated_lines
from quotemill.llm.queries import read_corpus_table
from quotemill.session import new_scratch_folder
from quotemill.sources.folders import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, including null texts and texts with no letters.

    The model is trained on the labelled documents. A null ``lang`` is filled with the prediction; existing
    labels are preserved. If there are no labels to train on, every document containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(docs, model).filter(~col("ambiguous"))
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank as a result.

    Unmodified null and blank texts pass through, as do duplicate rows, which count as a single document.
    """
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_modified = size("removed_lines") > 0
    return _with_updated_char_count(
        deduped_df.filter(~is_modified | col("text").rlike(r"\S")), is_modified
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and drop duplicate rows.

    Null and blank texts never match another document and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages of 13 or more words from the rest.

    Null and empty texts pass through unchanged, and duplicate rows get the same result.
    """
    flagged_df = decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    clean_df = flagged_df.filter(~col("contaminated")).withColumn(
        "changed", col("clean_text") != col("text")
    )
    text = when(col("changed"), col("clean_text")).otherwise(col("text"))
    return _with_updated_char_count(clean_df.withColumn("text", text), col("changed"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag (the ids decode back to the text).

    Null and empty texts produce no tokens.
    """
    encoded_df = encode_and_decode(docs.select(*DOCUMENT_COLUMNS), read_vocabulary())
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    result_df = encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("long"), "round_trip": round_trip}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_documents),
]


def run(
    spark: SparkSession, sf_dir: str, *, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in the source directory and return the last stage's output.

    Each stage is written as Parquet under ``output`` (default: a new directory under ``spark.checkpoint.dir``)
    and read back by the next. Output is written to a staging path, renamed on completion, and never
    overwritten. With ``resume``, an interrupted run continues after its last completed stage; the source must
    not have changed in the meantime.
    """
    output_dir = Folder(spark, output or new_scratch_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        target_dir = output_dir / f"{name}.parquet"
        if not target_dir.exists():
            staging_dir = output_dir / "_drafts" / f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.rename(target_dir)
        elif not resume:
            raise FileExistsError(
                f"{target_dir.path} exists; resume that run, or name another output"
            )
        docs = read_corpus_table(spark, output_dir.path, name)
    return docs


def _with_updated_char_count(docs: DataFrame, is_modified: Column) -> DataFrame:
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
