"""Queries that run each corpus operator over a full table and return a compact per-row report.

A source is a directory containing ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``benchmark.parquet``
(``item_id``, ``text``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Long results are replaced by
lowercase hex SHA-256 digests so that two runs can be compared cheaply.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from quotemill.llm import pii_candidates, secret_scan
from quotemill.llm.backoff import compute_backoff_scores
from quotemill.llm.bpe import encode_and_decode, read_vocabulary
from quotemill.llm.decontamination import decontaminate
from quotemill.llm.inner_products import quantize, top_inner_products
from quotemill.llm.jaccard import near_duplicate_components
from quotemill.llm.language import identify_languages, train_language_model
from quotemill.llm.license_scan import scan_licenses
from quotemill.llm.line_dedup import remove_repeated_lines
from quotemill.llm.pii import detect_pii


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def token_round_trip(
    spark: SparkSession, source: str, *, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return encode_and_decode(
        _read_texts(spark, source), read_vocabulary(rank_file)
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""
    return _build_span_report(
        detect_pii(_read_texts(spark, source)), "spans", pii_candidates.BASE_KINDS
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items match."""
    return decontaminate(
        _read_texts(spark, source), read_corpus_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the known-format credentials in each document, and list them along with any random-looking tokens."""
    docs = _read_texts(spark, source)
    models = secret_scan.train_markov_models(
        secret_scan.generate_labelled_samples(docs)
    )
    return _build_span_report(
        secret_scan.scan_secrets(docs, models), "secrets", secret_scan.BASE_KINDS
    )


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    model = train_language_model(
        read_corpus_table(spark, source, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, source), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning the cleaned text and removed line numbers."""
    cleaned = remove_repeated_lines(_read_texts(spark, source))
    return cleaned.select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with its licenses. The score is the best notice similarity, or 0.5 if only phrases match."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    fallback_score = when(size("phrases") > 0, 0.5).otherwise(0.0)
    return scan_licenses(_read_texts(spark, source)).select(
        "doc_id",
        "n_words",
        _array_size("phrases").alias("n_base"),
        array_min("phrases.start").cast("long").alias("first_word"),
        array_max("phrases.start").cast("long").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.similarity"), fallback_score).alias("score"),
    )


def nearest_embeddings(
    spark: SparkSession, source: str, *, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Return the top ``k`` inner products over all quantized vectors for each id divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_components(_read_texts(spark, source)).select(
        "doc_id", "n_shingles", "component_id", "class_id"
    )


def fluency_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model trained on all other documents."""
    return compute_backoff_scores(_read_texts(spark, source))


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    """Return a count per base kind, a digest of the base spans, and all spans as comma-separated ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )
