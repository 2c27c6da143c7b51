"""Language identification using error-correcting output codes.

Each language has a binary codeword (Dietterich and Bakiri, 1995). For each bit, a linear classifier
over hashed byte n-grams separates the languages with a one from those with a zero. Loss-weighted decoding
(Escalera et al., 2008) picks the nearest codeword, weighting each bit by its training accuracy for that
language. Prediction is a single pass with no shuffle, and uses only the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from quotemill.llm.blocks import (
    Columns,
    add_columns,
    map_blocks,
    map_groups,
    to_list_array,
    offsets_to_parent_indices,
    sanitize_utf8,
    get_block_texts,
    flatten_list_array,
)
from quotemill.llm.expressions import bounded_sample
from quotemill.llm.words import get_bytes_and_offsets

UNDETERMINED = "und"

# Maps non-letter ASCII bytes to 0, which marks a word boundary.
_LETTER_BYTES = bytes(
    code if code >= 128 or chr(code).isalpha() else 0 for code in range(256)
)

# One odd hash multiplier for each n-gram length from 1 to 4.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)

_RIDGE_PENALTY = 0.1
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 7

# Softmax scale that turns losses into a confidence. With few languages, an unambiguous text scores about 0.99.
_SHARPNESS = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``codewords`` (values -1 and 1) and ``bit_weights`` have shape (languages, bits).
    ``classifiers`` has shape (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    bit_weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of the predicted bits for each codeword, shaped (texts, languages)."""
        positive_weights = self.bit_weights * (self.codewords > 0)
        negative_weights = self.bit_weights * (self.codewords < 0)
        return (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )


def train_language_model(
    labelled_docs: DataFrame, *, training_rows: int = 3000, feature_bits: int = 11
) -> LanguageModel:
    """Fit the per-bit classifiers by ridge regression on the ``text`` and ``lang`` of labelled documents.

    At most ``training_rows`` full texts are sampled, split equally across languages. A single task fits the
    model on ``2 ** feature_bits`` hashed features. Increase both parameters for dozens of languages. Rows with
    a null language or no letters are ignored.
    """
    sanitized_docs = sanitize_utf8(
        labelled_docs.select("doc_id", "text", col("lang").cast("string"))
    )
    sample = bounded_sample(
        sanitized_docs, training_rows, struct("doc_id", "text"), col("lang")
    )
    num_features = 1 << feature_bits

    def extract_features(block: pa.RecordBatch) -> Columns:
        block = block.filter(_has_letter(get_block_texts(block)))
        features = ngram_features(get_block_texts(block), num_features).astype(
            np.float32
        )
        return (
            block.column("lang"),
            block.column("lot"),
            to_list_array(features.ravel(), np.arange(len(block) + 1) * num_features),
        )

    def fit(table: pa.Table) -> Columns:
        table = table.sort_by([("lang", "ascending"), ("lot", "ascending")])
        languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
        matrices = _fit_classifiers(
            design_codewords(len(languages)),
            labels,
            flatten_list_array(table["features"])[0].reshape(-1, num_features),
        )
        return [[values.tolist()] for values in (languages, *matrices)]

    schema = "lang string, lot long, features array<float>"
    features_df = map_blocks(
        sample.withColumn("lot", xxhash64("text")), "text", schema, extract_features
    )
    schema = "languages array<string>, classifiers array<array<double>>, bit_weights array<array<double>>"
    ((languages, classifiers, bit_weights),) = map_groups(
        features_df, [], schema, fit
    ).collect() or [([], [], [])]
    return LanguageModel(
        languages,
        design_codewords(len(languages)),
        np.array(classifiers),
        np.array(bit_weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.03
) -> DataFrame:
    """Add the predicted language ``lang_pred``, a confidence ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the second-best loss is within ``min_margin`` of the best; a clear-cut text
    has a margin above 1. Exact ties go to the first language in sorted order. A text that is null or has no
    letters is labelled ``und``, scores 0 and is ambiguous, as is every text if the model has no languages.
    Duplicate rows give duplicate results, and existing columns with these names are replaced.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict(block: pa.RecordBatch) -> Columns:
        texts = get_block_texts(block)
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        margins = np.full(len(texts), -1.0)
        has_letter = _has_letter(texts)
        if model.languages and has_letter.any():
            losses = model.losses(
                ngram_features(texts.filter(has_letter), len(model.classifiers))
                @ model.classifiers
            )
            loss_gaps = np.sort(losses, axis=1) - losses.min(axis=1, keepdims=True)
            predictions[has_letter] = losses.round(9).argmin(axis=1)
            scores[has_letter] = 1 / np.exp(-_SHARPNESS * loss_gaps).sum(axis=1)
            margins[has_letter] = loss_gaps[:, 1:].min(axis=1, initial=np.inf)
        return label_names.take(predictions), scores.round(6), margins < min_margin

    return add_columns(
        sanitize_utf8(docs),
        "text",
        "lang_pred string, score double, ambiguous boolean",
        predict,
    )


def ngram_features(texts: pa.Array, num_features: int) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed n-grams, shaped (texts, num_features).

    ``num_features`` must be a power of two.
    """
    padding = " " * (len(_MULTIPLIERS) - 1)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", padding)
    )
    letters = np.frombuffer(
        (padding.encode() + data.tobytes()).translate(_LETTER_BYTES), np.uint8
    )
    four_grams = np.ndarray(len(data), ">u4", letters, strides=(1,)).astype(np.uint32)
    row_offsets = offsets_to_parent_indices(offsets) * num_features
    counts = np.zeros(len(texts) * num_features)
    for length, multiplier in enumerate(_MULTIPLIERS, 1):
        buckets = (four_grams & np.uint32((1 << 8 * length) - 1)) * np.uint32(
            multiplier
        ) >> (33 - num_features.bit_length())
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), num_features)
    # Discard bucket 0, since all n-grams with no letters hash to it.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def design_codewords(num_languages: int) -> np.ndarray:
    """Return the code matrix, shaped (languages, bits).

    Uses an exhaustive code for a small number of languages, and otherwise the best of several random codes.
    """
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        np.where(np.arange(num_languages) % 2, 1.0, -1.0)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _fit_classifiers(
    codewords: np.ndarray, labels: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifiers with balanced class weights, and return them with the per-language bit weights."""
    class_counts = np.bincount(labels)
    sample_weights = np.sqrt(class_counts.max() / class_counts[labels])[:, None]
    weighted_features = features * sample_weights
    targets = codewords[labels]
    if len(weighted_features) < weighted_features.shape[1]:
        classifiers = weighted_features.T @ _ridge_solve(
            weighted_features @ weighted_features.T, targets * sample_weights
        )
    else:
        classifiers = _ridge_solve(
            weighted_features.T @ weighted_features,
            weighted_features.T @ (targets * sample_weights),
        )
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, weighted_features @ classifiers * targets > 0)
    return classifiers, correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _ridge_solve(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    gram[np.diag_indices_from(gram)] += _RIDGE_PENALTY
    return np.linalg.solve(gram, targets)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
