"""PII detection using weak supervision (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation estimates each
labeler's accuracy from their agreement, without labelled data. The resulting soft labels train a logistic
regression span classifier, which makes the final prediction. The text is read once and never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, inline, lit, struct, transform

from quotemill.llm.blocks import (
    Columns,
    map_blocks,
    offsets_to_parent_indices,
    sanitize_utf8,
    get_block_texts,
    flatten_list_array,
)
from quotemill.llm.expressions import bounded_sample, collection_literal
from quotemill.llm.pii_candidates import BASE_KINDS, find_candidate_spans
from quotemill.llm.pii_labelers import (
    NUM_FEATURE_BUCKETS,
    LABELERS,
    VOTES_HIDDEN,
    Mention,
    extract_features,
)
from quotemill.session import checkpointed

_CANDIDATE_SCHEMA = "struct<kind: string, start: int, end: int, votes: array<tinyint>, features: array<int>>"

# The prior probability that a candidate is PII is 25%.
_PRIOR_LOG_ODDS = np.log(1 / 3)

# Pseudo-counts for labeler accuracy (18 correct out of 20). They only matter when a labeler has few votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 18, 20

_EM_STEPS = 200
_DESCENT_STEPS = 300
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy, and the classifier's weight for each hashed feature."""

    reliabilities: dict[str, float]
    weights: list[float]


def detect_pii(
    docs: DataFrame,
    model: SpanModel | None = None,
    *,
    threshold: float = 0.5,
    training_spans: int = 60_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``base``, ``probability``).

    Base spans (email, ip, card, phone) are always kept, even when two kinds overlap. Other spans need a
    probability of at least ``threshold``. Offsets are in code points with an exclusive end, and spans are sorted
    by kind and start. Null or empty text has no spans, duplicate rows produce duplicate results, and other
    columns are ignored. If ``model`` is omitted, one is trained on ``docs`` with ``train_span_model``.
    """
    candidates = label_candidates(docs)
    if model is None:
        candidates = checkpointed(candidates)
        model = train_span_model(candidates, training_spans)
    weights = collection_literal(model.weights, "array<double>")

    def score_span(span: Column) -> Column:
        log_odds = aggregate(
            span["features"],
            lit(0.0),
            lambda acc, feature_idx: acc + weights[feature_idx],
        )
        output_span = span.dropFields("votes", "features").withField(
            "base", span["kind"].isin(*BASE_KINDS)
        )
        return output_span.withField("probability", 1 / (1 + exp(-log_odds)))

    pii_spans = F.filter(
        transform("candidates", score_span),
        lambda span: span["base"] | (span["probability"] >= threshold),
    )
    return candidates.select("doc_id", pii_spans.alias("spans"))


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, with their labeler votes and features."""

    def label_text(text: str) -> list[tuple]:
        candidates = []
        for span in find_candidate_spans(text):
            mention = Mention.of(text, span)
            votes = [labeler(mention) for labeler in LABELERS]
            candidates.append((*span, votes, extract_features(mention, votes)))
        return candidates

    def label_block(block: pa.RecordBatch) -> Columns:
        return block.column("doc_id"), [
            label_text(text) for text in get_block_texts(block).to_pylist()
        ]

    texts = sanitize_utf8(docs.select("doc_id", "text"))
    return map_blocks(
        texts,
        "text",
        f"doc_id long, candidates array<{_CANDIDATE_SCHEMA}>",
        label_block,
    )


def train_span_model(candidates: DataFrame, training_spans: int = 60_000) -> SpanModel:
    """Train a span model on the output of ``label_candidates``.

    Labeler accuracies are estimated from the votes on all spans. Spark aggregates these into counts per vote
    pattern, of which there are at most 2,187 for seven labelers. The classifier is fitted on a sample of at
    most ``training_spans`` spans, stratified equally by kind.
    """
    spans = candidates.select("doc_id", inline("candidates"))
    vote_patterns = spans.groupBy("votes").count().orderBy("votes").toArrow()
    accuracies = estimate_accuracies(
        _vote_matrix(vote_patterns), vote_patterns["count"].to_numpy()
    )

    sample = bounded_sample(
        spans, training_spans, struct("doc_id", "start", "features"), col("kind")
    )
    examples = sample.select("features", "votes").orderBy("features", "votes").toArrow()
    weights = _fit_logistic(
        *flatten_list_array(examples["features"]),
        _posterior(_vote_matrix(examples), accuracies),
    )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(
        dict(zip(labeler_names, accuracies.tolist())), weights.round(6).tolist()
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using EM over vote patterns and their counts.

    Single-vote patterns are excluded: they carry no agreement signal and would only bias the labeler towards the prior.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        pii_probs = _posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        accuracies = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
            0.99,
        )
    return accuracies


def _posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return _sigmoid(_PRIOR_LOG_ODDS + votes @ np.log(accuracies / (1 - accuracies)))


def _fit_logistic(
    feature_indices: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft targets on sparse binary features, using AdaGrad.

    The vote features alone would fully predict the targets, so each example is duplicated with its votes
    masked. This forces the model to learn from the text features too.
    """
    row_indices = offsets_to_parent_indices(offsets)
    example_ids = np.arange(len(targets))
    is_text_feature = feature_indices > VOTES_HIDDEN
    row_indices = np.concatenate(
        [
            row_indices,
            len(targets) + row_indices[is_text_feature],
            len(targets) + example_ids,
        ]
    )
    feature_indices = np.concatenate(
        [
            feature_indices,
            feature_indices[is_text_feature],
            np.full(len(targets), VOTES_HIDDEN),
        ]
    )
    targets = np.tile(targets, 2)
    weights = np.zeros(NUM_FEATURE_BUCKETS)
    squared_grad_sum = np.ones(NUM_FEATURE_BUCKETS)
    for _ in range(_DESCENT_STEPS):
        errors = (
            _sigmoid(np.bincount(row_indices, weights[feature_indices], len(targets)))
            - targets
        )
        gradient = (
            np.bincount(feature_indices, errors[row_indices], NUM_FEATURE_BUCKETS)
            + _WEIGHT_DECAY * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_array(table["votes"])[0].reshape(-1, len(LABELERS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
