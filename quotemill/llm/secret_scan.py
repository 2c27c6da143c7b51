"""Detect credentials in text using only built-in Spark functions.

Regex rules match well-known formats. All other long tokens are classified by the log-likelihood ratio of two
character-level Markov chains, one trained on random strings and one on ordinary identifiers.
The scan is a single projection and needs no shuffle.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    get,
    greatest,
    initcap,
    inline,
    instr,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from quotemill.llm.expressions import (
    bounded_sample,
    evaluate_once,
    collection_literal,
    find_regex_spans,
)

BASE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Base rules: a value assigned to a credential name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"

# Each character is a Markov state, numbered from 1. State 0 is the start of a string or any other character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
_NUM_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5

# Common source code words, so that the model learns identifiers even from a prose-only corpus.
_CODE_WORDS = """abstract access account adapter application array async buffer build builder cache callback check class
client column config connection context controller count create current customer data database default delete directory
element error event exception execute factory file filter format function get global handler header http index input
instance item java json key length library list load manager mapping max message method module name network number
object option output package parse path process property proxy query queue read request resource response result
schema server service session set size source stream string system table test thread timeout type update url user
util validate value version view window wrapper write xml zone""".split()


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratio of each state transition under the random-string model versus the identifier model."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, value: Column) -> Column:
        ratios = collection_literal(self.log_ratios, "array<double>")
        return aggregate(
            _transition_indices(value),
            lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )


def scan_secrets(
    docs: DataFrame,
    models: MarkovModels,
    *,
    min_length: int = _MIN_ASSIGNED_LENGTH,
    min_log_ratio: float = 0.5,
    min_total_log_ratio: float = 10.0,
) -> DataFrame:
    """Add a ``secrets`` column of spans (``start``, ``end``, ``kind``, ``log_ratio``), sorted by start, then kind.

    Offsets are in code points and ``end`` is exclusive. The base kinds ``assign``, ``access`` and ``hex`` are
    the leftmost non-overlapping matches of their rules, and are reported regardless of score. The ``random``
    kind flags tokens of at least ``min_length`` characters whose log-likelihood ratio is at least
    ``min_log_ratio`` per character and ``min_total_log_ratio`` in total, since a few unusual transitions in a
    short word are weak evidence. ``min_length`` defaults to the minimum length of an assigned secret. A token that
    is exactly an access key or a hexadecimal string is not flagged again, but spans of different kinds may overlap.

    Null or empty text yields no spans, duplicate rows are preserved, and an existing ``secrets`` column is replaced.
    """
    text = coalesce(col("text"), lit(""))
    kinds = (*BASE_KINDS, MODEL_KIND)

    def find_spans(
        kind: str,
        pattern: str,
        predicate: Callable[[Column], Column] = lambda match: lit(True),
    ) -> Column:
        def add_score(match: Column) -> Column:
            return match.withField(
                "log_ratio",
                models.log_likelihood_ratio(match["value"]) / length(match["value"]),
            )

        def to_sortable_span(match: Column) -> Column:
            fields = match["start"], match["end"], lit(kind), match["log_ratio"]
            span = struct(
                *(
                    field.alias(name)
                    for field, name in zip(
                        fields, ("start", "end", "kind", "log_ratio")
                    )
                )
            )
            return struct(
                match["start"].alias("start"),
                lit(kinds.index(kind)).alias("order"),
                span.alias("span"),
            )

        return transform(
            F.filter(transform(find_regex_spans(text, pattern), add_score), predicate),
            to_sortable_span,
        )

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        is_number_or_known = match["value"].rlike(
            f"^(?:[^A-Za-z]*|{_ACCESS_KEY}|{_HEX})$"
        )
        threshold = greatest(
            lit(min_log_ratio), min_total_log_ratio / length(match["value"])
        )
        return (match["log_ratio"] >= threshold) & ~is_number_or_known

    all_spans = concat(
        find_spans("assign", _ASSIGNMENT, has_long_value),
        find_spans("access", _ACCESS_KEY),
        find_spans("hex", _HEX),
        find_spans(
            MODEL_KIND,
            f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}",
            looks_random,
        ),
    )
    return docs.withColumn("secrets", sort_array(all_spans)["span"])


def train_markov_models(samples: DataFrame) -> MarkovModels:
    """Fit both chains to samples with a string ``value`` and a boolean ``is_random``. Rows with a null are skipped.

    At most one row per state transition is collected to the driver, regardless of the sample count. With no
    samples both chains are uniform, and the model flags nothing.
    """
    transitions = samples.select(
        "is_random", explode(_transition_indices(col("value"))).alias("step")
    )
    counts = (
        transitions.groupBy("step")
        .agg(count_if("is_random"), count_if(~col("is_random")))
        .collect()
    )

    def compute_log_probs(column_index: int) -> list[float]:
        smoothed_counts = [_SMOOTHING] * _NUM_STATES**2
        for row in counts:
            smoothed_counts[row["step"]] += row[column_index]
        state_totals = [
            sum(smoothed_counts[state * _NUM_STATES : (state + 1) * _NUM_STATES])
            for state in range(_NUM_STATES)
        ]
        return [
            math.log(count / state_totals[transition // _NUM_STATES])
            for transition, count in enumerate(smoothed_counts)
        ]

    return MarkovModels(
        [
            round(random_logp - identifier_logp, 6)
            for random_logp, identifier_logp in zip(
                compute_log_probs(1), compute_log_probs(2)
            )
        ]
    )


def generate_labelled_samples(
    docs: DataFrame, *, sample_documents: int = 400, pairs_per_document: int = 50
) -> DataFrame:
    """Generate synthetic training data, with at most ``sample_documents * pairs_per_document`` samples per label.

    Use this when no labelled data is available. Identifiers combine words from the sampled documents, or common
    source code words, in typical naming styles. Random strings are digests encoded in the alphabets used for keys.
    """
    sample = bounded_sample(
        docs.select("doc_id", "text"), sample_documents, struct("doc_id", "text")
    )
    doc_words = array_distinct(regexp_extract_all("text", lit("[A-Za-z]{2,20}"), 0))
    doc_seed = xxhash64("doc_id", "text")

    def sample_inputs(doc: Column) -> Column:
        def build_input(pair_index: Column) -> Column:
            seed = xxhash64(doc["seed"], pair_index)
            use_doc_words = (pair_index % 2 == 0) & (size(doc["words"]) > 0)
            vocabulary = when(use_doc_words, doc["words"]).otherwise(
                collection_literal(_CODE_WORDS, "array<string>")
            )
            words = array(
                *(lower(_pick_by_hash(vocabulary, seed, i)) for i in range(3))
            )
            return struct(seed.alias("lot"), words.alias("words"))

        return transform(sequence(lit(1), lit(pairs_per_document)), build_input)

    inputs = sample.select(
        inline(
            evaluate_once(
                struct(doc_seed.alias("seed"), doc_words.alias("words")), sample_inputs
            )
        )
    )
    identifier = _generate_identifier(col("words"), col("lot"))
    random_string = _generate_random_string(col("lot"))
    return inputs.select(
        stack(lit(2), identifier, lit(False), random_string, lit(True)).alias(
            "value", "is_random"
        )
    )


def _generate_identifier(words: Column, seed: Column) -> Column:
    first, second, third = (words[i] for i in range(3))
    number = _pick_by_hash(
        array(
            *map(
                lit,
                ("1", "2", "3", "10", "16", "32", "64", "100", "256", "2019", "2024"),
            )
        ),
        seed,
        3,
    )
    styles = array(
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), initcap(second), initcap(third)),
        concat_ws("_", first, concat(second, number), third),
        concat_ws("-", initcap(first), initcap(second), number, third),
    )
    return _pick_by_hash(styles, seed, 4)


def _generate_random_string(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(
        *(
            right(conv(substring(digest, start, 15), 16, 36), lit(10))
            for start in (1, 16, 31)
        )
    )
    encodings = array(
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        base36,
        lower(base36),
    )
    return left(_pick_by_hash(array_append(encodings, digest), seed, 5), lit(30))


def _pick_by_hash(choices: Column, seed: Column, salt: int) -> Column:
    return get(choices, pmod(F.hash(seed, lit(salt)), size(choices)))


def _transition_indices(value: Column) -> Column:
    """Return the index of the state transition into each character."""
    char_states = transform(
        split(value, ""), lambda character: instr(lit(_ALPHABET), character)
    )

    def to_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return when(value != "", evaluate_once(char_states, to_transitions)).otherwise(
        array()
    )
