"""License notice detection by n-gram diagonal voting, using only built-in Spark functions.

Document word trigrams are hashed and joined to the template trigrams. Each match votes for its *diagonal*:
its position in the document minus its position in the template. A verbatim notice falls on a single diagonal,
while an inserted or deleted word shifts the remaining matches to an adjacent one. Adjacent diagonals are merged
into a band, and each band is verified by the word-level edit distance between the document and the full template.

The input is scanned twice: once to find matches, and once to fetch the words of documents with a candidate band.
"""

import operator
import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from quotemill.llm.expressions import evaluate_once, collection_literal, document_key
from quotemill.llm.license_texts import BASE_PHRASES, TEMPLATES
from quotemill.operators.skew import broadcast_if_small, lookup_join
from quotemill.session import checkpointed

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3

# Templates are size-limited because they are broadcast, and verification maps each word to one of 20,992 ideographs.
MAX_TEMPLATE_CHARS = 40_000
MAX_TOTAL_CHARS = 10_000_000
_FIRST_IDEOGRAPH = 0x4E00


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect the licenses mentioned in each row, given ``templates`` as (label, text) pairs.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with only A to Z lowercased.
    Word positions are 0-based. The result has ``doc_id``, ``n_words`` and two arrays sorted by start:

    * ``phrases``: the ``start`` and ``label`` of every occurrence of a base phrase.
    * ``notices``: the ``start``, ``end`` (exclusive), ``label`` and ``similarity`` of each verified span.
      Similarity is 1 - edit distance / template length, both in words. Overlapping spans are resolved by
      highest similarity, then longest span, then first label in sort order.

    Null or empty text has no words, duplicate rows produce duplicate results, and other columns are ignored.
    A notice is only detected if it matches at least three consecutive words of its template.
    """
    templates_df = _tokenize_templates(docs.sparkSession, templates)
    matches = checkpointed(
        _find_match_positions(docs, _build_template_ngrams(templates_df))
    )
    doc_rows = matches.filter(col("start") < 0).select("document", "n_words")
    phrase = struct("start", col("phrase").alias("label"))
    phrases = (
        matches.filter(col("phrase").isNotNull())
        .groupBy("document")
        .agg(collect_set(phrase).alias("phrases"))
    )
    bands = checkpointed(
        _merge_diagonals(matches.filter(col("template").isNotNull()), min_similarity)
    )
    notices = _select_best_notices(
        _verify_candidates(
            _attach_passages(bands, docs).join(broadcast(templates_df), "template"),
            min_similarity,
        )
    )
    joined = lookup_join(
        lookup_join(doc_rows, phrases, ["document"], "left"),
        notices,
        ["document"],
        "left",
    )
    array_cols = (
        sort_array(coalesce(name, array())).alias(name)
        for name in ("phrases", "notices")
    )
    return joined.select("document.doc_id", "n_words", *array_cols)


def _tokenize(text: Column) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.filter(split(lowercased, _SEPARATORS), lambda word: word != "")


def _word_at(distance: int) -> Column:
    return get("words", col("start") + distance)


def _ngram_hash() -> Column:
    in_bounds = col("start").between(0, size("words") - _NGRAM_SIZE)
    return when(in_bounds, xxhash64(*map(_word_at, range(_NGRAM_SIZE))))


def _start_positions() -> Column:
    """Explode to one row per word position, plus a sentinel row at -1 for the document itself."""
    return explode_outer(sequence(lit(-1), size("words") - 1)).alias("start")


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    sizes = [len(text) for _, text in templates]
    if max(sizes, default=0) > MAX_TEMPLATE_CHARS or sum(sizes) > MAX_TOTAL_CHARS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARS} characters each and {MAX_TOTAL_CHARS} in all"
        )
    pairs = posexplode(collection_literal(templates, "array<array<string>>")).alias(
        "template", "pair"
    )
    pairs_df = spark.range(0, 1, 1, 1).select(pairs)
    return pairs_df.select(
        "template",
        col("pair")[0].alias("label"),
        _tokenize(col("pair")[1]).alias("words"),
    )


def _build_template_ngrams(templates: DataFrame) -> DataFrame:
    """Return each template n-gram's hash (``gram``) and position (``place``), with the template's word ``length``."""
    ngrams = templates.select("*", _start_positions()).select(
        "template", size("words"), "start", _ngram_hash()
    )
    return ngrams.toDF("template", "length", "place", "gram").dropna()


def _find_match_positions(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return the positions that start a base phrase or match a template n-gram, plus a sentinel per input row."""
    phrase_label = coalesce(
        *(
            when(
                reduce(
                    operator.and_,
                    (_word_at(i) == word for i, word in enumerate(text.split())),
                ),
                label,
            )
            for text, label in BASE_PHRASES.items()
        )
    )
    tokenized = docs.select(
        document_key().alias("document"), _tokenize(col("text")).alias("words")
    )
    positions = tokenized.select("*", _start_positions()).select(
        "document",
        size("words").cast("long").alias("n_words"),
        "start",
        phrase_label.alias("phrase"),
        _ngram_hash().alias("gram"),
    )
    joined = positions.join(broadcast(template_ngrams), "gram", "left").drop("gram")
    return joined.filter(
        (col("start") < 0) | col("phrase").isNotNull() | col("template").isNotNull()
    )


def _merge_diagonals(matches: DataFrame, min_similarity: float) -> DataFrame:
    """Return the top-voted ``diagonal`` of each band with enough votes, and its maximum edit distance (``slack``).

    A notice's diagonals are at most ``slack`` apart. Bands are twice that wide and overlap by half, so at least
    one band contains all of them.
    """
    length = col("length")
    slack = col("slack")
    diagonal = col("diagonal")
    max_edits = floor(F.round(length * (1 - min_similarity), 6)).cast("int")
    votes = matches.groupBy(
        "document",
        "template",
        "length",
        (col("start") - col("place")).alias("diagonal"),
    ).count()
    bucket = floor(diagonal / (slack + 1))
    bands = (
        votes.withColumn("slack", max_edits)
        .withColumn("band", explode(array(bucket, bucket + 1)))
        .groupBy("document", "template", "length", "slack", "band")
        .agg(
            F.sum("count").alias("votes"),
            F.max(struct("count", "diagonal"))["diagonal"].alias("diagonal"),
        )
    )
    # Each edit breaks at most three n-grams, so a band with fewer votes cannot pass verification.
    return (
        bands.filter(col("votes") > length - _NGRAM_SIZE * (slack + 1))
        .drop("band", "votes")
        .distinct()
    )


def _attach_passages(bands: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each band the words its notice could cover (``passage``) and their start position (``first``)."""
    candidate_keys = broadcast_if_small(bands.select("document").distinct())
    texts = docs.select(document_key().alias("document"), "text").join(
        candidate_keys, "document", "left_semi"
    )
    band = struct("template", "length", "slack", "diagonal")
    joined = lookup_join(
        texts,
        bands.groupBy("document").agg(collect_list(band).alias("bands")),
        ["document"],
    )
    tokenized = joined.select(
        "document", "bands", _tokenize(col("text")).alias("words")
    )
    passage_start = greatest(col("diagonal") - col("slack"), lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        col("diagonal") + col("length") + col("slack") - passage_start,
    )
    return (
        tokenized.select("*", inline("bands"))
        .withColumns({"first": passage_start, "passage": passage})
        .drop("bands", "words")
    )


def _verify_candidates(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Return each passage's best match to its template if it meets ``min_similarity``. Ties go to the shortest span.

    The initial span aligns the template on the diagonal. Its start and then its end are adjusted to minimise
    the edit distance.
    """
    length = col("length")
    passage_start = col("first")

    def encode_as_chars(col_name: str) -> Column:
        word_ids = transform(col_name, lambda word: array_position("words", word))
        hex_codes = transform(
            word_ids, lambda word_id: F.hex(word_id + _FIRST_IDEOGRAPH)
        )
        return decode(unhex(array_join(hex_codes, "")), "UTF-16BE")

    def find_best_span(pair: Column) -> Column:
        def score_span(start: Column, end: Column) -> Column:
            start = greatest(start, lit(0))
            end = least(end, size("passage"))
            edits = levenshtein(substring(pair[0], start + 1, end - start), pair[1])
            return struct(
                edits.alias("edits"),
                (end - start).alias("size"),
                start.alias("start"),
                end.alias("end"),
            )

        def refine_boundary(
            current_span: Column, shift_fn: Callable[[Column, Column], Column]
        ) -> Column:
            def apply_best_shift(span: Column) -> Column:
                # Each word of shift off the diagonal costs one edit, so a larger shift cannot improve the match.
                max_shift = least(span["edits"], col("slack"))
                return array_min(
                    transform(
                        sequence(-max_shift, max_shift),
                        lambda shift: shift_fn(span, shift),
                    )
                )

            return evaluate_once(current_span, apply_best_shift)

        initial_span = score_span(
            col("diagonal") - passage_start, col("diagonal") - passage_start + length
        )
        refined_span = refine_boundary(
            initial_span,
            lambda span, shift: score_span(span["start"] + shift, span["end"]),
        )
        return refine_boundary(
            refined_span,
            lambda span, shift: score_span(span["start"], span["end"] + shift),
        )

    spans = transform(
        array(array(encode_as_chars("passage"), encode_as_chars("words"))),
        find_best_span,
    )
    scored = bands.select("*", inline(spans)).select(
        "document",
        (passage_start + col("start")).alias("start"),
        (passage_start + col("end")).alias("end"),
        "label",
        ((length - col("edits")) / length).alias("similarity"),
    )
    return scored.filter(col("similarity") >= min_similarity)


def _select_best_notices(spans: DataFrame) -> DataFrame:
    """Keep the best span in each cluster of overlapping spans and collect them into one array per document."""
    window = Window.partitionBy("document").orderBy("start", "end", "label")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") >= prev_max_end, lit(True))
    )
    sort_key = struct(-col("similarity"), col("start") - col("end"), "label", "start")
    best_notices = (
        flagged.withColumn("cluster", count_if("opens").over(window))
        .groupBy("document", "cluster")
        .agg(
            min_by(struct("start", "end", "label", "similarity"), sort_key).alias(
                "notice"
            )
        )
    )
    return best_notices.groupBy("document").agg(collect_list("notice").alias("notices"))
