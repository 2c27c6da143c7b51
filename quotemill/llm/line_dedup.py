"""Deduplication of repeated runs of lines, using only built-in Spark functions.

Lines are hashed to 128-bit ids. A repeat cannot span a unique line, so documents are split at unique lines
into *segments*, and identical segments are indexed only once. In the suffix array of the segments, each
longest common prefix (LCP) interval of sufficient depth is one repeated run, extended as far as all its
occurrences match. The text is shuffled only once, to join it to the line numbers to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lead,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quotemill.llm.expressions import evaluate_once, document_key, prefix_sums
from quotemill.llm.suffix_array import build_suffix_array
from quotemill.operators.skew import lookup_join
from quotemill.session import checkpointed
from quotemill.sources.scratch import Materializer, scratch_tables


def remove_repeated_lines(docs: DataFrame, *, min_chars: int = 50) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (original count) and ``removed_lines`` (0-based).

    A line is removed if it belongs to a run of consecutive lines that also starts at an earlier position, however
    short or rare the run is. Only runs with no letter or digit must reach ``min_chars`` characters, counting one
    per line ending. Formatting such as a blank line or a closing brace is therefore removed only as part of a longer
    duplicate. Positions are ordered by ``doc_id`` (nulls last), then by line number. The earlier occurrence may be
    in the same document and may overlap the later one.

    Text is split on line feeds and lines are compared exactly. Null text stays null and, like empty text, has
    no lines. If every line is removed, the text becomes empty. Rows with the same id and text are treated as one
    document and get the same result. Different texts with the same id are ordered by hash. Other columns pass
    through, except that existing ``n_lines`` and ``removed_lines`` columns are overwritten.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    with scratch_tables(docs.sparkSession, "lines") as materialize:
        segments = materialize(
            _find_repeated_runs(docs, min_chars, materialize)
        ).filter(element_at("ends", -1) >= min_chars)
        distinct_segments = materialize(
            segments.groupBy("symbols", "ends").agg(F.min("sequence").alias("sequence"))
        )
        removals = checkpointed(
            _find_removed_lines(
                segments,
                distinct_segments,
                _find_duplicate_occurrences(distinct_segments, min_chars, materialize),
            )
        )

    input_df = docs.drop("n_lines", "removed_lines")
    joined = input_df.join(
        removals, document_key() == removals["document"], "left"
    ).drop(removals["document"])

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    is_unchanged = col("removed_lines").isNull()
    return joined.withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(
                evaluate_once(_split_lines(), rebuild_text)
            ),
            "removed_lines": coalesce("removed_lines", array()),
            "n_lines": size(_split_lines()).cast("long"),
        }
    )


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _find_repeated_runs(
    docs: DataFrame, min_chars: int, materialize: Materializer
) -> DataFrame:
    """Return the segments: maximal runs of lines in which every line occurs more than once.

    Each segment has its position (``sequence``), line ids (``symbols``) and cumulative character count per
    line (``ends``). A line with a letter or digit counts as ``min_chars``, since it qualifies on its own.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        char_count = when(line.rlike(r"[\p{L}\p{N}]"), min_chars).otherwise(
            length(line) + 1
        )
        return struct(
            line_number.alias("number"),
            unhex(md5(line)).alias("id"),
            char_count.alias("chars"),
        )

    hashed_docs = materialize(
        docs.select(
            document_key().alias("document"),
            transform(_split_lines(), build_line_struct).alias("lines"),
        )
    )
    lines = hashed_docs.select("document", inline("lines"))
    repeated_ids = lines.groupBy("id").count().filter(col("count") > 1).select("id")
    sorted_lines = sort_array(collect_set(struct("number", "id", "chars")))
    repeated_lines = (
        lookup_join(lines, repeated_ids, ["id"], "left_semi")
        .groupBy("document")
        .agg(sorted_lines.alias("lines"))
    )
    segments = (
        repeated_lines.select(
            "document", posexplode("lines").alias("repeated_before", "line")
        )
        .groupBy("document", col("line.number") - col("repeated_before"))
        .agg(sort_array(collect_list("line")).alias("run"))
    )
    return segments.select(
        struct("document", col("run")[0]["number"].alias("line")).alias("sequence"),
        col("run.id").alias("symbols"),
        prefix_sums(col("run.chars")).alias("ends"),
    )


def _find_duplicate_occurrences(
    segments: DataFrame, min_chars: int, materialize: Materializer
) -> DataFrame:
    """Return the ``sequence``, ``offset`` and ``length`` of all but the first occurrence in each LCP interval.

    At a given depth, an interval is a run of consecutive ranks whose ``lcp`` is at least that depth, keyed
    by the hash of their shared prefix. Its minimum ``lcp`` is the full length of the repeat.
    """
    suffix_pairs = build_suffix_array(
        segments.withColumn("notes", _candidate_prefixes(min_chars)), materialize
    )
    interval_members = (
        suffix_pairs.select("suffix", "previous", "lcp", inline("note"))
        .filter(col("lcp") >= col("depth"))
        .select("interval", "lcp", explode(array("suffix", "previous")).alias("copy"))
    )
    intervals = interval_members.groupBy("interval").agg(
        F.min("copy").alias("first"), F.min("lcp").alias("length")
    )
    occurrences = lookup_join(interval_members, intervals, ["interval"])
    return occurrences.filter(col("copy") != col("first")).select(
        "copy.sequence", "copy.offset", "length"
    )


def _candidate_prefixes(min_chars: int) -> Column:
    """For each suffix of a segment, return the ``depth`` and key of every ``interval`` that could remove a line.

    The minimum depth is the number of lines needed to reach ``min_chars``. Deeper intervals cover the short
    lines that follow, up to the depth at which the next suffix reaches ``min_chars`` itself.
    """
    ends = col("ends")

    def compute_min_depth(_: Column, offset: Column) -> Column:
        target = coalesce(get(ends, offset - 1), lit(0)) + min_chars
        below_target = F.filter(
            sequence(offset, offset + min_chars - 1), lambda i: get(ends, i) < target
        )
        return when(ends[offset] >= target, 1).otherwise(size(below_target) + 1)

    def hash_prefix(offset: Column, depth: Column) -> Column:
        ids = transform(
            sequence(offset, offset + depth - 1), lambda i: get("symbols", i)
        )
        return struct(
            depth.alias("depth"),
            array(xxhash64(ids), xxhash64(depth, ids)).alias("interval"),
        )

    def build_prefixes(min_depths: Column) -> Column:
        def build_for_suffix(min_depth: Column, offset: Column) -> Column:
            return transform(
                sequence(min_depth, greatest(min_depth, get(min_depths, offset + 1))),
                lambda depth: hash_prefix(offset, depth),
            )

        return transform(min_depths, build_for_suffix)

    return evaluate_once(transform(ends, compute_min_depth), build_prefixes)


def _find_removed_lines(
    segments: DataFrame, distinct_segments: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return ``removed_lines`` per ``document``: whole duplicate segments, plus duplicate runs in the other segments.

    A sweep line over each document counts the open spans, so overlapping spans never list a line twice.
    """
    full_span_cols = {"offset": lit(0), "length": size("symbols")}
    start = col("sequence.line") + col("offset")

    def to_events(spans: DataFrame, weight: int) -> DataFrame:
        endpoints = stack(
            lit(2), start, lit(weight), start + col("length"), lit(-weight)
        )
        return spans.select("sequence.document", endpoints.alias("line", "change"))

    events = to_events(segments.withColumns(full_span_cols), 1).union(
        to_events(distinct_segments.withColumns(full_span_cols), -1)
    )
    window = Window.partitionBy("document").orderBy("line")
    coverage = events.union(to_events(duplicates, 1)).withColumns(
        {"open": F.sum("change").over(window), "next": lead("line").over(window)}
    )
    line_numbers = sort_array(flatten(collect_list(sequence("line", col("next") - 1))))
    return (
        coverage.filter("open > 0 AND next > line")
        .groupBy("document")
        .agg(line_numbers.alias("removed_lines"))
    )
