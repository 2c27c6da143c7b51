"""Detect and remove benchmark contamination in training text.

The words of each document are streamed through a suffix automaton of the benchmark items, which tracks
the longest match at every word. If the benchmark fits in one automaton, the corpus is read once with no
shuffle. Words are compared exactly, not by hash.

A larger benchmark is sharded and never collected to the driver. An extra pass over the corpus extracts candidate
passages, a join routes each one to the shards that contain one of its windows, and tasks build the automata.
"""

from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    transform,
    xxhash64,
)

from quotemill.llm.blocks import (
    Columns,
    add_columns,
    blocks,
    map_blocks,
    map_groups,
    offsets_to_parent_indices,
    sanitize_utf8,
    get_block_texts,
)
from quotemill.llm.suffix_automaton import SuffixAutomaton
from quotemill.llm.window_screen import WindowFilter, hash_item_windows
from quotemill.llm.words import NOT_ALPHANUMERIC, Words, split_words
from quotemill.operators.skew import lookup_join
from quotemill.session import checkpointed

# A shard whose candidate passages exceed this many bytes is searched by multiple tasks.
_LANE_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "array<struct<spans: array<array<long>>, items: array<string>, longest: long>>"
)
_REPORT_SCHEMA = (
    "n_words long, n_hit long, longest_match long, hit_spans array<struct<start: long, end: long>>, "
    "item_ids array<string>, contaminated boolean, clean_text string"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    coverage: float = 0.05,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Match documents against a ``benchmark`` of ``item_id`` and ``text``, and add columns describing the overlap.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. A word
    is a *hit* if it is part of ``window`` consecutive words of an item, or of a complete shorter item.

    * ``n_words``, ``n_hit``, and ``hit_spans`` as zero-based, end-exclusive word indices.
    * ``longest_match``: the longest run of words shared with a single item around a hit, or 0.
    * ``item_ids``: the distinct ids of the matched items, as sorted strings.
    * ``contaminated``: true if there are hits and they make up at least ``coverage`` of the words.
    * ``clean_text``: the text with spans of ``window`` or more words removed, or all spans if contaminated.

    Null texts are treated as empty, and an item with no words matches nothing. An item with a null id produces
    hits but is not listed. Duplicate rows give duplicate results, and existing columns with these names are replaced.

    An automaton needs about 100 times the size of its text in memory, so a benchmark larger than ``shard_bytes``
    is sharded by item, at the cost of a second pass over the corpus and several joins. The results are the same.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = sanitize_utf8(docs)
    min_coverage = Fraction(str(coverage))
    items = sanitize_utf8(
        benchmark.select(col("item_id").cast("string"), "text")
    ).distinct()
    text_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = text_bytes // shard_bytes + 1

    matches_col = "_" + max(docs.columns, key=len)
    if num_shards > 1:
        items = checkpointed(
            items.withColumn(
                "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
            )
        )
        matches_df = _find_matches_with_prefilter(docs, items, window, text_bytes)
        join_key = f"{matches_col}_digest"
        docs = lookup_join(
            docs.withColumn(join_key, sha2("text", 256)),
            matches_df.toDF(join_key, matches_col),
            [join_key],
            "left",
        ).drop(join_key)
        matcher = None
    else:
        docs = docs.withColumn(matches_col, lit(None).cast(_MATCHES_SCHEMA))
        matcher = _Matcher(items.toArrow(), window)

    def build_reports(block: pa.RecordBatch) -> Columns:
        texts = get_block_texts(block)
        words = split_words(texts, NOT_ALPHANUMERIC)
        matches_by_row = (
            matcher.findings(words)
            if matcher
            else block.column(matches_col).to_pylist()
        )
        reports = [
            _build_text_report(
                texts[row].as_buffer().to_pybytes(),
                words,
                row,
                matches,
                window,
                min_coverage,
            )
            for row, matches in enumerate(matches_by_row)
        ]
        return [list(column) for column in zip(*reports)]

    return add_columns(docs, "text", _REPORT_SCHEMA, build_reports).drop(matches_col)


class _Matcher:
    """A suffix automaton over benchmark items, with the vocabulary that maps their words to ids."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_item_words(items)
        encoded = words.values().dictionary_encode()
        sequences = (
            item_word_ids.tolist()
            for item_word_ids in np.split(
                encoded.indices.to_numpy(), words.offsets[1:-1]
            )
        )
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            zip(items["item_id"].to_pylist(), sequences), window
        )

    def findings(self, words: Words) -> list[list[dict]]:
        """Return, for each text, the matches between its runs of in-vocabulary words and the items.

        An out-of-vocabulary word resets the automaton, so runs shorter than the shortest window are skipped.
        """
        word_ids = (
            pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
        )
        is_boundary = np.diff(word_ids >= 0, prepend=False, append=False)
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(
            (word_ids[boundaries[:-1]] >= 0)
            & (np.diff(boundaries) >= self._automaton.shortest_window)
        )
        rows = np.searchsorted(words.offsets, boundaries[runs], "right") - 1

        matches_by_row = defaultdict(list)
        for row, run_start, run_end in zip(
            rows.tolist(), boundaries[runs].tolist(), boundaries[runs + 1].tolist()
        ):
            if occurrences := list(
                self._automaton.occurrences(word_ids[run_start:run_end].tolist())
            ):
                starts, ends, states, lengths = zip(*occurrences)
                offset = run_start - int(words.offsets[row])
                spans = [
                    [start + offset, end + offset]
                    for start, end in _merge_spans(zip(starts, ends))
                ]
                item_ids = {
                    item_id
                    for state in set(states)
                    for item_id in self._automaton.items[state]
                }
                matches_by_row[row].append(
                    {
                        "spans": spans,
                        "items": sorted(item_ids - {None}),
                        "longest": max(lengths),
                    }
                )
        return [matches_by_row[row] for row in range(len(words.offsets) - 1)]


def _split_item_words(items: pa.Table) -> Words:
    return split_words(items["text"].combine_chunks().fill_null(""), NOT_ALPHANUMERIC)


def _find_matches_with_prefilter(
    docs: DataFrame, items: DataFrame, window: int, text_bytes: int
) -> DataFrame:
    """Return the matches for each text ``digest``. A task holds only one ``shard`` of the items at a time."""

    def hash_shard_windows(shard: pa.Table) -> Columns:
        lengths, hashes = hash_item_windows(_split_item_words(shard), window)
        return pa.repeat(shard["shard"][0], len(hashes)), lengths, hashes.view(np.int64)

    item_windows = checkpointed(
        map_groups(
            items, ["shard"], "shard long, length long, hash long", hash_shard_windows
        )
    )
    window_filter = _build_merged_filter(items, item_windows, window, text_bytes)

    def extract_candidate_passages(block: pa.RecordBatch) -> Columns:
        rows, word_offsets, texts = window_filter.passages(
            split_words(get_block_texts(block), NOT_ALPHANUMERIC)
        )
        return block.column("digest").take(rows), word_offsets, texts

    def hash_passage_windows(block: pa.RecordBatch) -> Columns:
        words = split_words(get_block_texts(block), NOT_ALPHANUMERIC)
        ends, hashes = window_filter.known_windows(words)
        return block.column("passage").take(
            offsets_to_parent_indices(words.offsets)[ends]
        ), hashes.view(np.int64)

    keyed_docs = docs.select(sha2("text", 256).alias("digest"), "text")
    candidates = map_blocks(
        keyed_docs,
        "text",
        "digest string, first_word long, text string",
        extract_candidate_passages,
    ).distinct()
    passage_locations = checkpointed(
        candidates.withColumn("passage", sha2("text", 256))
    )
    passages = passage_locations.select("passage", "text").distinct()
    passage_windows = map_blocks(
        passages, "text", "passage string, hash long", hash_passage_windows
    )
    passage_shards = (
        lookup_join(passage_windows, item_windows, ["hash"])
        .select("passage", "shard")
        .distinct()
    )
    passage_matches = _search_shards(
        checkpointed(passage_shards.join(passages, "passage")), items, window
    )

    def to_document_offsets(match: Column) -> Column:
        spans = transform(
            match["spans"],
            lambda span: transform(span, lambda index: index + col("first_word")),
        )
        return match.withField("spans", spans)

    doc_matches = lookup_join(passage_locations, passage_matches, ["passage"]).select(
        "digest", transform("found", to_document_offsets).alias("found")
    )
    return doc_matches.groupBy("digest").agg(flatten(collect_list("found")))


def _build_merged_filter(
    items: DataFrame, item_windows: DataFrame, window: int, text_bytes: int
) -> WindowFilter:
    """Build a filter per shard and merge them. Only the cells of the merged, bounded-size filter are collected."""

    def build_shard_filter(shard: pa.Table) -> Columns:
        shard_filter = WindowFilter(window, text_bytes)
        shard_filter.add(_split_item_words(shard))
        return shard_filter.filled_cells()

    cells = (
        map_groups(items, ["shard"], "place int, bits long", build_shard_filter)
        .groupBy("place")
        .agg(bit_or("bits"))
    )
    lengths = item_windows.agg(collect_set("length")).first()[0]
    merged_filter = WindowFilter(window, text_bytes)
    merged_filter.merge(
        lengths, *(column.to_numpy() for column in cells.toArrow().columns)
    )
    return merged_filter


def _search_shards(passages: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Match each ``passage`` against its shard's automaton, returning the matches in ``found``.

    Skewed shards are salted: their passages are split by ``lane``, and their items are replicated to every lane.
    """

    def search_group(group: pa.Table) -> Columns:
        matcher = _Matcher(group.filter(group["passage"].is_null()), window)
        passage_rows = group.filter(group["passage"].is_valid())
        word_batches = (
            split_words(get_block_texts(block), NOT_ALPHANUMERIC)
            for block in blocks(passage_rows.to_batches(), "text")
        )
        return passage_rows["passage"].combine_chunks(), [
            matches for words in word_batches for matches in matcher.findings(words)
        ]

    salt_counts = passages.groupBy("shard").agg(
        ceil(F.sum(octet_length("text")) / _LANE_BYTES).alias("lanes")
    )
    salted_passages = lookup_join(passages, salt_counts, ["shard"]).withColumn(
        "lane", pmod(xxhash64("passage"), "lanes")
    )
    replicated_items = lookup_join(items, salt_counts, ["shard"]).withColumn(
        "lane", explode(expr("sequence(0, lanes - 1)"))
    )
    combined = salted_passages.unionByName(replicated_items, allowMissingColumns=True)
    return map_groups(
        combined,
        ["shard", "lane"],
        f"passage string, found {_MATCHES_SCHEMA}",
        search_group,
    )


def _build_text_report(
    text: bytes,
    words: Words,
    row: int,
    matches: list[dict],
    window: int,
    coverage: Fraction,
) -> tuple:
    """Build the contamination report for one text, as a tuple matching ``_REPORT_SCHEMA``."""
    word_start, word_end = words.offsets[row : row + 2].tolist()
    if not matches:
        return word_end - word_start, 0, 0, [], [], False, text
    spans = _merge_spans(span for match in matches for span in match["spans"])
    n_hit = sum(end - start for start, end in spans)
    contaminated = n_hit >= coverage * (word_end - word_start)

    byte_offsets = words.edges[2 * word_start : 2 * word_end] - words.text_starts[row]
    removed_spans = [
        (start, end) for start, end in spans if contaminated or end - start >= window
    ]
    boundaries = [
        0,
        *(
            byte_offsets[index]
            for start, end in removed_spans
            for index in (2 * start, 2 * end - 1)
        ),
        len(text),
    ]
    clean_text = b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )

    item_ids = sorted({item_id for match in matches for item_id in match["items"]})
    return (
        word_end - word_start,
        n_hit,
        max(match["longest"] for match in matches),
        spans,
        item_ids,
        contaminated,
        clean_text,
    )


def _merge_spans(spans: Iterable[Iterable[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
