"""Suffix array and longest common prefix (LCP) construction by prefix doubling on DataFrames (Manber and Myers, 1993).

Suffixes are first compared by their *head*, a fixed number of leading symbols. Each pass then doubles the compared
length by pairing a suffix's rank with the rank of the suffix that starts right after the ranked prefix.
Sequences with no tied suffixes skip later passes. Equal keys are aggregated before sorting, so frequent symbols
or runs do not cause skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from quotemill.operators.ranking import with_global_row_number
from quotemill.sources.scratch import Materializer


def build_suffix_array(
    sequences: DataFrame, materializer: Materializer, head: int = 16
) -> DataFrame:
    """Sort all suffixes of a table with a unique ``sequence`` key, non-null ``symbols``, and equal-length ``notes``.

    Returns one row per suffix except the smallest: its ``rank`` (starting at 2), the ``suffix`` as a struct of
    ``sequence`` and ``offset``, its ``note``, the ``previous`` suffix in sorted order, and ``lcp``, the length
    of their longest common prefix. The number of passes is logarithmic in the length of the longest repeat.
    """
    symbols = col("symbols")
    heads = transform(
        symbols,
        lambda _, offset: array_compact(
            array(*(get(symbols, offset + i) for i in range(head)))
        ),
    )
    entries = posexplode(arrays_zip(heads.alias("key"), "notes")).alias(
        "offset", "entry"
    )
    suffixes = sequences.select(
        "sequence", size(symbols).alias("size"), entries
    ).select(
        "sequence", "size", "offset", "entry.key", col("entry.notes").alias("note")
    )
    levels = _rank_by_prefix_doubling(suffixes.drop("note"), head, materializer)
    pairs = materializer(_pair_adjacent_suffixes(suffixes, levels, materializer))
    if not levels:
        return pairs
    heads_match = col("lcp") == head
    return pairs.filter(~heads_match).union(
        materializer(_extend_common_prefixes(pairs.filter(heads_match), levels, head))
    )


def _rank_by_prefix_doubling(
    suffixes: DataFrame, head: int, materializer: Materializer
) -> list[DataFrame]:
    """Return one DataFrame per level. Level n ranks suffixes by ``head << n`` symbols, in sequences that still have ties."""
    tied_heads = materializer(
        _keys(suffixes.filter(size("key") == head), head).filter("tied")
    )
    if tied_heads.isEmpty():
        return []
    tied_sequences = suffixes.join(tied_heads, "key", "left_semi").select("sequence")
    pending = suffixes.join(tied_sequences, "sequence", "left_semi").withColumn(
        "ranks", array().cast("array<long>")
    )
    levels: list[DataFrame] = []
    while True:
        prefix_length = head << len(levels)
        pending = materializer(pending)
        ranked_keys = materializer(
            _keys(pending, prefix_length)
            .orderBy("key")
            .withColumn("rank", monotonically_increasing_id())
        )
        levels.append(
            pending.join(ranked_keys, "key").withColumn(
                "ranks", array_append("ranks", col("rank"))
            )
        )
        if ranked_keys.filter("tied").isEmpty():
            return levels
        pending = _pair_ranks(levels[-1], prefix_length)


def _keys(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Return each distinct ``key``, flagged as ``tied`` if its suffixes may differ after ``prefix_length`` symbols."""
    is_tied = (count("*") > 1) & (F.min(col("size") - col("offset")) >= prefix_length)
    return suffixes.groupBy("key").agg(is_tied.alias("tied"))


def _pair_ranks(level: DataFrame, prefix_length: int) -> DataFrame:
    sequence_window = Window.partitionBy("sequence")
    key = array(
        "rank", lead("rank", prefix_length, -1).over(sequence_window.orderBy("offset"))
    )
    paired = level.withColumns(
        {"key": key, "unfinished": bool_or("tied").over(sequence_window)}
    )
    return paired.filter("unfinished").select(
        "sequence", "size", "offset", "key", "ranks"
    )


def _pair_adjacent_suffixes(
    suffixes: DataFrame, levels: list[DataFrame], materializer: Materializer
) -> DataFrame:
    """Pair each suffix with its predecessor and compute the LCP of their heads. Ranks break ties between equal heads."""
    keyed_suffixes = suffixes.select(_suffix_position().alias("suffix"), "key", "note")
    sort_cols = ["key", "suffix"]
    if levels:
        rank_histories = reduce(
            DataFrame.union,
            (
                level.select(_suffix_position().alias("suffix"), "ranks")
                for level in levels
            ),
        )
        final_ranks = materializer(
            rank_histories.groupBy("suffix").agg(F.max("ranks").alias("ranks"))
        )
        keyed_suffixes = keyed_suffixes.join(final_ranks, "suffix", "left")
        sort_cols = ["key", "ranks", "suffix"]
    ranked = with_global_row_number(
        keyed_suffixes, sort_cols, materializer
    ).withColumnRenamed("position", "rank")
    previous = ranked.select(col("rank") + 1, "suffix", "key").toDF(
        "rank", "previous", "previous_key"
    )
    lcp = _common_prefix_length("key", "previous_key")
    return ranked.join(previous, "rank").select(
        "rank", "suffix", "note", "previous", lcp.alias("lcp")
    )


def _extend_common_prefixes(
    pairs: DataFrame, levels: list[DataFrame], head: int
) -> DataFrame:
    """Extend ``lcp`` by binary lifting: add each level's prefix length where ranks match, then compare single symbols."""
    column_names = pairs.columns
    for level_index in reversed(range(len(levels) - 1)):
        increment = when(
            col("of_suffix") == col("of_previous"), head << level_index
        ).otherwise(0)
        with_ranks = _lookup_after_prefix(
            pairs, levels[level_index].filter("tied"), "rank"
        )
        pairs = with_ranks.withColumn("lcp", col("lcp") + increment).select(
            *column_names
        )
    remaining_lcp = coalesce(_common_prefix_length("of_suffix", "of_previous"), lit(0))
    return (
        _lookup_after_prefix(pairs, levels[0], "key")
        .withColumn("lcp", col("lcp") + remaining_lcp)
        .select(*column_names)
    )


def _lookup_after_prefix(pairs: DataFrame, level: DataFrame, column: str) -> DataFrame:
    """For both suffixes of each pair, look up ``column`` at the position just after their known common prefix."""
    for side in ("suffix", "previous"):
        next_position = col(side).withField(
            "offset", col(f"{side}.offset") + col("lcp")
        )
        lookup = level.select(
            _suffix_position().alias("ahead"), col(column).alias(f"of_{side}")
        )
        pairs = (
            pairs.withColumn("ahead", next_position)
            .join(lookup, "ahead", "left")
            .drop("ahead")
        )
    return pairs


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    matches = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _suffix_position() -> Column:
    return struct("sequence", "offset")
