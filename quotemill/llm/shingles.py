"""Hashed word shingle sets, and a lossless prefilter that drops documents that cannot have a near-duplicate."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from quotemill.llm.blocks import (
    Columns,
    blocks,
    map_blocks,
    map_groups,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    get_block_texts,
    flatten_list_array,
)
from quotemill.llm.words import WHITE_SPACE, extend_hashes, split_words
from quotemill.operators.skew import lookup_join

# The prefilter shuffles each shingle at most once per block of this many bytes of text.
# A task sorts about _BUCKET_SHINGLES shingles at a time.
_PREFILTER_BLOCK_SIZE = 8 << 20
_BUCKET_SHINGLES, _MIN_BUCKETS = 2_000_000, 256

# Prefilter sentinels: the code of a shingle already known to be shared, and the owner of a shingle with multiple owners.
_KNOWN_SHARED, _SEVERAL = 0, 0


def iter_shingle_sets(block: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    for sub_block in blocks([block], "text"):
        words = split_words(get_block_texts(sub_block), WHITE_SPACE)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = extend_hashes(hashes, padded[shift : shift - width])
        for text_index, (start, word_count) in enumerate(
            zip(words.offsets.tolist(), np.diff(words.offsets).tolist())
        ):
            padded_start = start + text_index * width
            sorted_hashes = np.sort(
                hashes[
                    padded_start : padded_start
                    + max(word_count - width + 1, min(word_count, 1))
                ]
            )
            yield sorted_hashes[mark_run_starts(sorted_hashes)]


def summarize_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each ``document``'s set ``size``, 128-bit ``fingerprint`` and prefilter shingle count (``screened``)."""
    cutoff = _prefilter_hash_cutoff(threshold)

    def summarize_block(block: pa.RecordBatch) -> Columns:
        sets = list(iter_shingle_sets(block, width))
        screened_counts = [shingles.searchsorted(cutoff) for shingles in sets]
        return (
            block.column("document"),
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            screened_counts,
        )

    key_type = texts.schema["document"].dataType.simpleString()
    return map_blocks(
        texts,
        "text",
        f"document {key_type}, size long, fingerprint binary, screened long",
        summarize_block,
    )


def explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one (``set_id``, ``token``) row for each distinct shingle of each text."""

    def shingle_block(block: pa.RecordBatch) -> Columns:
        sets = list(iter_shingle_sets(block, width))
        return block.column("set_id"), to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    sets = map_blocks(texts, "text", "set_id long, tokens array<long>", shingle_block)
    return sets.select("set_id", explode("tokens").alias("token"))


def prune_isolated_sets(
    sets: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Drop the summarized sets that provably have too many unique shingles to reach the similarity threshold.

    This applies to most documents, and a sample of their shingles is enough to prove it. The prefilter checks the
    shingles whose hash is below a cutoff, across all texts, and shuffles them as packed 32-bit codes. Unchecked
    shingles and hash collisions count as shared, so a set that has a near-duplicate is never dropped.
    """
    total_screened = sets.agg(F.sum("screened")).first()[0] or 0
    num_buckets = max(total_screened // _BUCKET_SHINGLES, _MIN_BUCKETS)
    cutoff = _prefilter_hash_cutoff(threshold)
    keyed_texts = texts.select(col("document.text_hash").alias("owner"), "text")
    schema = "bucket long, codes array<int>, owners array<long>"
    bucketed = map_blocks(
        keyed_texts,
        "text",
        schema,
        lambda block: _bucket_shingles(block, width, cutoff, num_buckets),
        _PREFILTER_BLOCK_SIZE,
    )
    partial_counts = map_groups(
        bucketed, ["bucket"], "owner long, shared long", _count_shared_shingles
    )
    shared_counts = partial_counts.groupBy("owner").agg(F.sum("shared").alias("shared"))
    unique_count = col("screened") - coalesce("shared", lit(0))
    can_reach_threshold = (col("size") - unique_count) * threshold.denominator >= col(
        "size"
    ) * threshold.numerator
    with_counts = lookup_join(
        sets.withColumn("owner", col("document.text_hash")),
        shared_counts,
        ["owner"],
        "left",
    )
    return with_counts.filter(can_reach_threshold).select(*sets.columns)


def _prefilter_hash_cutoff(threshold: Fraction) -> np.uint64:
    """Return the hash cutoff that samples 1.5 times the fraction of unique shingles the threshold allows."""
    return np.uint64(
        min(Fraction(3, 2) * (1 - threshold), 1) * np.iinfo(np.uint64).max // 1
    )


def _bucket_shingles(
    block: pa.RecordBatch, width: int, cutoff: np.uint64, num_buckets: int
) -> Columns:
    """Hash-partition a block's shingles below the cutoff into one packed row per bucket.

    A shingle that occurs in multiple texts is emitted to its bucket only once, so frequent shingles do not cause
    skew. Each text containing it instead emits a ``_KNOWN_SHARED`` marker to a bucket chosen by the text's hash.
    """
    owner_ids, first_rows = np.unique(
        block.column("owner").to_numpy(), return_index=True
    )
    sets = [
        shingles[shingles < cutoff]
        for shingles in iter_shingle_sets(block.take(first_rows), width)
    ]
    shingles = np.concatenate(sets)
    owners = np.repeat(owner_ids, list(map(len, sets)))
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    repeated = distinct[counts > 1]
    is_repeated = counts[inverse] > 1

    bucket_ids = (
        np.concatenate(
            [np.where(is_repeated, owners.view(np.uint64), shingles), repeated]
        )
        % num_buckets
    )
    codes = np.concatenate(
        [
            np.where(is_repeated, _KNOWN_SHARED, shingles // num_buckets),
            repeated // num_buckets,
        ]
    )
    owners = np.concatenate([owners, np.full(len(repeated), _SEVERAL)])
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    offsets = np.append(starts, len(order))
    return (
        bucket_ids[order[starts]],
        to_list_array(codes[order].astype(np.int32), offsets),
        to_list_array(owners[order], offsets),
    )


def _count_shared_shingles(bucket: pa.Table) -> Columns:
    codes = flatten_list_array(bucket["codes"])[0]
    owners = flatten_list_array(bucket["owners"])[0]
    distinct, first_indices, inverse = np.unique(
        codes, return_index=True, return_inverse=True
    )
    is_shared = distinct == _KNOWN_SHARED
    is_shared[inverse[owners != owners[first_indices][inverse]]] = True
    return np.unique(owners[is_shared[inverse]], return_counts=True)
