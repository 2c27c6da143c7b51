"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), implemented as a distributed hash join.

1. Documents are stored in chunks of a few megabytes, bucketed so that they are never shuffled.
2. Each chunk is exploded into n-grams, which are counted and hash-partitioned.
3. Each partition aggregates its share of the count table and joins it to the chunks' lookup keys.
4. The counts are shuffled back to their chunks, where word scores are summed per document.

The model is never collected or broadcast, and counts are not pruned. A chunk emits each distinct n-gram once,
regardless of frequency. One Spark row per n-gram would make the shuffles about ten times the corpus size, so
the data is shuffled as compressed arrays, with one row of partial counts per chunk and partition.

As the partition count grows, those rows would shrink to single n-grams, so each chunk is split into a bounded
number of hash ranges. When more partitions are needed, intermediate aggregation steps (*relays*) each sum one
range across many chunks, split it into finer ranges, and later route the totals back to the chunks. The number
of levels affects the query plan but never the scores.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from quotemill.llm.blocks import (
    Columns,
    blocks,
    map_blocks,
    map_cogroups,
    map_groups,
    offsets_to_parent_indices,
    mark_run_starts,
    get_block_texts,
)
from quotemill.llm.words import WHITE_SPACE, extend_hashes, split_words
from quotemill.session import checkpointed
from quotemill.sources.scratch import bucketed

# Approximate maximum number of n-grams aggregated per partition of the count table.
_PARTITION_NGRAMS = 2_000_000

# Maximum number of hash ranges per chunk or relay, chosen to keep on the order of a hundred n-grams per row.
_FAN_OUT = 1 << 14

_PARTIAL_COUNTS_SCHEMA = "chunk long, scored boolean, counted boolean, partition long, keys binary, counts binary"
_LOOKUP_RESULTS_SCHEMA = "chunk long, partition long, data binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log_score double"
)


def compute_backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    *,
    order: int = 3,
    penalty: float = 0.4,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Score each row's ``text`` using n-gram counts from ``training_docs``, or from all other rows if omitted.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A word's score is the count of the
    n-gram ending at that word (up to ``order`` words long) divided by the count of its context. An unseen
    n-gram backs off to the next lower order, multiplied by ``penalty``. Unigram counts are divided by the
    total word count, and an unseen word counts as ``penalty`` occurrences. Without ``training_docs``, scoring
    is leave-one-out: a row's own n-grams are subtracted from the counts, as it would otherwise never back off.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words whose longest n-gram is unseen), ``n_unseen``
    (out-of-vocabulary words), ``log_score`` (the sum of log10 scores) and ``perplexity``. Null or blank
    text has no words, a log score of 0 and null perplexity. Duplicate rows are counted and scored
    separately. Other columns are ignored. N-grams are keyed by 64-bit hashes, so with n distinct n-grams
    each lookup has a collision probability of about n / 2**64. The result is checkpointed.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    chunks = _build_chunks(docs, chunk_bytes).withColumns(
        {"scored": lit(True), "counted": lit(training_docs is None)}
    )
    if training_docs is not None:
        training_chunks = _build_chunks(
            training_docs.withColumn("doc_id", lit(None)), chunk_bytes
        )
        chunks = chunks.union(
            training_chunks.withColumns({"scored": lit(False), "counted": lit(True)})
        )
    with bucketed(
        chunks.withColumn("chunk", monotonically_increasing_id()), "chunk"
    ) as bucketed_chunks:
        scores = checkpointed(
            _score_chunks(
                bucketed_chunks, order, penalty, leaves_out_own=training_docs is None
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10, try_divide(-col("log_score"), col("n_words")))
    )


def _score_chunks(
    chunks: DataFrame, order: int, penalty: float, leaves_out_own: bool
) -> DataFrame:
    total_words, training_words = chunks.agg(
        F.sum("n_words"), F.sum(when(col("counted"), col("n_words")))
    ).first()
    model = _Model(
        order, penalty, order * (total_words or 0), training_words or 0, leaves_out_own
    )

    num_partitions = model.all_ngrams // _PARTITION_NGRAMS + 1
    ranges = min(num_partitions, _FAN_OUT)
    partial_counts = map_blocks(
        chunks,
        "data",
        _PARTIAL_COUNTS_SCHEMA,
        partial(model.count_chunk, ranges=ranges),
        size=1,
    )
    lookup_results = _lookup_corpus_counts(
        partial_counts, ranges, num_partitions, model
    )
    chunks_to_score = chunks.filter("scored").select("chunk", "data")
    return map_cogroups(
        chunks_to_score, lookup_results, "chunk", _SCORES_SCHEMA, model.score_chunk
    )


def _lookup_corpus_counts(
    partial_counts: DataFrame, ranges: int, num_partitions: int, model: "_Model"
) -> DataFrame:
    """Look up the corpus-wide count of every key in the scored rows. The input is split into ``ranges`` hash ranges."""
    if ranges >= num_partitions:
        return map_groups(
            partial_counts, ["partition"], _LOOKUP_RESULTS_SCHEMA, _join_counts
        )
    relays_per_range = -(-num_partitions // ranges)
    next_ranges = ranges * min(relays_per_range, _FAN_OUT)
    relay_id = col("partition") * relays_per_range + pmod(
        xxhash64("chunk", "partition"), lit(relays_per_range)
    )
    salted_counts = checkpointed(partial_counts.withColumn("relay", relay_id))
    relay_counts = map_groups(
        salted_counts,
        ["relay"],
        _PARTIAL_COUNTS_SCHEMA,
        partial(model.count_relay, ranges=next_ranges),
    )
    totals = _lookup_corpus_counts(
        relay_counts, next_ranges, num_partitions, model
    ).withColumnRenamed("chunk", "relay")
    keys_and_totals = salted_counts.drop("counts").unionByName(
        totals, allowMissingColumns=True
    )
    return map_groups(
        keys_and_totals, ["relay"], _LOOKUP_RESULTS_SCHEMA, _distribute_relay_counts
    )


def _build_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Pack consecutive documents into one compressed row per chunk. Chunking uses no key, so there is no key skew."""

    def serialize_chunk(block: pa.RecordBatch) -> Columns:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_batch(block)
        n_words = sum(
            split_words(get_block_texts(sub_block), WHITE_SPACE).offsets[-1]
            for sub_block in blocks([block], "text")
        )
        return [zstandard.compress(sink.getvalue())], [n_words]

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_blocks(
        texts, "text", "data binary, n_words long", serialize_chunk, chunk_bytes
    )


@dataclass(frozen=True)
class _ExplodedNgrams:
    """N-grams of a block of documents. Per order, ``ends`` masks the words that end one and ``keys`` holds the hashes."""

    doc_ids: pa.Array
    offsets: np.ndarray
    ends: list[np.ndarray]
    keys: list[np.ndarray]


@dataclass(frozen=True)
class _Model:
    order: int
    penalty: float
    all_ngrams: int
    counted_words: int
    leaves_out_own: bool

    def count_chunk(self, row: pa.RecordBatch, ranges: int) -> Columns:
        """Count a chunk's n-grams by key and split the counts into ``ranges`` hash ranges."""
        metadata = [
            row.column(name)[0].as_py() for name in ("chunk", "scored", "counted")
        ]
        return self._cut(
            metadata,
            *_count_distinct_keys(self._explode(row.column("data")[0].as_py())),
            ranges,
        )

    def count_relay(self, partial_counts: pa.Table, ranges: int) -> Columns:
        """Sum a relay's partial counts and emit them in the same format as a chunk's."""
        keys, key_indices = _build_key_table(partial_counts)
        metadata = [
            partial_counts["relay"][0].as_py(),
            any(partial_counts["scored"].to_pylist()),
            True,
        ]
        return self._cut(
            metadata, keys, _sum_counts(partial_counts, key_indices), ranges
        )

    def score_chunk(self, chunk: pa.Table, answers: pa.Table) -> Columns:
        """Score a chunk's documents. ``answers`` holds counts without keys, in the order the chunk emitted the keys."""
        ngram_blocks = self._explode(chunk["data"][0].as_py())
        keys, _ = _count_distinct_keys(ngram_blocks)
        counts = _concatenate(
            map(_unpack, answers.sort_by("partition")["data"].to_pylist())
        ).view(np.int64)
        columns = zip(*(self._score(ngrams, keys, counts) for ngrams in ngram_blocks))
        return pa.concat_arrays([ngrams.doc_ids for ngrams in ngram_blocks]), *map(
            np.concatenate, columns
        )

    def _cut(
        self, metadata: list, keys: np.ndarray, counts: np.ndarray, ranges: int
    ) -> Columns:
        partition_ids = keys // np.uint64(((1 << 64) - 1) // ranges)
        starts = np.flatnonzero(mark_run_starts(partition_ids))
        bounds = list(pairwise([*starts, len(keys)]))
        return (
            *(pa.repeat(value, len(starts)) for value in metadata),
            partition_ids[starts],
            [
                _pack(np.diff(keys[start:end], prepend=np.uint64(0)))
                for start, end in bounds
            ],
            [_pack(counts[start:end]) for start, end in bounds],
        )

    def _explode(self, compressed_chunk: bytes) -> list[_ExplodedNgrams]:
        ngram_blocks = []
        for block in blocks(
            pa.ipc.open_stream(zstandard.decompress(compressed_chunk)), "text"
        ):
            words = split_words(get_block_texts(block), WHITE_SPACE)
            hashes = unigram_hashes = words.hashes()
            word_positions = (
                np.arange(len(unigram_hashes))
                - words.offsets[offsets_to_parent_indices(words.offsets)]
            )
            ends, keys = [], []
            for context_len in range(self.order):
                hashes = (
                    extend_hashes(np.roll(hashes, 1), unigram_hashes)
                    if context_len
                    else hashes
                )
                ends.append(word_positions >= context_len)
                keys.append(hashes[ends[-1]])
            ngram_blocks.append(
                _ExplodedNgrams(block.column("doc_id"), words.offsets, ends, keys)
            )
        return ngram_blocks

    def _score(
        self, ngrams: _ExplodedNgrams, keys: np.ndarray, counts: np.ndarray
    ) -> list[np.ndarray]:
        lengths = np.diff(ngrams.offsets)
        doc_indices = offsets_to_parent_indices(ngrams.offsets)
        ngram_counts = np.zeros((self.order, len(doc_indices)), np.int64)
        for context_len, ends in enumerate(ngrams.ends):
            ngram_counts[context_len, ends] = self._look_up(
                ngrams.keys[context_len], doc_indices[ends], keys, counts
            )

        training_words = np.maximum(
            self.counted_words - self.leaves_out_own * lengths, 1
        )
        backed_off = unseen = ngram_counts[0] == 0
        scores = (
            np.where(unseen, self.penalty, ngram_counts[0])
            / training_words[doc_indices]
        )
        for context_len in range(1, self.order):
            found = ngram_counts[context_len] > 0
            has_context = ngrams.ends[context_len]
            context_counts = np.maximum(
                np.roll(ngram_counts[context_len - 1], 1), ngram_counts[context_len]
            )
            scores[has_context] *= self.penalty
            scores[found] = ngram_counts[context_len, found] / context_counts[found]
            backed_off = np.where(has_context, ~found, backed_off)
        per_doc_counts = (
            np.bincount(doc_indices[mask], minlength=len(lengths))
            for mask in (backed_off, unseen)
        )
        return [
            lengths,
            *per_doc_counts,
            np.bincount(doc_indices, np.log10(scores), len(lengths)),
        ]

    def _look_up(
        self,
        lookup_keys: np.ndarray,
        doc_indices: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        sort_order = np.argsort(lookup_keys, kind="stable")
        matched_counts = counts[np.searchsorted(keys, lookup_keys[sort_order])]
        if self.leaves_out_own:
            run_ids = np.cumsum(
                mark_run_starts(lookup_keys[sort_order])
                | mark_run_starts(doc_indices[sort_order])
            )
            matched_counts -= np.bincount(run_ids)[run_ids]
        result = np.empty_like(matched_counts)
        result[sort_order] = matched_counts
        return result


def _join_counts(partition: pa.Table) -> Columns:
    """Aggregate one partition of the count table and join the totals to each scored chunk's keys."""
    _, key_indices = _build_key_table(partition)
    return _build_lookup_results(
        partition, key_indices, _sum_counts(partition, key_indices)
    )


def _distribute_relay_counts(relay: pa.Table) -> Columns:
    """Join the corpus-wide counts of a relay's keys back to the chunks that emitted those keys."""
    requests = relay.filter(relay["data"].is_null())
    totals = relay.filter(relay["data"].is_valid())
    counts = _concatenate(map(_unpack, totals.sort_by("partition")["data"].to_pylist()))
    return _build_lookup_results(requests, _build_key_table(requests)[1], counts)


def _build_key_table(partial_counts: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys and, for each input row, the indices of its keys in that array."""
    keys = [
        np.cumsum(_unpack(packed_deltas))
        for packed_deltas in partial_counts["keys"].to_pylist()
    ]
    distinct_keys, key_indices = np.unique(_concatenate(keys), return_inverse=True)
    return distinct_keys, np.split(key_indices, np.cumsum(list(map(len, keys)))[:-1])


def _sum_counts(partial_counts: pa.Table, key_indices: list[np.ndarray]) -> np.ndarray:
    counts = _concatenate(map(_unpack, partial_counts["counts"].to_pylist()))
    return np.bincount(
        np.concatenate(key_indices),
        counts
        * np.repeat(partial_counts["counted"].to_numpy(), list(map(len, key_indices))),
    )


def _build_lookup_results(
    requests: pa.Table, key_indices: list[np.ndarray], counts: np.ndarray
) -> Columns:
    scored_rows = np.flatnonzero(requests["scored"].to_numpy())
    id_columns = (
        requests[name].to_numpy()[scored_rows] for name in ("chunk", "partition")
    )
    return *id_columns, [_pack(counts[key_indices[row]]) for row in scored_rows]


def _count_distinct_keys(
    ngram_blocks: list[_ExplodedNgrams],
) -> tuple[np.ndarray, np.ndarray]:
    keys = _concatenate(keys for ngrams in ngram_blocks for keys in ngrams.keys)
    keys.sort()
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys[starts], np.diff(starts, append=len(keys))


def _concatenate(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *arrays])


def _pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, prefixed by a one-byte header with the number of planes.

    Each plane is compressed separately, since shared entropy coding suits neither random nor predictable planes.
    """
    values = values.astype("<u8")
    byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(byte_width * len(values))
    planes = values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressed = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *compressed, compressor.flush()])


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : len(planes)] = planes.T
    return value_bytes.view("<u8").ravel()
