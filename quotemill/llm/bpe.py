"""Byte-level BPE encoding and decoding with a given vocabulary.

Lookup has two tiers. Most pre-tokens are already in the vocabulary and are resolved by a minimal perfect hash.
The rest are merged pair by pair, using a heap over a linked list of their bytes. Encoding and decoding each
take a single pass over the table, without a shuffle. Each worker caches merge results across tasks.
"""

import base64
import os
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.llm.blocks import (
    Columns,
    add_columns,
    cache_on_workers,
    to_list_array,
    sanitize_utf8,
    get_block_texts,
    flatten_list_array,
)
from quotemill.llm.perfect_hash import PerfectHash
from quotemill.llm.piece_memory import PretokenCache
from quotemill.llm.pretokens import STANDARD_PATTERN, make_splitter

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Capped because the vocabulary is shipped with every task.
MAX_VOCABULARY_BYTES = 32 << 20


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a rank file and return its tokens ordered by id. Each line holds a base64-encoded token and its rank.

    Defaults to ``byte_bpe_50k.tiktoken`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens.keys() != set(range(len(tokens))):
        raise ValueError(f"the ranks in {rank_file} must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def encode_texts(
    docs: DataFrame, vocabulary: Sequence[bytes], pattern: str = STANDARD_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column, encoding each match of ``pattern`` separately. Special tokens are not supported.

    Null and empty texts produce no tokens. When pairs have the same rank, the leftmost merges first.
    """
    docs, get_encoder = sanitize_utf8(docs), cache_on_workers(
        docs.sparkSession, Encoder(vocabulary, pattern)
    )
    return add_columns(
        docs,
        "text",
        "token_ids array<int>",
        lambda block: [get_encoder().encode(get_block_texts(block))],
    )


def decode_tokens(df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the list is null or has a null or unknown id."""
    tokens = _build_token_array(vocabulary)
    return add_columns(
        df,
        "token_ids",
        "decoded binary",
        lambda block: [_decode(block.column("token_ids"), tokens)],
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Sequence[bytes], pattern: str = STANDARD_PATTERN
) -> DataFrame:
    """Apply ``encode_texts`` and then ``decode_tokens``, using one Python worker per task instead of two."""
    get_encoder = cache_on_workers(docs.sparkSession, Encoder(vocabulary, pattern))

    def round_trip_block(block: pa.RecordBatch) -> Columns:
        ids = get_encoder().encode(get_block_texts(block))
        return ids, _decode(ids, get_encoder().tokens)

    return add_columns(
        sanitize_utf8(docs),
        "text",
        "token_ids array<int>, decoded binary",
        round_trip_block,
    )


class Encoder:
    """BPE encoder for blocks of text. Each distinct pre-token is encoded once per block."""

    def __init__(self, vocabulary: Sequence[bytes], pattern: str = STANDARD_PATTERN):
        if sum(len(token) == 1 for token in vocabulary) != 256:
            raise ValueError(
                "a byte-level vocabulary has one token for each of the 256 bytes"
            )
        self.tokens = _build_token_array(vocabulary)
        self._whole_tokens = PerfectHash(self.tokens)
        self._split = make_splitter(pattern)

    @cached_property
    def _merged(self) -> PretokenCache:
        ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
        return PretokenCache(partial(merge_pairs, ranks=ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens_by_text = self._split(texts)
        pretokens = pretokens_by_text.flatten().dictionary_encode()
        vocab_ids = self._whole_tokens.find(pretokens.dictionary)
        miss_indices = np.flatnonzero(vocab_ids < 0)
        merged_ids = self._merged.encode(pretokens.dictionary.take(miss_indices))

        encodings = pa.concat_arrays(
            [
                to_list_array(
                    vocab_ids.astype(np.int32), np.arange(len(vocab_ids) + 1)
                ),
                merged_ids,
            ]
        )
        encoding_indices = np.arange(len(vocab_ids))
        encoding_indices[miss_indices] = len(vocab_ids) + np.arange(len(miss_indices))
        ids, offsets = flatten_list_array(
            encodings.take(encoding_indices[pretokens.indices.to_numpy()])
        )
        return to_list_array(ids, offsets[pretokens_by_text.offsets.to_numpy()])


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Merge adjacent tokens, lowest rank first, and return the token ids. Runs in O(n log n) for n bytes.

    Each token is identified by its start offset. A heap entry holds the byte range of a candidate merge, and
    becomes stale once that range no longer spans exactly two tokens.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if (
            start
            and (rank := get_rank(piece[(left_start := prev_start[start]) : end]))
            is not None
        ):
            heappush(heap, (rank, left_start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : (right_end := next_start[end])]))
            is not None
        ):
            heappush(heap, (rank, start, right_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tuple(ids)


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    offsets = id_lists.offsets.to_numpy()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(
            to_list_array(tokens.take(valid_ids), offsets - offsets[0]), b""
        ),
        None,
    )


def _build_token_array(vocabulary: Sequence[bytes]) -> pa.Array:
    tokens = pa.array(vocabulary, pa.binary())
    if tokens.nbytes > MAX_VOCABULARY_BYTES:
        raise ValueError(f"a vocabulary may take at most {MAX_VOCABULARY_BYTES} bytes")
    return tokens
