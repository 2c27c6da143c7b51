"""Array-backed cache of token ids for merged pre-tokens, with batched lookups."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.words import hash_values

# Enough for the text and token ids of about 800,000 words.
DEFAULT_CACHE_BYTES = 28 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class PretokenCache:
    """LFU cache from pre-tokens to token ids that calls ``merge`` only on a cache miss.

    Entries are looked up by hash and verified by comparing bytes. When the cache exceeds ``capacity`` bytes, the
    least frequently used entries are evicted down to half capacity. Entry 0 is an empty sentinel, so every lookup
    resolves to a valid index.
    """

    def __init__(
        self,
        merge: Callable[[bytes], Sequence[int]],
        capacity: int = DEFAULT_CACHE_BYTES,
    ):
        self._merge, self._capacity = merge, capacity
        self._hold(pa.array([b""]), pa.array([[]], _TOKEN_IDS_TYPE))

    @property
    def nbytes(self) -> int:
        return self._pieces.nbytes + self._ids.nbytes

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token. The pre-tokens must be distinct."""
        pretokens, hashes = pretokens.cast(pa.binary()), hash_values(pretokens)
        hash_order = np.argsort(hashes)
        entry_indices = np.empty(len(pretokens), np.int32)
        insertion_points = np.searchsorted(self._hashes, hashes[hash_order])
        entry_indices[hash_order] = self._entries.take(insertion_points, mode="clip")

        is_miss = pc.not_equal(self._pieces.take(entry_indices), pretokens).to_numpy(
            zero_copy_only=False
        )[hash_order]
        miss_indices = hash_order[is_miss]
        entry_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        self._hashes = np.insert(
            self._hashes, insertion_points[is_miss], hashes[miss_indices]
        )
        self._entries = np.insert(
            self._entries, insertion_points[is_miss], entry_indices[miss_indices]
        )
        self._append(pretokens.take(miss_indices))

        self._uses[entry_indices] += 1
        token_ids = self._ids.take(entry_indices)
        if self.nbytes > self._capacity:
            self._forget()
        return token_ids

    def _append(self, pretokens: pa.Array) -> None:
        token_ids = pa.array(
            list(map(self._merge, pretokens.to_numpy(zero_copy_only=False))),
            _TOKEN_IDS_TYPE,
        )
        self._pieces = pa.concat_arrays([self._pieces, pretokens])
        self._ids = pa.concat_arrays([self._ids, token_ids])
        self._uses = np.pad(self._uses, (0, len(pretokens)))

    def _forget(self) -> None:
        entry_sizes = (
            pc.binary_length(self._pieces).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
            + 8
        )
        usage_order = 1 + np.argsort(-self._uses[1:], kind="stable")
        retained_indices = np.append(
            0, usage_order[np.cumsum(entry_sizes[usage_order]) <= self._capacity // 2]
        )
        self._hold(
            self._pieces.take(retained_indices), self._ids.take(retained_indices)
        )

    def _hold(self, pretokens: pa.Array, token_ids: pa.ListArray) -> None:
        hashes = hash_values(pretokens)
        self._pieces, self._ids, self._uses = (
            pretokens,
            token_ids,
            np.zeros(len(pretokens), np.int32),
        )
        self._entries = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._entries]
