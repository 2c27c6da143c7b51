"""A minimal perfect hash function built from collision-free bit arrays (BBHash; Limasset et al., 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.words import extend_hashes, hash_values

# With two bits per key, each level places about 60% of the remaining keys.
_CELLS_PER_KEY = 2


class PerfectHash:
    """Static lookup table that maps n distinct byte-string keys one-to-one onto slots 0 to n - 1.

    Each level hashes the remaining keys into a bit array and sets only the bits with no collision.
    A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    def __init__(self, keys: pa.Array):
        self._keys = keys.cast(pa.large_binary())
        hashes = remaining = hash_values(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("the keys must be distinct")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(remaining):
            num_bits = -(-_CELLS_PER_KEY * len(remaining) // 64) * 64
            bit_indices = _cells(remaining, len(self._levels), num_bits)
            collision_free = np.bincount(bit_indices, minlength=num_bits) == 1
            bits = np.packbits(collision_free, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(bits).astype(np.int64)
            self._levels.append(
                (bits, len(keys) - len(remaining) + np.cumsum(popcounts) - popcounts)
            )
            remaining = remaining[~collision_free[bit_indices]]
        self._key_in_slot = np.argsort(self.slots(hashes))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each key hash. Unknown hashes map to an arbitrary slot."""
        slots = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        for level, (bits, ranks) in enumerate(self._levels):
            word_idx, bit_offset = np.divmod(
                _cells(hashes[pending], level, 64 * len(bits)), 64
            )
            mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = (bits[word_idx] & mask) != 0
            slots[pending[is_set]] = (
                ranks[word_idx] + np.bitwise_count(bits[word_idx] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in the keys, or -1 if not found."""
        positions = self._key_in_slot[self.slots(hash_values(values))]
        is_match = pc.equal(self._keys.take(positions), values.cast(pa.large_binary()))
        return np.where(is_match.to_numpy(zero_copy_only=False), positions, -1)


def _cells(hashes: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (extend_hashes(hashes, level) % num_bits).astype(np.int64)
