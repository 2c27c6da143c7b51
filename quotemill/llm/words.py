"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Two alternative sets of separator bytes. Both treat non-ASCII bytes as part of a word.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Spans up to this length are hashed in vectorized 8-byte chunks; longer spans are hashed individually.
_SHORT_SPAN = 64


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    Word ``i`` is ``data[edges[2 * i] : edges[2 * i + 1]]``. Text ``t`` starts at byte ``text_starts[t]``
    and contains the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.edges[0::2], self.edges[1::2])

    def values(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(self.edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into maximal runs of non-separator bytes. ``separators`` must include the space character."""
    data, text_starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    translation_table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(translation_table), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return Words(
        data, boundaries, text_starts, np.searchsorted(boundaries, text_starts) // 2
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = get_bytes_and_offsets(values)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashes are deterministic across processes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = extend_hashes(
        lengths.astype(np.uint64),
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = extend_hashes(
            hashes[pending],
            chunks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix one more value into each running hash."""
    mixed = hashes * np.uint64(_GOLDEN) + values
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_FACTOR)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_FACTOR)
    mixed ^= mixed >> 31
    return mixed
