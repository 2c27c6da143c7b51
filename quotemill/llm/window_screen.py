"""Prefilter a corpus for passages that may quote a benchmark, using a Bloom filter of the benchmark's word n-grams."""

from collections.abc import Iterable, Iterator

import numpy as np

from quotemill.llm.blocks import offsets_to_parent_indices, mark_run_starts
from quotemill.llm.words import Words, extend_hashes

# The filter is sent to every task, so cap its size. The cap adds false positives but never false negatives.
MAX_FILTER_BYTES = 64 << 20

# At six bytes per word, the false positive rate is about 1 in 20,000 windows.
_BITS_PER_TEXT_BYTE, _PROBES = 4, 8


class WindowFilter:
    """Bloom filter of each item's ``window``-word n-grams, sized by ``text_bytes``. Shorter items are added whole."""

    def __init__(self, window: int, text_bytes: int):
        self._window = window
        self._lengths: set[int] = set()
        self._bits = np.zeros(
            min(_BITS_PER_TEXT_BYTE * text_bytes // 64 + 1, MAX_FILTER_BYTES // 8),
            np.uint64,
        )

    def add(self, items: Words) -> None:
        lengths, hashes = hash_item_windows(items, self._window)
        for probe in range(_PROBES):
            self.merge(np.unique(lengths).tolist(), *self._cells(hashes, probe))

    def filled_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the bit array's non-zero 64-bit cells."""
        indices = np.flatnonzero(self._bits)
        return indices, self._bits[indices].view(np.int64)

    def merge(
        self, lengths: Iterable[int], indices: np.ndarray, bits: np.ndarray
    ) -> None:
        """Merge in the cells set by windows of the given ``lengths`` in a filter of the same size."""
        self._lengths.update(lengths)
        np.bitwise_or.at(self._bits, indices, bits.view(np.uint64))

    def known_windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and the hash of each window that may be in the filter."""
        matched_ends = [np.empty(0, np.int64)]
        matched_hashes = [np.empty(0, np.uint64)]
        for _, ends, hashes in _iter_window_hashes(words, self._lengths):
            matches = self._known(hashes)
            matched_ends.append(ends[matches])
            matched_hashes.append(hashes[matches])
        return np.concatenate(matched_ends), np.concatenate(matched_hashes)

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the row index, first word index and bytes of the passages that cover all matching windows.

        Passages extend a full window back from the end of each match, so the longest match there is not truncated.
        """
        ends = np.unique(self.known_windows(words)[0])
        rows = offsets_to_parent_indices(words.offsets)[ends]
        starts = np.maximum(ends - self._window + 1, words.offsets[rows])
        is_passage_start = mark_run_starts(rows) | (starts > np.roll(ends, 1) + 1)
        rows = rows[is_passage_start]
        starts = starts[is_passage_start]
        ends = ends[np.roll(is_passage_start, -1)]
        spans = zip(words.edges[2 * starts], words.edges[2 * ends + 1])
        return (
            rows,
            starts - words.offsets[rows],
            [words.data[start:end].tobytes() for start, end in spans],
        )

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(hashes))
        for probe in range(_PROBES):
            indices, masks = self._cells(hashes[candidates], probe)
            candidates = candidates[self._bits[indices] & masks != 0]
        return candidates

    def _cells(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        indices, bit_offsets = np.divmod(
            extend_hashes(hashes, probe) % (64 * len(self._bits)), 64
        )
        return indices, 1 << bit_offsets


def hash_item_windows(items: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and hash of each distinct window in ``items``."""
    item_window_lengths = np.minimum(np.diff(items.offsets), window)[
        offsets_to_parent_indices(items.offsets)
    ]
    lengths = [np.empty(0, np.int64)]
    window_hashes = [np.empty(0, np.uint64)]
    for length, ends, hashes in _iter_window_hashes(
        items, set(np.unique(item_window_lengths).tolist())
    ):
        window_hashes.append(np.unique(hashes[item_window_lengths[ends] == length]))
        lengths.append(np.full(len(window_hashes[-1]), length))
    return np.concatenate(lengths), np.concatenate(window_hashes)


def _iter_window_hashes(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the last word indices and hashes of all windows of that length."""
    hashes = word_hashes = words.hashes()
    position_in_text = (
        np.arange(len(word_hashes))
        + 1
        - words.offsets[offsets_to_parent_indices(words.offsets)]
    )
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            ends = np.flatnonzero(position_in_text >= length)
            yield length, ends, hashes[ends]
        hashes = extend_hashes(np.roll(hashes, 1), word_hashes)
