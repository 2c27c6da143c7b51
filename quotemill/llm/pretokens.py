"""Pre-tokenization: split texts into the pre-tokens within which BPE merges are applied."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quotemill.llm.blocks import to_list_array, lengths_to_offsets
from quotemill.llm.words import get_bytes_and_offsets

Splitter = Callable[[pa.Array], pa.ListArray]

# The split pattern used by common byte-level BPE vocabularies, and the English contractions it keeps intact.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def make_splitter(pattern: str = STANDARD_PATTERN) -> Splitter:
    """Return a function that lists each text's matches. The standard pattern uses a much faster vectorized path."""
    if pattern == STANDARD_PATTERN:
        return partial(_split_standard, _build_character_classes())
    compiled = regex.compile(pattern)
    return lambda texts: pa.array(
        [[match[0] for match in compiled.finditer(text)] for text in texts.to_pylist()],
        pa.list_(pa.large_binary()),
    )


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The ``regex`` package supports newer Unicode versions than tokenizer libraries do. Code points that are
    unassigned in Arrow (Unicode 16, the same version as tiktoken) are classified as ``_OTHER``.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    alphanumerics = np.flatnonzero((classes == _LETTER) | (classes == _NUMBER))
    is_assigned = pc.utf8_is_printable(
        pa.array(map(chr, alphanumerics.tolist()), pa.string())
    )
    classes[alphanumerics[~is_assigned.to_numpy(zero_copy_only=False)]] = _OTHER
    return classes


def _split_standard(character_classes: np.ndarray, texts: pa.Array) -> pa.ListArray:
    data, _ = get_bytes_and_offsets(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = character_classes[code_points]
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True

    # A pre-token is a run of one character class. The last whitespace character before a word is split
    # from its run, and is prepended to the word if it is a space.
    is_token_start = np.zeros_like(is_text_start)
    is_token_start[1:-1] = classes[1:] != classes[:-1]
    last_whitespace = np.flatnonzero(
        (classes == _BLANK) & is_token_start[1:] & ~is_text_start[1:]
    )
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
        False
    )
    is_token_start |= is_text_start

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_token_start[positions + 1] = False
        is_token_start[positions + len(suffix) + 1] = True

    boundaries = np.flatnonzero(is_token_start)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    buffers = [None, pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)]
    return to_list_array(
        pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers),
        np.searchsorted(boundaries, text_starts),
    )
