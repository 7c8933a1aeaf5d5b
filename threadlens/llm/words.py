"""Split texts into dictionary-encoded words or lines, so each distinct token is processed once."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.arrays import (
    from_binaries,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    totals,
)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def read_bytes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string."""
    content, sizes = from_binaries(strings)
    n_blocks = (sizes + 7) // 8
    block_offsets = 8 * concat_ranges(0, n_blocks)
    remaining = np.repeat(sizes, n_blocks) - block_offsets
    values = read_bytes(
        content,
        np.repeat(sizes_to_offsets(sizes)[:-1], n_blocks) + block_offsets,
        remaining,
    )
    return totals(mix64(mix64(values) + mix64(remaining)), n_blocks)


def count_bytes(strings: pa.Array, characters: str) -> np.ndarray:
    """Count the occurrences of the given ASCII ``characters`` in each string."""
    content, sizes = from_binaries(strings)
    is_match = np.zeros(256, bool)
    is_match[list(characters.encode("ascii"))] = True
    return np.diff(sizes_to_offsets(is_match[content])[sizes_to_offsets(sizes)])


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: ``codes`` indexes ``distinct``; text i has ``sizes[i]`` tokens."""

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def coded(cls, tokens: pa.Array, sizes: np.ndarray) -> "Tokens":
        """Dictionary-encode a flat array of tokens, dropping the empty ones."""
        encoded = tokens.dictionary_encode()
        non_empty = np.asarray(pc.binary_length(tokens)) > 0
        codes = np.asarray(encoded.indices)[non_empty].astype(np.intp)
        return cls(encoded.dictionary, codes, totals(non_empty, sizes))

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each token's text."""
        return parent_indices(self.sizes)

    @cached_property
    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row index, code and count of each text's distinct tokens, sorted by row."""
        pairs = np.sort(self.rows << 32 | self.codes)
        starts, counts = find_runs(pairs)
        return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts

    def total(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, given once per distinct token, over the tokens of each text."""
        return totals(np.asarray(values)[self.codes], self.sizes)

    def mean(self, values: np.ndarray | pa.Array) -> np.ndarray:
        return self.total(values) / np.maximum(self.sizes, 1)


def _lists_to_tokens(lists: pa.ListArray) -> Tokens:
    return Tokens.coded(lists.flatten(), np.asarray(lists.value_lengths()))


def split_words(texts: pa.Array) -> Tokens:
    """Split each text on ASCII whitespace."""
    return _lists_to_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    return _lists_to_tokens(pc.split_pattern(texts, "\n"))


def shingle_sets(words: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes and the count of each text's distinct ``n``-word shingles.

    A text with fewer than ``n`` words forms a single shingle, and a text without words has none.
    """
    starts = sizes_to_offsets(words.sizes + n - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = hash_strings(words.distinct)[
        words.codes
    ]
    window_hashes = padded
    for step in range(1, n):
        window_hashes = mix64(window_hashes[:-1]) + padded[step:]
    sizes = np.maximum(words.sizes - n + 1, words.sizes > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], sizes)]
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    rows = parent_indices(sizes)
    run_starts, _ = find_runs(rows, shingles)
    return shingles[run_starts], np.bincount(rows[run_starts], minlength=len(sizes))
