"""Batch-encode texts to token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadlens.llm.arrays import (
    from_binaries,
    sizes_to_offsets,
    concat_ranges,
    batch_slices,
    to_binaries,
)
from threadlens.llm.words import hash_strings, split_words

_CALL_BYTES = 100_000
_LINE_BYTES = 4_000
# A rare single-token character that marks word boundaries when words are tokenized as one line.
_SEPARATOR = "\x01"
_CACHED_WORDS = 1 << 21
_CACHED_IDS = 1 << 23


class Encoder:
    """A tokenizer with a fixed-size cache of token ids per word."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids, _ = self.encode(pa.array([_SEPARATOR]))
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(
            _CACHED_WORDS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids, self._used = np.zeros(_CACHED_IDS, np.uint32), 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, sizes = [np.zeros(0, np.uint32)], []
        for span in batch_slices(from_binaries(texts)[1], _CALL_BYTES):
            strings = texts[span].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            sizes.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _encode_in_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined into lines to avoid the tokenizer's per-text overhead.

        Falls back to ``encode`` if a word contains the separator.
        """
        delimited = pc.binary_join_element_wise(
            words.cast(pa.string()), _SEPARATOR, "", " "
        )
        content, sizes = from_binaries(delimited)
        lines = to_binaries(
            content, [sizes[span].sum() for span in batch_slices(sizes, _LINE_BYTES)]
        )
        ids, _ = self.encode(lines.cast(pa.large_string()))
        word_ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(word_ends) != len(words):
            return self.encode(words)
        return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but cached per word.

        Only valid for a tokenizer that drops whitespace and never merges across it.
        """
        if self._used >= _CACHED_IDS:
            self._forget()
        words = split_words(texts)
        hashes = hash_strings(words.distinct)
        slots = (hashes % _CACHED_WORDS).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries["hash"] != hashes)

        ids, sizes = self._encode_in_lines(words.distinct.take(misses))
        offsets = self._used + sizes_to_offsets(sizes)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
        entries[misses] = np.rec.fromarrays(
            [hashes[misses], offsets[:-1], sizes], entries.dtype
        )
        self._slots[slots[misses]] = entries[misses]

        indices = concat_ranges(
            entries["start"][words.codes], entries["size"][words.codes]
        )
        return self._ids[indices], words.total(entries["size"])


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return this worker's encoder, cached across tasks."""
    return Encoder(definition)
