"""Vectorised word tokenisation for batches of texts, avoiding per-word Python loops in tasks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from domewatch.llm.arrays import (
    pack_binary,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    unpack_binary,
    value_counts,
)

# Lookup tables of the UTF-8 bytes that count as word characters. Both include all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened in row order."""

    offsets: np.ndarray
    """Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""
    codes: np.ndarray
    """Each word's index in ``vocabulary``."""
    vocabulary: pa.BinaryArray
    byte_starts: np.ndarray
    """Each word's byte offset in the concatenated texts."""

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        digests = (xxhash.xxh3_64_intdigest(word, seed) for word in self.spellings())
        return np.fromiter(digests, np.uint64, len(self.vocabulary))

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as Python bytes."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def codes_in(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Return each word's index in another vocabulary, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, code and count of each distinct word per text, in row order."""
        keys, counts = value_counts(self.rows << 32 | self.codes)
        return keys >> 32, keys & 0xFFFFFFFF, counts

    def window_starts(self, width: np.ndarray | int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def run_hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Compute 64-bit polynomial rolling hashes of word spans, using prefix sums."""
        n_words = len(self.codes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.vocabulary_hashes(seed)[self.codes] * _compute_powers(_BASE, n_words),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * _compute_powers(_INVERSE_BASE, n_words)[starts]
        )


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
) -> Words:
    """Tokenise into maximal runs of ``word_bytes``. Nulls are empty; ``lower`` is ASCII-only."""
    data, text_offsets = unpack_binary(pc.ascii_lower(texts) if lower else texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = pack_binary(
        data[in_word], sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(offsets, encoded.indices.to_numpy(), encoded.dictionary, starts)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
