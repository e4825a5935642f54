"""Text style signals and hashed features for the quality classifier.

Intended for languages with whitespace-delimited words. Case is only detected for ASCII letters.
"""

import string

import numpy as np
import pyarrow as pa

from domewatch.llm.arrays import (
    mix64,
    mark_run_starts,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from domewatch.llm.words import Words

_LOWER, _UPPER, _WIDE, _DIGIT, _STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = (
    1 << np.arange(8)
)
_LETTER = _LOWER | _UPPER | _WIDE
_CAPITALISED, _SHORT, _REPEATED = 1 << np.arange(8, 11)
_SHAPE_BITS = 11
_SHORT_BYTES = 3

SIGNALS = (
    "n_words",
    "plain",
    "symbols",
    "shouted",
    "exclaimed",
    "repeated",
    "letterless",
    "short",
    "sentence_ends",
    "distinct",
    "commonest",
)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _SYMBOL)
    byte_classes[128:] = _WIDE
    for characters, byte_class in (
        (string.ascii_lowercase, _LOWER),
        (string.ascii_uppercase, _UPPER),
        (string.digits, _DIGIT),
        (".?", _STOP),
        ("!", _EXCLAMATION),
        (",;:'\"()-", _PUNCTUATION),
    ):
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes.astype(np.uint8)


_BYTE_CLASSES = _build_byte_classes()


def word_shapes(words: Words) -> np.ndarray:
    """Return a bitmask per word: character classes plus capitalised, short and repeated flags."""
    data, offsets = unpack_binary(words.vocabulary)
    byte_classes = _BYTE_CLASSES[data]
    shapes = (
        np.bitwise_or.reduceat(byte_classes, offsets[:-1])
        | (byte_classes[offsets[:-1]] == _UPPER) * _CAPITALISED
        | (np.diff(offsets) <= _SHORT_BYTES) * _SHORT
    )
    return shapes[words.codes] | ~mark_run_starts(words.rows, words.codes) * _REPEATED


def style_signals(words: Words) -> pa.StructArray:
    """Compute :data:`SIGNALS` for each text. All but ``n_words`` are normalised by word count."""
    shape = np.arange(1 << _SHAPE_BITS)
    no_letters = shape & _LETTER == 0
    all_caps = shape & (_UPPER | _LOWER | _SHORT) == _UPPER
    plain = (
        ~no_letters & ~all_caps & (shape & (_SYMBOL | _EXCLAMATION | _REPEATED) == 0)
    )
    signal_masks = {
        "plain": plain,
        "symbols": shape & _SYMBOL > 0,
        "shouted": all_caps,
        "exclaimed": shape & _EXCLAMATION > 0,
        "repeated": shape & _REPEATED > 0,
        "letterless": no_letters,
        "short": plain & (shape & _SHORT > 0),
        "sentence_ends": plain & (shape & _STOP > 0),
    }
    shapes = word_shapes(words)
    totals = {
        name: segment_sums(mask[shapes], words.offsets)
        for name, mask in signal_masks.items()
    }
    rows, _, counts = words.term_counts()
    totals["distinct"] = np.bincount(rows, minlength=len(words.counts))
    totals["commonest"] = np.zeros_like(words.counts)
    np.maximum.at(totals["commonest"], rows, counts)
    ratios = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return to_struct_array(n_words=words.counts.astype(float), **ratios)


def hashed_features(words: Words, n_features: int) -> np.ndarray:
    """Return three rows of hashed feature indices: words, word shapes and shape bigrams."""
    shapes = word_shapes(words).astype(np.uint64)
    prev_shapes = np.roll(shapes, 1) * ~mark_run_starts(words.rows)
    bigrams = (prev_shapes + 1) << _SHAPE_BITS | shapes
    hashes = np.stack(
        [words.vocabulary_hashes()[words.codes], mix64(shapes), mix64(bigrams)]
    )
    return ((hashes >> 32) * n_features >> 32).view(np.int64)
