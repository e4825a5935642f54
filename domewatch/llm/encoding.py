"""Batch text tokenization that caches token ids so each distinct word is tokenized only once."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from domewatch.llm.arrays import pack_binary, unpack_binary

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000

_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 2_000

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_SPACES, _STOPS = tuple(b" \n"), tuple(b".,")


class Encoder:
    """Compute the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges a word with the whitespace, period or comma that follows it,
    so texts are split at those boundaries and token ids are cached per segment. For any other
    tokenizer type, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cuts_words = _preserves_word_boundaries(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = unpack_binary(texts)
        boundaries = text_offsets
        if self._cuts_words:
            boundaries = np.sort(
                np.concatenate([text_offsets, _find_word_boundaries(data)]),
                kind="stable",
            )
        segments = pack_binary(data, boundaries).dictionary_encode()
        distinct_ids = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, segment_offsets = unpack_binary(
            distinct_ids.take(segments.indices), ID_TYPE
        )
        return ids, segment_offsets[np.searchsorted(boundaries, text_offsets)]

    def _ids_of(self, segments: list[bytes]) -> pa.BinaryArray:
        ids = list(map(self._known.get, segments))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            tokens = self._tokenizer.encode(
                [segments[i].decode(errors="replace") for i in indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(indices) + 1))
            ids_by_segment = pack_binary(
                np.array(tokens.ids, ID_TYPE), offsets
            ).to_numpy(zero_copy_only=False)
            has_capacity = len(self._known) < MAX_CACHED_WORDS
            for i, segment_ids in zip(indices, ids_by_segment, strict=True):
                ids[i] = segment_ids
                if has_capacity and len(segments[i]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[segments[i]] = segment_ids
        return pa.array(ids, pa.binary())


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the text can safely be split.

    These are spaces and newlines known not to follow other whitespace, and periods and commas that
    follow a lowercase ASCII letter.
    """
    is_delimiter = np.logical_or.reduce(
        [data[2:] == byte for byte in (*_SPACES, *_STOPS)]
    )
    positions = np.flatnonzero(is_delimiter) + 2
    prev = data[positions - 1]
    second_prev = data[positions - 2]
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    after_word = (prev > ord(" ")) & ~(
        (prev > 127) & np.isin(second_prev, _UNICODE_SPACE_BYTES)
    )
    return positions[
        np.where(np.isin(data[positions], _STOPS), after_letter, after_word)
    ]
