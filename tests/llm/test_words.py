import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from domewatch.llm.arrays import slice_batches, segment_sums
from domewatch.llm.words import ALPHANUMERIC, split_words
from tests.llm.corpora import split_on_whitespace

ALPHABET = "aB1 \t\n\x0b\x1c\x00.é\u00a0É😀"
TEXTS = st.lists(st.none() | st.text(ALPHABET, max_size=12), max_size=6)


def to_word_lists(words) -> list[list[str]]:
    decoded_words = [word.decode() for word in words.spellings()[words.codes]]
    return [
        decoded_words[start:stop] for start, stop in itertools.pairwise(words.offsets)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_reference_patterns(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(split_words(column)) == [
        split_on_whitespace(text) for text in texts
    ]
    assert to_word_lists(split_words(column, ALPHANUMERIC, lower=True)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("B", "b"))
        for text in texts
    ]


def test_ngram_hashes_are_equal_only_for_identical_ngrams():
    words = split_words(pa.array(["a b a b a", "b", "x b  a ab", None, "a bb a"]))
    starts = words.window_starts(2)
    ngrams = [tuple(words.codes[start : start + 2]) for start in starts]
    hashes = words.run_hashes(starts, 2).tolist()
    assert len(ngrams) == 9
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slice_batches_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], limit=4)
    ]
    assert slices == [["aa", None, "bb"], ["c" * 9], ["d"]]


def test_empty_segments_sum_to_zero():
    assert segment_sums(
        np.array([True, True, True]), np.array([0, 0, 2, 3, 3])
    ).tolist() == [0, 2, 1, 0]
