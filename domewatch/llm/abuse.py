"""Toxicity filter for the quality classifier, which would otherwise accept well-written abuse."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.llm.arrays import segment_sums, value_counts
from domewatch.llm.frames import map_slices
from domewatch.llm.words import Words, split_words

MAX_LABELLED_ROWS = 20_000
MAX_ABUSIVE_WORDS = 10_000

# A single abusive word, or a few in a long text, may be a quotation or a coincidence.
_MIN_OCCURRENCES = 2
_MIN_ABUSIVE_WORD_RATIO = 0.005


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    min_documents: int = 5,
    min_precision: float = 0.75,
) -> list[str]:
    """Return words that occur in at least ``min_documents`` toxic texts and meet ``min_precision``.

    Precision is the fraction of the texts containing a word that are toxic. ``labels`` has
    ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored. At most ``max_rows``
    labels are sampled, by a hash of the id. Duplicate texts count once. At most
    :data:`MAX_ABUSIVE_WORDS` words are returned, by descending toxic document frequency.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = (
        map_slices(
            texts,
            _count_document_frequencies,
            "word string, n_texts long, n_toxic long",
        )
        .groupBy("word")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
        .filter(F.col("n_toxic") >= min_documents)
        .filter(F.col("n_toxic") >= min_precision * F.col("n_texts"))
        .orderBy(F.desc("n_toxic"), "word")
    )
    return [row.word for row in words.take(MAX_ABUSIVE_WORDS)]


def is_abusive(words: Words, abusive_words: Sequence[str]) -> np.ndarray:
    """Flag texts in which the lowercase ``abusive_words`` reach both the minimum count and ratio."""
    is_blocklisted = np.asarray(
        pc.is_in(_normalize_vocabulary(words), pa.array(abusive_words, pa.string()))
    )
    n_matches = segment_sums(is_blocklisted[words.codes], words.offsets)
    return n_matches >= np.maximum(
        _MIN_OCCURRENCES, _MIN_ABUSIVE_WORD_RATIO * words.counts
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    normalized = _normalize_vocabulary(words).dictionary_encode()
    keys, _ = value_counts(
        words.rows << 32 | normalized.indices.to_numpy()[words.codes]
    )
    codes = keys & 0xFFFFFFFF
    is_toxic = batch["toxic"].to_numpy()[keys >> 32] > 0
    n_texts = np.bincount(codes)
    n_toxic = np.bincount(codes[is_toxic], minlength=len(n_texts))
    return pa.record_batch(
        {"word": normalized.dictionary, "n_texts": n_texts, "n_toxic": n_toxic}
    )


def _normalize_vocabulary(words: Words) -> pa.StringArray:
    return pc.ascii_lower(
        pc.ascii_trim(words.vocabulary.view(pa.string()), string.punctuation)
    )
