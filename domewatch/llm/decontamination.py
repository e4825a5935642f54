"""Detect benchmark contamination in training documents.

Benchmark items are indexed for BM25 in overlapping 20-word segments, so that an excerpt covers most
of a segment. Every passage of every document is a query. Passages are 48-word sliding windows with
a stride of 24, so a copied segment is fully contained in one of them. Retrieval ignores word order;
each retrieved item is then verified by the n-gram overlap of its question and answer with the
context around the matching passages.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from domewatch.llm.arrays import sizes_to_offsets, to_struct_array, value_counts
from domewatch.llm.bm25 import Bm25Index
from domewatch.llm.frames import (
    with_computed_columns,
    join_lookup,
    broadcast_object,
    row_key,
)
from domewatch.llm.words import ALPHANUMERIC, Words, split_words
from domewatch.workspace import truncate_lineage

SEGMENT_WORDS = 20
PASSAGE_STRIDE = 24
ITEM_BYTES_PER_INDEX = 8 << 20

_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_LEAK_METRICS, pa.float64()))
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a retrieved item has leaked.

    A word of an item overlaps if it is in an n-gram of ``run_words`` words that also occurs in the
    document. The item has leaked if its question, its answer or both combined have at least
    ``min_words`` overlapping words, and these either make up ``min_overlap`` of the length or
    number at least ``sure_words``.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_words: int = 8
    min_overlap: float = 0.6
    sure_words: int = 13

    def holds(self, n_overlapping: int, n_words: int) -> bool:
        return n_overlapping >= max(
            self.min_words, min(self.min_overlap * n_words, self.sure_words)
        )


def items_from_texts(benchmark: DataFrame) -> DataFrame:
    """Parse ``(item_id, text)`` into a ``question`` and, if multiline, a last-line ``answer``."""
    text = F.col("text")
    answer = F.when(text.contains("\n"), F.substring_index(text, "\n", -1))
    question = F.coalesce(F.left(text, F.length(text) - F.length(answer) - 1), text)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    item_bytes_per_index: int = ITEM_BYTES_PER_INDEX,
) -> DataFrame:
    """Add or replace ``contaminated`` and ``leaks``, given ``items`` with id, question and answer.

    Each leak has the ``item_id``, its best normalized BM25 ``score``, and the ``question_overlap``
    and ``answer_overlap``, which are null if that field has no words. Matching ignores case and
    ASCII punctuation. All rows and other columns are preserved.

    Null and empty texts are never flagged, and long texts are searched in full. Each row is checked
    by its own text, regardless of its id. Items with fewer than ``rule.min_words`` words could match
    by chance and are never reported. Items are deduplicated. If there are none, no row is flagged.

    Indexes are broadcast, so the items' size is measured first. Up to ``item_bytes_per_index``, no
    documents are shuffled. Beyond that, the items are split into shards of about that size, each
    with its own index and pass over the documents, and the leaks are joined back.
    """
    items = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 0
    )
    n_indexes = math.ceil(n_bytes / item_bytes_per_index)
    if n_indexes <= 1:
        annotated = _with_leaks(docs, items, rule)
    else:
        shard_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_indexes))
        shards = (items.where(shard_id == n) for n in range(n_indexes))
        annotated = join_lookup(
            docs, row_key(), _find_leaks_by_document(docs, shards, rule), "leaks"
        )
    leaks = F.coalesce("leaks", F.array())
    return annotated.withColumns(
        {"leaks": F.sort_array(leaks), "contaminated": F.size(leaks) > 0}
    )


def _with_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    index = broadcast_object(docs.sparkSession, _ItemIndex(items.toArrow(), rule))
    field = f"leaks {from_arrow_type(_LEAKS_ARROW_TYPE).simpleString()}"
    return with_computed_columns(
        docs,
        lambda batch: to_struct_array(leaks=index.value.leaks(batch["text"])),
        field,
    )


def _find_leaks_by_document(
    docs: DataFrame, shards: Iterable[DataFrame], rule: LeakRule
) -> DataFrame:
    """Collect each document's leaks across all item shards.

    Each pass is materialized before the next starts, so a task holds only one index at a time.
    """
    texts = docs.select(row_key().alias("key"), "text")
    shard_leaks = (
        truncate_lineage(
            _with_leaks(texts, items, rule).select(
                "key", F.explode("leaks").alias("leak")
            )
        )
        for items in shards
    )
    return (
        reduce(DataFrame.union, shard_leaks).groupBy("key").agg(F.collect_set("leak"))
    )


def _split_casefolded_words(texts: pa.Array) -> Words:
    """Case-fold and tokenize texts. Sharp s maps to "ss" because its uppercase form is "SS"."""
    return split_words(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), ALPHANUMERIC
    )


class _ItemIndex:
    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        words = _split_casefolded_words(texts)
        self.vocabulary = words.vocabulary
        self.terms = words.codes
        self.offsets = words.offsets
        segments = [self._segments(item) for item in range(items.num_rows)]
        self.owners = [
            item for item, item_segments in enumerate(segments) for _ in item_segments
        ]
        entries = [segment for item_segments in segments for segment in item_segments]
        self.index = Bm25Index(entries, len(self.vocabulary)) if entries else None

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the item id and metrics of every verified leak in each text."""
        leaks = [[] for _ in range(len(texts))]
        if self.index is None:
            return pa.array(leaks, _LEAKS_ARROW_TYPE)
        words = _split_casefolded_words(texts)
        terms = words.codes_in(self.vocabulary)
        for (row, item), hits in self._retrieved(words, terms).items():
            starts, scores = zip(*hits, strict=True)
            doc_terms = terms[words.offsets[row] : words.offsets[row + 1]]
            if overlaps := self._verified_overlaps(item, doc_terms, starts):
                leaks[row].append((self.item_ids[item], max(scores), *overlaps))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _verified_overlaps(
        self, item: int, doc_terms: np.ndarray, starts: Iterable[int]
    ) -> list:
        """Return the question and answer overlap ratios, or an empty list if there is no leak."""
        fields = [field.tolist() for field in self._fields(item)]
        sizes = [len(field) for field in fields]
        context = _get_context_terms(doc_terms, starts, sum(sizes) + PASSAGE_STRIDE)
        overlap_counts = [
            _count_overlapping_words(field, context, self.rule.run_words)
            for field in fields
        ]
        if not any(
            map(
                self.rule.holds,
                [*overlap_counts, sum(overlap_counts)],
                [*sizes, sum(sizes)],
            )
        ):
            return []
        return [
            n / size if size else None
            for n, size in zip(overlap_counts, sizes, strict=True)
        ]

    def _fields(self, item: int) -> list[np.ndarray]:
        """Return the term ids of an item's question and of its answer."""
        text_indices = (item, item + len(self.item_ids))
        return [self.terms[self.offsets[i] : self.offsets[i + 1]] for i in text_indices]

    def _segments(self, item: int) -> list[np.ndarray]:
        """Split an item's concatenated question and answer into overlapping segments.

        A short question or answer can leak on its own, so it is also added as a separate segment.
        """
        fields = self._fields(item)
        item_terms = np.concatenate(fields)
        last_start = max(len(item_terms) - SEGMENT_WORDS, 0)
        starts = np.linspace(
            0, last_start, math.ceil(2 * last_start / SEGMENT_WORDS) + 1, dtype=int
        )
        segments = [item_terms[start : start + SEGMENT_WORDS] for start in starts]
        segments += [field for field in fields if len(field) < len(segments[0])]
        return [
            segment
            for segment in segments
            if len(segment) >= max(1, self.rule.min_words)
        ]

    def _retrieved(
        self, words: Words, terms: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Map each ``(row, item)`` to the start offsets and scores of its matching passages."""
        n_passages = np.maximum((words.counts - 1) // PASSAGE_STRIDE, 1)
        passage_offsets = sizes_to_offsets(n_passages)
        positions = np.flatnonzero(terms >= 0)
        rows = words.rows[positions]
        stride_indices = (positions - words.offsets[rows]) // PASSAGE_STRIDE
        passage_indices = np.stack(
            [
                np.maximum(stride_indices - 1, 0),
                np.minimum(stride_indices, n_passages[rows] - 1),
            ]
        )
        keys, _ = value_counts(
            ((passage_indices + passage_offsets[rows]) << 32 | terms[positions]).ravel()
        )
        offsets = np.searchsorted(keys, np.arange(passage_offsets[-1] + 1) << 32)

        retrieved = defaultdict(list)
        hits = self.index.search(keys & 0xFFFFFFFF, offsets, self.rule.min_score)
        for passages, segments, scores in hits:
            rows = np.searchsorted(passage_offsets, passages, "right") - 1
            starts = (passages - passage_offsets[rows]) * PASSAGE_STRIDE
            columns = (column.tolist() for column in (rows, segments, starts, scores))
            for row, segment, start, score in zip(*columns, strict=True):
                retrieved[row, self.owners[segment]].append((start, score))
        return retrieved


def _get_context_terms(
    doc_terms: np.ndarray, starts: Iterable[int], margin: int
) -> list[int]:
    """Return the terms within ``margin`` of the passages at ``starts``, marking each gap with -1."""
    terms, stop = [], 0
    for start in sorted(starts):
        if start - margin > stop:
            terms.append(-1)
        first = max(stop, start - margin)
        stop = start + 2 * PASSAGE_STRIDE + margin
        terms += doc_terms[first:stop].tolist()
    return terms


def _count_overlapping_words(
    field: list[int], context: list[int], ngram_size: int
) -> int:
    """Count the words of ``field`` covered by n-grams that also occur in ``context``.

    A field shorter than ``ngram_size`` is treated as a single n-gram.
    """
    width = min(ngram_size, len(field))

    def iter_ngrams(terms: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(terms[shift:] for shift in range(width)), strict=False)

    context_ngrams = set(iter_ngrams(context))
    starts = (
        start
        for start, ngram in enumerate(iter_ngrams(field))
        if ngram in context_ngrams
    )
    return len({start + shift for start in starts for shift in range(width)})
