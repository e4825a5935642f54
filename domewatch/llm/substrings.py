"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Grouping every window of a corpus would shuffle several times its size, nearly all of it for
windows that occur once. To avoid that, deduplication runs in two passes:

1. Each slice of a partition counts its windows into a sketch, emitted in sparse form as a 32-bit
   tag (truncated hash) per window. The sketch is sharded by hash and the shard count grows with
   the corpus, so it never saturates and is never collected or broadcast. The task that merges a
   shard emits the tags estimated to occur in at least two documents, packed per shard of
   documents. Count-min never underestimates (Cormode and Muthukrishnan, 2005), so there are no
   false negatives.
2. Only those candidate windows are grouped exactly, by a 128-bit hash of their words.

In both passes a slice resolves its local duplicates map-side and emits one of each, so a passage
shared by a third of all documents produces one row per slice.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domewatch.llm.arrays import (
    pack_binary,
    lists,
    mix64,
    sizes_to_offsets,
    mark_run_starts,
    to_struct_array,
    segment_sums,
    unpack_binary,
    value_counts,
)
from domewatch.llm.frames import (
    with_computed_columns,
    join_lookup,
    unique_column_name,
    map_slices,
    row_key,
)
from domewatch.llm.words import split_words
from domewatch.operators.skew import get_shuffle_partition_count
from domewatch.workspace import truncate_lineage, scratch_tables

WINDOW_WORDS = 50
TEXT_BYTES_PER_SHARD = 16 << 20

_SKETCH_DEPTH = 3
_PACKED_ENTRIES_SCHEMA = "shard long, marks binary, tags binary"

Entries = Iterator[tuple[np.ndarray, np.ndarray]]
"""Batches of windows, as parallel arrays of document hashes (``mark``) and window tags."""


class CountMinSketch:
    """A count-min sketch of 32-bit tags whose counters saturate at two."""

    def __init__(self, width: int):
        self.cells = np.zeros((_SKETCH_DEPTH, width), np.uint8)

    def merge(self, tags: np.ndarray) -> None:
        """Merge a sparse sketch, counting each entry once."""
        tags, counts = value_counts(tags)
        for row, buckets in self._places(tags):
            np.maximum.at(
                row, buckets, np.minimum(row[buckets] + counts, 2).astype(np.uint8)
            )

    def may_repeat(self, tags: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce(
            [row[buckets] > 1 for row, buckets in self._places(tags)]
        )

    def _places(self, tags: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        multipliers = (
            mix64(np.arange(1, _SKETCH_DEPTH + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        for row, multiplier in zip(self.cells, multipliers, strict=True):
            yield row, (tags * multiplier).astype(np.int64) * len(row) >> 32


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, cells_per_byte: float = 1.0
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, not the text left after removal. Each word is removed with its
    trailing whitespace; all other text is preserved. Adds or replaces ``n_words``, ``n_removed``
    and ``removed`` (zero-based ``(start, stop)`` word spans). All rows and other columns are kept.

    Null texts stay null, texts shorter than a window are unchanged, and long texts are processed
    in full. Duplicates within a document, or across rows with the same id, are kept. Null ids sort
    last.

    ``cells_per_byte`` is the sketch width per byte of text. It affects performance, not results.
    """
    texts = docs.select(row_key().alias("key"), "text").select("key.*", "text")
    with scratch_tables(docs.sparkSession) as materialise:
        candidates = materialise(
            find_candidate_windows(texts, window_words, cells_per_byte)
        )
        duplicates = truncate_lineage(
            _find_repeated_windows(texts.join(candidates, "mark"), window_words)
        )
    starts_col = unique_column_name(docs, "starts")
    return with_computed_columns(
        join_lookup(docs, row_key(), duplicates, starts_col),
        lambda batch: _remove_windows(batch, window_words),
        "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>",
        starts=F.col(starts_col),
    ).drop(starts_col)


def find_candidate_windows(
    texts: DataFrame, window_words: int, cells_per_byte: float
) -> DataFrame:
    """Return the ``tags`` of candidate duplicate windows per document ``mark`` (first pass)."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        get_shuffle_partition_count(texts), math.ceil(n_bytes / TEXT_BYTES_PER_SHARD)
    )
    width = max(1, math.ceil(n_bytes / n_shards * cells_per_byte))
    build_sketch = partial(
        _build_sparse_sketch, window_words=window_words, n_shards=n_shards
    )

    def filter_candidates(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = _unpack_entries(batches)
        bypass_sketch = key[0].as_py() < 0
        for doc_hashes, tags in (
            entries if bypass_sketch else _estimate_repeats(entries, width)
        ):
            yield _pack_entries(doc_hashes % n_shards, doc_hashes, tags)

    def group_tags(
        _: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _group_tags_by_document(_unpack_entries(batches))

    return (
        map_slices(texts.select("mark", "text"), build_sketch, _PACKED_ENTRIES_SCHEMA)
        .groupBy("shard")
        .applyInArrow(filter_candidates, _PACKED_ENTRIES_SCHEMA)
        .groupBy("shard")
        .applyInArrow(group_tags, "mark long, tags array<int>")
    )


def _pack_entries(
    shards: np.ndarray, doc_hashes: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per destination shard. Shard ids are zero-based."""
    unique_shards, sizes = value_counts(shards)
    downcast_shards = shards.astype(np.min_scalar_type(unique_shards.max(initial=0)))
    order = np.argsort(downcast_shards, kind="stable")
    offsets = sizes_to_offsets(sizes)
    return pa.record_batch(
        {
            "shard": unique_shards.astype(np.int64),
            "marks": pack_binary(doc_hashes[order], offsets),
            "tags": pack_binary(tags[order], offsets),
        }
    )


def _unpack_entries(batches: Iterator[pa.RecordBatch]) -> Entries:
    for batch in batches:
        yield unpack_binary(batch["marks"], np.int64)[0], unpack_binary(
            batch["tags"], np.uint32
        )[0]


def _group_tags_by_document(entries: Entries) -> pa.RecordBatch:
    """Group tags by document, deduplicating incrementally so duplicate rows use no extra memory."""
    doc_hashes = np.empty(0, np.int64)
    tags = np.empty(0, np.uint32)
    for batch_doc_hashes, batch_tags in entries:
        doc_hashes = np.append(doc_hashes, batch_doc_hashes)
        tags = np.append(tags, batch_tags)
        order = np.lexsort((tags, doc_hashes))
        order = order[mark_run_starts(doc_hashes[order], tags[order])]
        doc_hashes, tags = doc_hashes[order], tags[order]
    group_starts = np.flatnonzero(mark_run_starts(doc_hashes))
    tags_by_doc = lists(tags.view(np.int32), np.append(group_starts, len(doc_hashes)))
    return pa.record_batch({"mark": doc_hashes[group_starts], "tags": tags_by_doc})


def _build_sparse_sketch(
    batch: pa.RecordBatch, window_words: int, n_shards: int
) -> pa.RecordBatch:
    """Return one row per shard, with one entry for each distinct window in the slice.

    Windows shared by several documents in the slice need no estimate. They are also emitted, once
    per document, in an extra row with a negative shard id that bypasses the sketch.
    """
    words = split_words(batch["text"])
    starts = words.window_starts(window_words)
    hashes = words.run_hashes(starts, window_words)
    doc_hashes = batch["mark"].to_numpy()[words.rows[starts]]

    order = np.argsort(hashes, kind="stable")
    order = order[mark_run_starts(hashes[order], doc_hashes[order])]
    is_first = mark_run_starts(hashes[order])
    distinct_idx = np.sort(order[is_first])
    duplicate_idx = np.sort(order[~(is_first & np.roll(is_first, -1))])

    tags = hashes.astype(np.uint32)
    sketch_batch = _pack_entries(
        (hashes[distinct_idx] >> np.uint64(32)) % n_shards,
        doc_hashes[distinct_idx],
        tags[distinct_idx],
    )
    bypass_shards = np.full(len(duplicate_idx), batch["mark"][0].as_py() % n_shards)
    bypass_batch = _pack_entries(
        bypass_shards, doc_hashes[duplicate_idx], tags[duplicate_idx]
    )
    negative_shards = pc.subtract(-1, bypass_batch["shard"])
    return pa.concat_batches(
        [sketch_batch, bypass_batch.set_column(0, "shard", negative_shards)]
    )


def _estimate_repeats(entries: Entries, width: int) -> Entries:
    """Merge a shard's entries into a sketch and yield the candidate duplicates.

    Only the first occurrence of a tag needs buffering until all entries have been counted.
    """
    sketch = CountMinSketch(width)
    pending = []
    for doc_hashes, tags in entries:
        sketch.merge(tags)
        is_candidate = sketch.may_repeat(tags)
        yield doc_hashes[is_candidate], tags[is_candidate]
        pending.append((doc_hashes[~is_candidate], tags[~is_candidate]))
    for doc_hashes, tags in pending[:-1]:
        is_candidate = sketch.may_repeat(tags)
        yield doc_hashes[is_candidate], tags[is_candidate]


def _find_repeated_windows(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return, per document key, the starts of windows seen in earlier documents (second pass)."""
    schema = (
        "high long, low long, id long, mark long, starts array<int>, is_settled boolean"
    )
    return (
        map_slices(
            candidates,
            partial(_extract_candidate_windows, window_words=window_words),
            schema,
        )
        .withColumn("first_id", F.min("id").over(Window.partitionBy("high", "low")))
        .filter("is_settled OR id > first_id")
        .groupBy("id", "mark")
        .agg(F.flatten(F.collect_set("starts")).alias("starts"))
        .select(F.struct("id", "mark").alias("key"), "starts")
    )


def _extract_candidate_windows(
    batch: pa.RecordBatch, window_words: int
) -> pa.RecordBatch:
    """Return one row per document and candidate window, with all its ``starts`` in that document.

    A document's duplicates that are confirmed within the slice share one row, keyed by the document
    hash instead of a window hash. Each extra copy of a document thus costs one row at any length.
    """
    words = split_words(batch["text"])
    starts = words.window_starts(window_words)
    high = words.run_hashes(starts, window_words).view(np.int64)
    is_candidate = np.asarray(pc.is_in(high.astype(np.int32), batch["tags"].flatten()))
    starts = starts[is_candidate]
    high = high[is_candidate]
    low = words.run_hashes(starts, window_words, seed=1).view(np.int64)
    rows = words.rows[starts]
    ids = batch["id"].to_numpy()[rows]
    doc_hashes = batch["mark"].to_numpy()[rows]

    is_local_duplicate = _is_duplicate_of_smaller_id(high, low, ids)
    high = np.where(is_local_duplicate, doc_hashes, high)
    low = np.where(is_local_duplicate, 0, low)

    # Sort by document so that ids and document hashes compress far better in the shuffle.
    order = np.lexsort((high, rows))
    group_starts = np.flatnonzero(mark_run_starts(rows[order], high[order], low[order]))
    relative_starts = (starts - words.offsets[rows])[order].astype(np.int32)
    output_idx = order[group_starts]
    return pa.record_batch(
        {
            "high": high[output_idx],
            "low": low[output_idx],
            "id": ids[output_idx],
            "mark": doc_hashes[output_idx],
            "starts": lists(relative_starts, np.append(group_starts, len(order))),
            "is_settled": is_local_duplicate[output_idx],
        }
    )


def _is_duplicate_of_smaller_id(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs under a smaller id."""
    order = np.lexsort((ids, low, high))
    is_first = mark_run_starts(high[order], low[order])
    min_ids = np.empty_like(ids)
    min_ids[order] = ids[order[is_first]][np.cumsum(is_first) - 1]
    return ids > min_ids


def _remove_windows(batch: pa.RecordBatch, window_words: int) -> pa.StructArray:
    words = split_words(batch["text"])
    data, text_offsets = unpack_binary(batch["text"])
    n_windows = pc.list_value_length(batch["starts"]).fill_null(0).to_numpy()
    relative_starts = batch["starts"].flatten().to_numpy()
    window_starts = np.sort(relative_starts + np.repeat(words.offsets[:-1], n_windows))

    is_span_start = mark_run_starts(words.rows[window_starts]) | (
        np.diff(window_starts, prepend=0) > window_words
    )
    starts = window_starts[is_span_start]
    stops = window_starts[np.roll(is_span_start, -1)] + window_words
    rows = words.rows[starts]
    span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))

    word_starts = np.append(words.byte_starts, len(data))
    byte_starts = word_starts[starts]
    byte_stops = np.minimum(word_starts[stops], text_offsets[rows + 1])
    lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    texts = pack_binary(
        retained_bytes,
        text_offsets - sizes_to_offsets(byte_stops - byte_starts)[span_offsets],
    ).view(pa.string())

    first_word = words.offsets[rows]
    return to_struct_array(
        text=pc.if_else(batch["text"].is_valid(), texts, None),
        n_words=words.counts,
        n_removed=segment_sums(stops - starts, span_offsets),
        removed=lists(
            to_struct_array(start=starts - first_word, stop=stops - first_word),
            span_offsets,
        ),
    )
