"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing."""

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.llm.arrays import (
    pack_binary,
    lists,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from domewatch.llm.encoding import ID_TYPE, Encoder
from domewatch.llm.frames import broadcast_object, map_slices

SEQUENCE_TOKENS = 1024

_SEQUENCE_SCHEMA = """
    n_tokens long, padded_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and return one row per packed sequence.

    ``token_ids`` contains ``n_tokens`` little-endian uint32 ids, padded to ``capacity`` unless
    ``n_tokens`` is a power of two. Each entry in ``pieces`` maps ``length`` tokens at ``start`` in
    document ``doc_id`` to ``offset`` in the sequence; ``doc_tokens`` is the document's total token
    count. ``sequence_id`` is unique but not consecutive.

    Long documents are split into full sequences. A remainder longer than half a sequence is split
    again, which reduces padding from about 3% to under 1%. Documents are packed a few megabytes at
    a time within each partition, so no shuffle is needed. They are sorted by hash so that task
    retries produce the same sequences.

    Null or empty text encodes to just ``eos_id``. All rows are packed, including duplicates and
    rows with null ids. Other columns are ignored, and empty input produces empty output.
    ``tokenizer_file`` is a local ``tokenizers`` file whose contents are broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_json))

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.value.encode(batch["text"])
        ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
        return _build_sequence_batch(
            batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity, pad_id
        )

    sort_key = F.xxhash64("text", "doc_id").alias("mark")
    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), "text", sort_key
    ).sortWithinPartitions("mark")
    sequences = map_slices(sorted_docs, pack_batch, _SEQUENCE_SCHEMA)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with its ``sequence_id`` and ``token_ids``."""
    id_bytes = ID_TYPE.itemsize
    piece_token_ids = F.substr(
        "token_ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"), "token_ids")
    return pieces.withColumn("token_ids", piece_token_ids)


def balance_windows(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``n_windows`` balanced ``(load, items)``, by ascending load.

    Each item starts in its own partition. The two most imbalanced partitions are merged repeatedly
    until one remains, pairing the heaviest window of one with the lightest of the other. Empty
    windows are not stored.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        smaller, windows = sorted((first, second), key=len)
        n_paired = max(0, len(smaller) + len(windows) - n_windows)
        pairs = zip(windows[:n_paired], reversed(smaller[:n_paired]), strict=True)
        del windows[:n_paired]
        for (load, items), (other_load, other_items) in pairs:
            insort(windows, (load + other_load, items + other_items))
        for window in smaller[n_paired:]:
            insort(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(heap, (min_load - windows[-1][0], tiebreaker, windows))
    return heap[0][2] if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items, increasing the window count from its lower bound until they all fit."""
    if max(sizes, default=0) > capacity:
        raise ValueError("An item is larger than the capacity")
    n_windows = min_windows = math.ceil(sum(sizes) / capacity)
    while (windows := balance_windows(sizes, n_windows)) and windows[-1][0] > capacity:
        n_windows += max(1, (n_windows - min_windows) // 4)
    return [sorted(items) for _, items in windows]


def _split_documents(
    doc_tokens: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents into pieces and return each piece's document index, start and length."""
    half = math.ceil(capacity / 2)
    n_full, remainder = np.divmod(doc_tokens, capacity)
    n_pieces = n_full + (remainder > 0) + (remainder > half)
    rows = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    tail_idx = piece_idx - n_full[rows]
    starts = (
        np.minimum(piece_idx, n_full[rows]) * capacity + np.maximum(tail_idx, 0) * half
    )
    lengths = np.where(
        tail_idx < 0, capacity, np.minimum(doc_tokens[rows] - starts, half)
    )
    return rows, starts, lengths


def _build_sequence_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    rows, starts, lengths = _split_documents(doc_tokens, capacity)
    full_idx = np.flatnonzero(lengths == capacity)
    partial_idx = np.flatnonzero(lengths < capacity)
    windows = pack_windows(lengths[partial_idx].tolist(), capacity)
    order = np.concatenate([full_idx, *(partial_idx[items] for items in windows)])
    rows = rows[order]
    starts = starts[order]
    lengths = lengths[order]

    n_pieces = np.array([1] * len(full_idx) + [len(items) for items in windows])
    n_tokens = segment_sums(lengths, sizes_to_offsets(n_pieces))
    padded_lengths = np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
    offsets = sizes_to_offsets(lengths)[:-1] - np.repeat(
        sizes_to_offsets(n_tokens)[:-1], n_pieces
    )
    target_offsets = (
        np.repeat(sizes_to_offsets(padded_lengths)[:-1], n_pieces) + offsets
    )
    packed_ids = np.full(padded_lengths.sum(), pad_id, ID_TYPE)
    packed_ids[concat_ranges(target_offsets, lengths)] = token_ids[
        concat_ranges(sizes_to_offsets(doc_tokens)[rows] + starts, lengths)
    ]

    pieces = to_struct_array(
        doc_id=doc_ids.take(rows),
        start=starts,
        length=lengths,
        doc_tokens=doc_tokens[rows],
        offset=offsets,
    )
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "padded_tokens": padded_lengths,
            "token_ids": pack_binary(packed_ids, sizes_to_offsets(padded_lengths)),
            "pieces": lists(pieces, sizes_to_offsets(n_pieces)),
        }
    )
