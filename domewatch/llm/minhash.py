"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Based on Li and König, "b-bit minwise hashing" (WWW 2010), and Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing" (CVPR 2012). The Hamming distance between two
signatures is the number of positions where they differ. When split into ``m`` chunks, signatures
closer than ``m * (e + 1)`` have a chunk with at most ``e`` mismatches. Each chunk is indexed once
per combination of ``e`` omitted positions, so every such pair shares an index key.

Signatures only generate candidate groups. Matches are then verified on the full shingle sets.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.llm.arrays import (
    pack_binary,
    mix64,
    sizes_to_offsets,
    mark_run_starts,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from domewatch.llm.frames import (
    MISSING_ID,
    with_computed_columns,
    unique_column_name,
    row_key,
)
from domewatch.llm.linking import IsNear, find_similarity_groups, propagate_group_min
from domewatch.llm.words import split_words
from domewatch.operators.skew import filter_duplicate_keys, skew_join
from domewatch.workspace import Materializer, truncate_lineage, scratch_tables

SIGNATURES_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 250_000

_SIGNATURES_PER_SLICE = 2_000


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and MinHash signature generation with 16-bit symbols.

    By default, signatures have 160 symbols and match up to a Hamming distance of 63. The false
    negative rate is 2 in 100,000 at a Jaccard similarity of exactly 0.75, and under 1 in 100
    million at 0.8. Lower thresholds require shorter chunks or a higher ``chunk_errors``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    n_chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "chunk_errors must be less than chunk_symbols, and not negative"
            )
        if not 0 <= (1 - self.threshold) * self.n_symbols < self.radius:
            raise ValueError(
                "Sets at this threshold would mostly lie outside the search radius"
            )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        words = split_words(texts, lower=True)
        widths = np.clip(words.counts, 1, self.shingle_words)
        starts = words.window_starts(widths)
        rows = words.rows[starts]
        hashes = words.run_hashes(starts, widths[rows])
        offsets = sizes_to_offsets(words.counts - widths + 1)
        for start, stop in itertools.pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = mark_run_starts(rows, hashes)
        return hashes[is_first], sizes_to_offsets(segment_sums(is_first, offsets))

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set: the low bits of its minimum under each permutation."""
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.n_symbols + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        symbols = np.zeros((len(offsets) - 1, self.n_symbols), np.uint16)
        for i, multiplier in enumerate(multipliers):
            symbols[non_empty_rows, i] = np.minimum.reduceat(
                values * multiplier, offsets[non_empty_rows]
            )
        return symbols

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of keys per signature: one hash per chunk and set of omitted positions."""
        position_bits = np.arange(1, self.n_symbols + 1, dtype=np.uint64) << np.uint64(
            16
        )
        chunks = mix64(signatures | position_bits).reshape(
            -1, self.n_chunks, self.chunk_symbols
        )
        n_key_symbols = self.chunk_symbols - self.chunk_errors
        subsets = itertools.combinations(range(self.chunk_symbols), n_key_symbols)
        return np.hstack([chunks[:, :, subset].sum(axis=2) for subset in subsets]).view(
            np.int64
        )

    def within_radius(self, payloads: np.ndarray, offsets: np.ndarray) -> IsNear:
        symbols = payloads.view(np.uint16).reshape(len(offsets) - 1, -1)
        return (
            lambda i: (symbols != symbols[i]).sum(axis=1, dtype=np.uint16)
            <= self.radius
        )

    def similar_sets(self, payloads: np.ndarray, offsets: np.ndarray) -> IsNear:
        encoded = pa.array(payloads.view(np.uint64)).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        bounds = offsets // 8
        sizes = np.diff(bounds)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def is_near(i: int) -> np.ndarray:
            in_set = np.zeros(len(encoded.dictionary), np.int32)
            in_set[codes[bounds[i] : bounds[i + 1]]] = 1
            overlap = np.add.reduceat(
                in_set.take(codes), bounds[:-1], dtype=np.int32
            ).astype(np.int64)
            return overlap * denominator >= numerator * (sizes + sizes[i] - overlap)

        return is_near


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are connected if the
    Jaccard similarity of their shingle sets meets the threshold; a text shorter than the shingle
    size forms a single shingle. ``component_id`` is the minimum id in the connected component,
    and the document with that id is marked ``kept``.

    Null or wordless texts have no shingles and never match. Long texts are not truncated.
    Rows with duplicate ids are each evaluated on their own text, and null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    doc_id = F.col("key.id")
    component_id = F.col("first_id")
    return _assign_components(docs, minhash).select(
        F.nullif(doc_id, F.lit(MISSING_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component_id, F.lit(MISSING_ID)).alias("component_id"),
        (doc_id == component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicate_groups`, with all input columns.

    Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    duplicate_keys = (
        _assign_components(docs, minhash)
        .filter("key.id != first_id")
        .select(F.col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys.distinct(), key_col, "left_anti").drop(
        key_col
    )


def group_similar_signatures(
    signatures: DataFrame, minhash: MinHash, block_size: int = SIGNATURES_PER_BLOCK
) -> DataFrame:
    """Cluster ``(id, signature)`` rows within the Hamming radius and return ``(id, group)``."""

    def generate_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SIGNATURES_PER_SLICE):
                batch_slice = batch.slice(start, _SIGNATURES_PER_SLICE)
                symbols, _ = unpack_binary(batch_slice["payload"], np.uint16)
                keys = minhash.index_keys(symbols.reshape(batch_slice.num_rows, -1))
                ids = np.repeat(batch_slice["id"].to_numpy(), keys.shape[1])
                yield pa.record_batch({"bucket": keys.ravel(), "id": ids})

    items = signatures.select("id", F.col("signature").alias("payload"))
    index_entries = items.mapInArrow(generate_index_entries, "bucket long, id long")
    with scratch_tables(items.sparkSession) as materialize:
        bucket_members = materialize(
            filter_duplicate_keys(index_entries, "bucket")
        ).withColumn("size", F.lit(1))
        return find_similarity_groups(
            bucket_members, items, minhash.within_radius, block_size
        )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first_id`` (its component's minimum id)."""
    texts = docs.select(row_key().alias("key"), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        signatures = materialize(_compute_signatures(texts, minhash))
        distinct_sets = materialize(_deduplicate_shingle_sets(signatures))
        candidates = group_similar_signatures(distinct_sets, minhash)
        verified_groups = _verify_candidate_groups(
            candidates.join(distinct_sets.select("id", "key"), "id"),
            texts,
            minhash,
            materialize,
        )
        representatives = distinct_sets.select(
            "id", "digest", F.col("key.id").alias("first_id")
        )
        component_ids = propagate_group_min(
            representatives, verified_groups, "first_id"
        ).drop("id")
        joined = skew_join(
            signatures.drop("signature"), component_ids, ["digest"], "left"
        )
        first_id = F.coalesce("first_id", "key.id").alias("first_id")
        return truncate_lineage(joined.select("key", "n_shingles", first_id))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> pa.StructArray:
        hashes, offsets = minhash.shingle_sets(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        symbols = minhash.signatures(hashes, offsets).ravel()
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            signature=pack_binary(symbols, np.arange(len(offsets)) * minhash.n_symbols),
        )

    return with_computed_columns(
        texts, hash_batch, "n_shingles long, digest binary, signature binary"
    ).drop("text")


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a surrogate ``id`` and its minimum ``key``."""
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.first("signature").alias("signature"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _verify_candidate_groups(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Split candidate groups into connected components using exact Jaccard similarity."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.StructArray:
        hashes, offsets = minhash.shingle_sets(batch["text"])
        return to_struct_array(
            size=np.diff(offsets), payload=pack_binary(hashes, offsets)
        )

    candidate_texts = texts.join(candidates, "key").dropDuplicates(["key"])
    shingle_sets = materialize(
        with_computed_columns(
            candidate_texts, shingle_batch, "size long, payload binary"
        ).drop("key", "text")
    )
    bucket_members = shingle_sets.select(F.col("group").alias("bucket"), "id", "size")
    items = shingle_sets.select("id", "payload")
    return find_similarity_groups(
        bucket_members, items, minhash.similar_sets, SHINGLES_PER_BLOCK
    )
