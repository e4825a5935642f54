"""SimHash fingerprinting and near-duplicate search by Hamming distance.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and
Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.llm.arrays import to_struct_array
from domewatch.llm.frames import with_computed_columns, join_lookup
from domewatch.llm.linking import IsNear, find_similarity_groups, propagate_group_min
from domewatch.llm.words import ALPHANUMERIC, split_words
from domewatch.operators.skew import filter_duplicate_keys, skew_join
from domewatch.workspace import truncate_lineage, scratch_tables

N_BITS = 64
FINGERPRINTS_PER_BLOCK = 5_000

# Frequent words are short, so length is a proxy for rarity. Using corpus frequencies would make a
# fingerprint depend on other documents. Words of at least this many bytes get the full weight.
_FULL_WEIGHT_BYTES = 8

# Maps each byte value to its per-bit signs: +1 for a set bit, -1 for an unset bit.
_BIT_SIGNS_BY_BYTE = (
    2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
)


@dataclass(frozen=True)
class BlockTables:
    """Index where fingerprints within ``radius`` bits share a key in at least one table.

    The bits are split into ``n_blocks`` blocks, and a matching pair differs in at most ``radius``
    of them. There is one table per combination of remaining blocks, which form its key (the prefix
    of its bit permutation). The defaults give 20 tables with keys of about 32 bits.
    """

    radius: int = 3
    n_blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.n_blocks <= N_BITS:
            raise ValueError(
                f"There must be more blocks than the radius, and at most {N_BITS}"
            )

    def keys(self, fingerprint: Column) -> Column:
        """Return an array with the fingerprint's key for each table."""
        bounds = (N_BITS * block // self.n_blocks for block in range(self.n_blocks + 1))
        block_masks = [
            (1 << stop) - (1 << start) for start, stop in itertools.pairwise(bounds)
        ]
        subsets = itertools.combinations(block_masks, self.n_blocks - self.radius)
        masks = (
            np.array([sum(subset) for subset in subsets], np.uint64)
            .view(np.int64)
            .tolist()
        )
        return F.array(
            *(fingerprint.bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
        )

    def within_radius(self, payloads: np.ndarray, offsets: np.ndarray) -> IsNear:
        fingerprints = payloads.view(np.uint64)
        return lambda i: np.bitwise_count(fingerprints ^ fingerprints[i]) <= self.radius


def with_fingerprint(
    df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the 64-bit SimHash of ``text_col``, as a long.

    Each distinct word's hash contributes to every bit, weighted by word length and log term
    frequency. ASCII case, ASCII punctuation and word order are ignored. Null or wordless texts
    have fingerprint 0, and long texts are not truncated. All rows are preserved.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.StructArray:
        return to_struct_array(**{output_col: _compute_fingerprints(batch["text"])})

    return with_computed_columns(
        df, fingerprint_batch, f"`{output_col}` long", text=F.col(text_col)
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / N_BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), N_BITS // 4, "0"))


def with_near_group(
    docs: DataFrame,
    tables: BlockTables = BlockTables(),
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Add or replace ``near_group``, the minimum ``doc_id`` in each row's connected component.

    Documents are connected if their ``fingerprint`` values are within the Hamming radius. ``docs``
    is scanned multiple times. All rows are preserved. The group is null if the fingerprint is null
    or no document in the component has an id.
    """
    fingerprint = F.col("fingerprint")
    with scratch_tables(docs.sparkSession) as materialize:
        non_null_docs = docs.filter(fingerprint.isNotNull())
        distinct_fingerprints = materialize(
            non_null_docs.groupBy(fingerprint.alias("id")).agg(
                F.min("doc_id").alias("first")
            )
        )
        index_entries = _explode_table_keys(distinct_fingerprints, "id", tables).select(
            F.xxhash64("table", "key").alias("bucket"), "id"
        )
        bucket_members = materialize(
            filter_duplicate_keys(index_entries, "bucket")
        ).withColumn("size", F.lit(1))
        items = distinct_fingerprints.select(
            "id", F.unhex(to_hex(F.col("id"))).alias("payload")
        )
        groups = find_similarity_groups(
            bucket_members, items, tables.within_radius, block_size
        )
        component_ids = truncate_lineage(
            propagate_group_min(distinct_fingerprints, groups, "first")
        )
    return join_lookup(docs, fingerprint, component_ids, "near_group", spread=True)


def find_near_fingerprints(
    queries: DataFrame, corpus: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return ``(query, fingerprint, distance)`` for each distinct pair within the Hamming radius.

    Both inputs must have a ``fingerprint`` column. Nulls never match.
    """
    query = F.col("query")
    fingerprint = F.col("fingerprint")
    query_keys = _explode_table_keys(
        queries.select(fingerprint.alias("query")).distinct(), "query", tables
    )
    corpus_keys = _explode_table_keys(
        corpus.select(fingerprint).distinct(), "fingerprint", tables
    )
    key_diffs = tables.keys(query.bitwiseXOR(fingerprint))
    first_matching_table = F.array_position(key_diffs, F.lit(0).cast("long")) - 1
    return (
        skew_join(corpus_keys, query_keys, ["table", "key"])
        .withColumn("distance", hamming_distance(query, fingerprint))
        .filter(
            (F.col("distance") <= tables.radius)
            & (F.col("table") == first_matching_table)
        )
        .select("query", "fingerprint", "distance")
    )


def _explode_table_keys(df: DataFrame, column: str, tables: BlockTables) -> DataFrame:
    return df.select(
        column, F.posexplode(tables.keys(F.col(column))).alias("table", "key")
    )


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute SimHashes, pre-aggregating weights by hash byte. Integer weights keep sums exact."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    rows, codes, counts = words.term_counts()
    rarity = (
        np.minimum(pc.binary_length(words.vocabulary).to_numpy(), _FULL_WEIGHT_BYTES)
        ** 2
    )
    weights = np.rint(4 * (1 + np.log(counts))) * rarity[codes]
    hash_bytes = words.vocabulary_hashes().view(np.uint8).reshape(-1, 8)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for i in range(8):
        weight_sums = np.bincount(
            rows * 256 + hash_bytes[codes, i], weights, len(texts) * 256
        )
        fingerprints[:, i] = np.packbits(
            weight_sums.reshape(-1, 256) @ _BIT_SIGNS_BY_BYTE > 0
        )
    return fingerprints.view(np.int64).ravel()
