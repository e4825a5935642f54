"""Bloom filters on keys, used to prune rows that cannot match before a shuffle.

A filter is a table of at most :data:`N_WORDS` 64-bit words, so it can be broadcast however many
keys it holds. There are no false negatives, but the false positive rate grows as the filter fills,
so rows that pass must still be joined or grouped exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_WORDS = 1 << 19

_BITS_PER_KEY = 4


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of all keys in ``df``."""
    return _build_filter_from_hashes(df.select(F.xxhash64(*keys).alias("_hash")))


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys in ``df``. Only hashes are shuffled."""
    return _build_filter_from_hashes(
        df.groupBy(F.xxhash64(*keys).alias("_hash")).count().filter("count > 1")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling either.

    The key columns must have the same types as those used to build the filter.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    joined = hashed.join(
        F.broadcast(bloom_filter), _word_no() == F.col("_word_no"), "left"
    )
    might_contain = F.zeroifnull("_word").bitwiseAND(_bit_mask()) == _bit_mask()
    return joined.filter(might_contain).select(df.columns), joined.filter(
        ~might_contain
    ).select(df.columns)


def _build_filter_from_hashes(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy(_word_no().alias("_word_no")).agg(
        F.bit_or(_bit_mask()).alias("_word")
    )


def _word_no() -> Column:
    return F.shiftrightunsigned("_hash", 32) % N_WORDS


def _bit_mask() -> Column:
    """Return a key's bit mask within its word, using six low-order hash bits per position."""
    bit_positions = (
        f"int(shiftright(_hash, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
