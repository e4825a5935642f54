"""Builders for small test corpora. All words and texts are synthetic."""

import itertools
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from domewatch.sources.tables import create_dataframe

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouñ"]
_SHORT_WORDS = "the of and to in is it a on as".split()
_WORDS = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=2)]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "result",
    "value",
    "id",
    "mark",
    "starts",
    "group",
    "votes",
    "size",
    "a.b",
)


def words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        rng.choice(_SHORT_WORDS if rng.random() < 0.35 else _WORDS)
        for _ in range(n_words)
    ]


def generate_prose(seed: object, n_words: int) -> str:
    sentences = itertools.batched(words(seed, n_words), 11)
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    tokens = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.random()}"
    return " ".join(tokens)


def split_on_whitespace(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER if lower else {}))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as the value."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def has_clashes_intact(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)
