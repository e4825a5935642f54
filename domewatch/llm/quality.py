"""A document quality classifier trained with weak supervision.

Overlapping heuristic labellers vote on every document. A label model estimates each labeller's
accuracy from the votes, and its posterior probabilities are used to train a linear classifier on
hashed features. The classifier can then score documents on which the labellers abstain or disagree.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.llm.abuse import is_abusive
from domewatch.llm.arrays import lists, to_struct_array, segment_sums, value_counts
from domewatch.llm.frames import with_computed_columns, map_slices
from domewatch.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel, fit_label_model
from domewatch.llm.style import SIGNALS, hashed_features, style_signals
from domewatch.llm.words import Words, split_words
from domewatch.workspace import scratch_tables

# Maps each labeller to its (junk, good) SQL predicates, which can reference the text and its
# style signals. A labeller abstains when neither predicate is true.
LABELLERS = {
    "plain_words": ("plain < 0.65", "plain > 0.85"),
    "symbols": ("symbols > 0.2", "false"),
    "shouting": ("shouted > 0.25", "false"),
    "exclamations": ("exclaimed > 0.25", "false"),
    "stutter": ("repeated > 0.25", "false"),
    "letters": ("letterless > 0.3", "false"),
    "one_word": ("n_words >= 30 AND commonest > 0.25", "false"),
    "variety": ("n_words >= 30 AND `distinct` * sqrt(n_words) < 3", "false"),
    "function_words": ("n_words >= 30 AND short < 0.1", "short BETWEEN 0.2 AND 0.7"),
    "sentences": (
        "n_words >= 100 AND sentence_ends < 0.01",
        "sentence_ends BETWEEN 0.03 AND 0.3",
    ),
}
MAX_LABELLERS = 12
MAX_TRAINING_ROWS = 10_000
N_FEATURES = 1 << 16

# Most features are words unrelated to quality. Elastic net regularisation zeroes their weights.
_TRAINING_PARAMS = {"regParam": 1e-3, "elasticNetParam": 0.9, "maxIter": 50}


@dataclass(frozen=True)
class QualityModel:
    """Logistic model that averages hashed feature weights over a text's words to get log odds."""

    weights: np.ndarray
    intercept: float
    labeller_accuracies: dict[str, float]

    def scores(self, words: Words) -> np.ndarray:
        word_weights = self.weights[hashed_features(words, len(self.weights))].sum(
            axis=0
        )
        log_odds = self.intercept + segment_sums(
            word_weights, words.offsets
        ) / np.maximum(words.counts, 1)
        return np.where(words.counts > 0, (1 + np.tanh(log_odds / 2)) / 2, 0.0)


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_features: int = N_FEATURES,
) -> QualityModel:
    """Fit a quality classifier on the ``text`` column of a corpus.

    Labeller accuracies are estimated on all documents that contain words; only the counts per vote
    pattern are collected to the driver. The classifier is fitted on up to ``max_training_rows``
    distinct texts, sampled by hash. With no training data, it scores any text with words as 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers")
    texts = docs.select("text")
    vote_patterns = _with_votes(texts, labellers).groupBy("votes").count().toArrow()
    counts = vote_patterns["count"].to_numpy()
    label_model = fit_label_model(
        _to_vote_matrix(vote_patterns["votes"].combine_chunks(), labellers), counts
    )
    accuracies = dict(zip(labellers, label_model.accuracies().tolist(), strict=True))
    if not counts.size:
        return QualityModel(np.zeros(n_features), 0.0, accuracies)

    estimator = LogisticRegression(weightCol="weight", **_TRAINING_PARAMS)
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(
            _with_votes(_sample_texts(texts, max_training_rows), labellers)
        )
        lr_model = estimator.fit(
            _build_training_rows(sample, labellers, label_model, n_features)
        )
    return QualityModel(lr_model.coefficients.toArray(), lr_model.intercept, accuracies)


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    abusive_words: Sequence[str] = (),
) -> DataFrame:
    """Add or replace ``quality_score`` (0 to 1), ``toxic`` and ``keep`` without a shuffle.

    ``keep`` is true if the score is at least ``threshold`` and the document is not toxic. It is
    toxic if at least two of its words, and at least 1 in 200, are in ``abusive_words``. Null or
    wordless texts score 0, and long texts are not truncated. All rows and other columns are
    preserved, and identical texts get identical results.
    """

    def classify_batch(batch: pa.RecordBatch) -> pa.StructArray:
        words = split_words(batch["text"])
        scores = model.scores(words)
        toxic = is_abusive(words, abusive_words)
        return to_struct_array(
            quality_score=scores, toxic=toxic, keep=(scores >= threshold) & ~toxic
        )

    return with_computed_columns(
        docs, classify_batch, "quality_score double, toxic boolean, keep boolean"
    )


def _with_votes(
    texts: DataFrame, labellers: Mapping[str, tuple[str, str]]
) -> DataFrame:
    signal_schema = ", ".join(f"`{name}` double" for name in SIGNALS)
    signals = with_computed_columns(
        texts, lambda batch: style_signals(split_words(batch["text"])), signal_schema
    )
    votes = (
        F.when(F.expr(is_junk), JUNK).when(F.expr(is_good), GOOD).otherwise(ABSTAIN)
        for is_junk, is_good in labellers.values()
    )
    return signals.filter("n_words > 0").select("text", F.array(*votes).alias("votes"))


def _to_vote_matrix(votes: pa.ListArray, labellers: Mapping) -> np.ndarray:
    return votes.flatten().to_numpy().reshape(-1, len(labellers))


def _sample_texts(texts: DataFrame, max_rows: int) -> DataFrame:
    """Sample the distinct non-blank texts with the lowest hashes. No other texts are shuffled."""
    hashed = texts.filter(F.col("text").rlike(r"\S")).withColumn(
        "hash", F.xxhash64("text")
    )
    sampled_hashes = hashed.select("hash").distinct().orderBy("hash").limit(max_rows)
    max_hash = sampled_hashes.agg(F.max("hash")).first()[0]
    return hashed.filter(F.col("hash") <= max_hash).select("text").distinct()


def _build_training_rows(
    sample: DataFrame, labellers: Mapping, label_model: LabelModel, n_features: int
) -> DataFrame:
    """Emit a good and a junk example per text, each weighted by its posterior probability."""

    def featurise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        p_good = label_model.chance_of_good(_to_vote_matrix(batch["votes"], labellers))
        vectors = _build_sparse_vectors(split_words(batch["text"]), n_features)
        return pa.record_batch(
            {
                "label": np.repeat([1.0, 0.0], len(p_good)),
                "weight": np.maximum(
                    np.concatenate([p_good, 1 - p_good]), math.ulp(1.0)
                ),
                "features": pa.concat_arrays([vectors, vectors]),
            }
        )

    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return map_slices(sample, featurise_batch, schema)


def _build_sparse_vectors(words: Words, n_features: int) -> pa.StructArray:
    """Return feature counts normalised by word count, in MLlib's sparse vector storage format."""
    keys = words.rows * n_features + hashed_features(words, n_features)
    keys, counts = value_counts(keys.ravel())
    rows, features = np.divmod(keys, n_features)
    n_texts = len(words.counts)
    offsets = np.searchsorted(rows, np.arange(n_texts + 1))
    return to_struct_array(
        type=np.zeros(n_texts, np.int8),
        size=np.full(n_texts, n_features, np.int32),
        indices=lists(features.astype(np.int32), offsets),
        values=lists(counts / words.counts[rows], offsets),
    )
