"""URL filtering with allow/block rules, falling back to logistic regression.

The features are hashed character n-grams of the host and path. Classification is a single
projection of built-in functions, with no shuffle and no Python UDFs.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.llm.frames import unique_column_name
from domewatch.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 15
MAX_LABELLED_URLS = 100_000

# A URL has about a hundred n-grams scaled to unit norm, so predictive ones need large weights.
_L2_REG_PARAM = 1e-6
_MAX_ITERATIONS = 40
_SINGLE_CLASS_LOG_ODDS = 20.0


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    weights: Sequence[float]
    intercept: float


def fit_url_model(
    labelled_urls: DataFrame,
    n_features: int = N_FEATURES,
    max_rows: int = MAX_LABELLED_URLS,
) -> UrlModel:
    """Train on at most ``max_rows`` distinct ``(url, blocked)`` rows, sampled by hash.

    Rows with a null in either column are ignored. If only one class is present the model always
    predicts it, and with no training rows it allows everything.
    """
    valid_rows = labelled_urls.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    sample = valid_rows.distinct().orderBy(F.xxhash64("url"), "label").limit(max_rows)
    min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(
            [0.0], _SINGLE_CLASS_LOG_ODDS if max_label else -_SINGLE_CLASS_LOG_ODDS
        )

    url = F.col("url")
    train_df = sample.withColumn("grams", _ngram_hashes(url_host(url), url_path(url)))
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="present", numFeatures=n_features, binary=True
    )
    train_df = Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(train_df)
    )
    regression = LogisticRegression(
        regParam=_L2_REG_PARAM, standardization=False, maxIter=_MAX_ITERATIONS
    )
    model = regression.fit(train_df)
    return UrlModel(model.coefficients.toArray().round(4).tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``block_score``, ``rule`` and ``verdict`` from ``url``.

    The longest matching rule applies and is recorded in ``rule`` as its host and path. Ties prefer
    the longer host, then the blocking rule. If no rule matches, the URL is blocked when
    ``block_score``, the model's predicted probability, exceeds ``threshold``.

    A null URL, or one without ``://``, is scored by the model with an empty host and path. Long
    URLs are not truncated. All rows and other columns are kept.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = F.col("host"), F.col("path")
    features_col = unique_column_name(pages, "features")
    matched_rule_col = unique_column_name(pages, "fitting")
    rule = F.col(matched_rule_col)
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .withColumn(features_col, _feature_indices(host, path, len(model.weights)))
        .withColumn(matched_rule_col, _longest_matching_rule(host, path, rules))
        .withColumn("block_score", _predict_probability(F.col(features_col), model))
        .withColumn("rule", F.concat(rule["host"], rule["path"]))
        .withColumn("verdict", F.coalesce(rule["verdict"], model_verdict))
        .drop(features_col, matched_rule_col)
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(part), ngram))

    parts = {"host": host, "path": path}
    return F.concat(
        *(
            hash_ngrams(*part, length)
            for part in parts.items()
            for length in NGRAM_LENGTHS
        )
    )


def _feature_indices(host: Column, path: Column, n_features: int) -> Column:
    """Return the same n-gram indices as ``HashingTF``, which hashes integers like ``F.hash``."""
    indices = F.transform(
        _ngram_hashes(host, path), lambda ngram: F.pmod(F.hash(ngram), n_features)
    )
    return F.array_distinct(indices)


def _predict_probability(features: Column, model: UrlModel) -> Column:
    weights = _large_literal(list(model.weights), "array<double>")
    weight_sum = F.aggregate(
        features, F.lit(0.0), lambda acc, index: acc + F.get(weights, index)
    )
    log_odds = model.intercept + weight_sum / F.sqrt(
        F.greatest(F.size(features), F.lit(1))
    )
    return 1 / (1 + F.exp(-log_odds))


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches(rule: Column) -> Column:
        in_domain = F.endswith(
            F.concat(F.lit("."), host), F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.startswith(path, rule["path"])

    sorted_rules = [
        rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rules_array = _large_literal(
        sorted_rules, "array<struct<verdict: string, host: string, path: string>>"
    )
    return F.get(F.filter(rules_array, matches), 0)


def _large_literal(value: list, data_type: str) -> Column:
    """Pass a large literal to the JVM as JSON in a single call. The optimiser parses it once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)
