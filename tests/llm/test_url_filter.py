"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from domewatch.llm import url_filter
from domewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from domewatch.sources.tables import create_dataframe
from tests.llm import corpora

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seeds):
    for seed in seeds:
        host_prefix, path_prefix = corpora.words(seed, 2)
        host, path = {0: ("poker", "news"), 1: ("garden", "warez")}.get(
            seed % 5, ("garden", "news")
        )
        yield f"https://{host_prefix}{host}.example.org/{path_prefix}/{path}-{seed}", seed % 5 < 2


def test_model_classifies_unseen_urls_by_host_and_path(spark, capsys):
    rows_with_nulls = [(None, True), ("https://example.org/", None)]
    model = fit_url_model(
        create_dataframe(
            spark,
            [*generate_labelled_urls(range(300)), *rows_with_nulls],
            LABELLED_URLS_SCHEMA,
        )
    )
    classified_df = classify_urls(
        create_dataframe(
            spark, generate_labelled_urls(range(300, 500)), LABELLED_URLS_SCHEMA
        ).coalesce(1),
        model,
    )
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_scoring_and_fitting_use_the_same_features(spark):
    host = F.lit("año.example.org")
    path = F.lit("/a/b")
    features_df = spark.range(1).select(
        url_filter._ngram_hashes(host, path).alias("grams"),
        url_filter._feature_indices(host, path, 100).alias("numbers"),
    )
    row = (
        HashingTF(inputCol="grams", outputCol="vector", numFeatures=100)
        .transform(features_df)
        .first()
    )
    assert len(row.grams) == (15 + 14 + 13) + (4 + 3 + 2)
    assert sorted(row.numbers) == row.vector.indices.tolist()


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
        *(UrlRule(verdict, "tie.org") for verdict in (ALLOW, BLOCK)),
    ]
    expected = {
        "HTTP://Blog.EXAMPLE.com/en/A?x#y": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        "a://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "a://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "a://example.com/EN/?u=b://c/": ("example.com", "/EN/", "com/", ALLOW),
        "a://example.com?/en/": ("example.com", "", None, BLOCK),
        "a://tie.org/\n": ("tie.org", "/\n", "tie.org/", BLOCK),
        "a://É.net:80/" + "p" * 100_000: ("É.net:80", "/" + "p" * 100_000, None, BLOCK),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, BLOCK)),
    }
    pages_df = create_dataframe(
        spark, [(url,) for url in [*expected, None]], "url string"
    )
    pages_df = corpora.add_conflicting_columns(
        pages_df, "host", "verdict", "features", "fitting"
    )
    result_rows = classify_urls(pages_df, UrlModel([0.0], 3.0), rules).collect()
    assert len(result_rows) == len(expected) + 1
    for row in result_rows:
        assert (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        assert corpora.has_clashes_intact(row) and row.features == "features"


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("a://b/", True)], BLOCK)]
)
def test_insufficient_labels_produce_constant_model(spark, rows, verdict):
    model = fit_url_model(create_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    pages_df = create_dataframe(spark, [("a://c/",)], "url string")
    assert classify_urls(pages_df, model).first().verdict == verdict
    assert classify_urls(pages_df.limit(0), model).isEmpty()
