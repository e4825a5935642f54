import itertools

import numpy as np
import pytest

from domewatch.llm import linking, minhash, queries, queries_sql
from domewatch.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from domewatch.sources.tables import create_dataframe
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    find_connected_components,
)
from tests.llm import corpora
from tests.llm.corpora import make_documents, apply_random_edits, generate_prose


def brute_force_clusters(rows):
    def get_shingles(text):
        words = corpora.split_on_whitespace(text, lower=True)
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingles_by_doc = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations_with_replacement(
            shingles_by_doc.items(), 2
        )
        if a == b or x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    return [
        (doc_id, len(shingles_by_doc[doc_id]), cluster[0], doc_id == cluster[0])
        for cluster in find_connected_components(edges)
        for doc_id in cluster
    ]


def test_near_duplicate_report_matches_sql(spark, data_dir):
    report = queries.near_duplicate_report(spark, data_dir)
    assert_matches_sql(report, queries_sql.NEAR_DUPLICATES_SQL, data_dir)


def test_dense_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "SHINGLES_PER_BLOCK", 1_500)
    unique_words = [f"w{n}" for n in range(600)]
    long_text = generate_prose("long", 60_000)
    texts = [
        *(
            apply_random_edits(generate_prose("crowd", 200), n, n % 9)
            for n in range(90)
        ),
        *(" ".join(unique_words[start : start + 104]) for start in range(0, 400, 14)),
        *(" ".join(f"v{n}" for n in range(n_words)) for n_words in (104, 79, 60)),
        *[
            long_text,
            apply_random_edits(long_text, 1, 500),
            generate_prose("other", 200),
        ],
        *[None, None, "", " \n", "One two", "one\tTWO ", "one", "É", "é"],
    ]
    rows = [(1_000 - 7 * n, text) for n, text in enumerate(texts)]
    expected = brute_force_clusters(rows)
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 80
    assert_same_rows(
        near_duplicate_groups(make_documents(spark, rows)).collect(), expected
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = generate_prose(1, 80)
    other_text = generate_prose(2, 80)
    rows = [
        (1, text),
        (1, text),
        (1, other_text),
        (2, other_text),
        (None, text),
        (None, "alone"),
        (3, None),
    ]
    docs = corpora.add_conflicting_columns(make_documents(spark, rows))
    assert_same_rows(
        near_duplicate_groups(docs).drop("n_shingles").collect(),
        [
            *[(1, 1, True)] * 3,
            (2, 1, False),
            (None, 1, False),
            (None, None, True),
            (3, 3, True),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in deduped_df.collect() if corpora.has_clashes_intact(row)],
        [(1, text), (1, other_text), (None, "alone"), (3, None)],
    )


@pytest.mark.parametrize(
    "method", [MinHash(), MinHash(n_chunks=8, chunk_symbols=7, chunk_errors=2)]
)
def test_signatures_with_evenly_spread_errors_share_index_key_only_within_radius(
    method,
):
    signature = np.random.default_rng(0).integers(
        0, 1 << 16, method.n_symbols, np.uint16
    )
    round_robin_indices = np.argsort(
        np.arange(method.n_symbols) % method.chunk_symbols, kind="stable"
    )
    for n_errors, should_share_key in (
        (method.radius, True),
        (method.radius + 1, False),
    ):
        perturbed = signature.copy()
        perturbed[round_robin_indices[:n_errors]] ^= 1
        original_keys, perturbed_keys = method.index_keys(
            np.stack([signature, perturbed])
        )
        assert bool(set(original_keys) & set(perturbed_keys)) == should_share_key


def test_hamming_join_connects_exactly_the_pairs_within_the_radius(spark):
    method, rng = MinHash(), np.random.default_rng(1)
    signatures = rng.integers(0, 1 << 16, (3, method.n_symbols), np.uint16).repeat(
        50, axis=0
    )
    noise = rng.integers(0, 1 << 16, signatures.shape, np.uint16)
    signatures = np.where(rng.random(signatures.shape) < 0.27, noise, signatures)
    within_radius = (signatures[:, None] != signatures).sum(axis=2) <= method.radius
    expected = find_connected_components(
        (a, b) for a, b in np.argwhere(within_radius).tolist() if a < b
    )
    assert 20 < sum(map(len, expected)) < 140
    signatures_df = create_dataframe(
        spark, enumerate(map(bytes, signatures)), "id long, signature binary"
    )
    assert (
        find_connected_components(
            minhash.group_similar_signatures(
                signatures_df, method, block_size=4
            ).collect()
        )
        == expected
    )


def test_dense_near_duplicate_cluster_needs_one_comparison_per_tile():
    compared_indices = []

    def is_similar(index):
        compared_indices.append(index)
        return np.ones(500, bool)

    assert len(list(linking._iter_spanning_links(np.arange(500), is_similar))) == 499
    assert compared_indices == [0]


def test_rejects_threshold_too_low_for_signature_radius():
    with pytest.raises(ValueError, match="radius"):
        MinHash(threshold=0.5)
