import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from domewatch.llm import simhash
from domewatch.llm.simhash import BlockTables, with_fingerprint
from domewatch.sources.tables import create_dataframe
from tests.compare import assert_same_rows, find_connected_components
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_prose

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def reference_simhash(text):
    bit_weights = [0] * 64
    for word, count in Counter(
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    ).items():
        weight = round(4 * (1 + math.log(count))) * min(len(word), 8) ** 2
        word_hash = xxhash.xxh3_64_intdigest(word)
        bit_weights = [
            total + weight * (2 * (word_hash >> bit & 1) - 1)
            for bit, total in enumerate(bit_weights)
        ]
    return f"{sum(1 << bit for bit, total in enumerate(bit_weights) if total > 0):016x}"


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def prints():
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(4)] * 60
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in centres
    )
    return list(
        enumerate((centre ^ mask) - 2**63 for centre, mask in zip(centres, flip_masks))
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "?!",
        "É é",
        "A, b",
        "b a",
        "b a",
        generate_prose(1, 300),
        generate_prose(2, 500_000),
    ]
    docs_df = corpora.add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    result_rows = (
        with_fingerprint(docs_df)
        .withColumn("hex", simhash.to_hex(F.col("fingerprint")))
        .collect()
    )
    assert len(result_rows) == len(texts)
    assert [row.hex for row in result_rows] == [
        reference_simhash(row.text or "") for row in result_rows
    ]
    assert all(map(corpora.has_clashes_intact, result_rows))


def test_similarity_decreases_with_edit_count(spark):
    rows = [
        (
            n_edits,
            generate_prose(n, 400),
            corpora.apply_random_edits(generate_prose(n, 400), n, n_edits),
        )
        for n in range(30)
        for n_edits in (0, 2, 40, 400)
    ]
    pairs_df = create_dataframe(spark, rows, "n_edits int, text string, other string")
    fingerprinted_df = with_fingerprint(with_fingerprint(pairs_df), "other", "second")
    mean_similarity = F.avg(
        simhash.hamming_similarity(F.col("fingerprint"), F.col("second"))
    )
    similarity_by_edits = sorted(
        fingerprinted_df.groupBy("n_edits").agg(mean_similarity).collect()
    )
    identical, few_edits, many_edits, unrelated = (
        mean for _, mean in similarity_by_edits
    )
    assert identical == 1 > few_edits > 0.9 > many_edits > 0.65 > unrelated > 0.4


@pytest.mark.parametrize("tables", [BlockTables(), BlockTables(radius=4, n_blocks=5)])
def test_search_finds_all_fingerprints_within_hamming_radius(spark, prints, tables):
    fingerprints_df = create_dataframe(
        spark, [*prints, (None, None)], FINGERPRINTS_SCHEMA
    )
    matches_df = simhash.find_near_fingerprints(
        fingerprints_df.filter("doc_id % 20 = 0"), fingerprints_df, tables
    )
    pairs = {(a, b, hamming_distance(a, b)) for _, a in prints[::20] for _, b in prints}
    assert_same_rows(
        matches_df.collect(), [pair for pair in pairs if pair[2] <= tables.radius]
    )


def test_near_duplicate_groups_match_brute_force_with_small_block_size(spark, prints):
    groups = find_connected_components(
        (a, b) for a, x in prints for b, y in prints if hamming_distance(x, y) <= 3
    )
    expected = [(doc_id, group[0]) for group in groups for doc_id in group]
    edge_case_rows = [prints[0], (None, prints[0][1]), (999, None)]
    docs_df = corpora.add_conflicting_columns(
        create_dataframe(spark, prints + edge_case_rows, FINGERPRINTS_SCHEMA),
        "near_group",
    )
    result_rows = simhash.with_near_group(docs_df, block_size=5).collect()
    assert all(map(corpora.has_clashes_intact, result_rows))
    assert_same_rows(
        [(row.doc_id, row.near_group) for row in result_rows],
        [*expected, (0, 0), (None, 0), (999, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.with_near_group(
        with_fingerprint(make_documents(spark, []))
    ).isEmpty()
