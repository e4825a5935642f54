import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from domewatch.llm import queries, queries_sql, substrings
from domewatch.llm.substrings import remove_repeated_passages
from domewatch.llm.words import split_words
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_prose, split_on_whitespace


def brute_force_deduplicate(rows, window_size):
    def extract_windows(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]

    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, text in ranked_rows:
        for window in extract_windows(text):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for rank, doc_id, text in ranked_rows:
        duplicate_starts = [
            n
            for n, window in enumerate(extract_windows(text))
            if min_rank_by_window[window] < rank
        ]
        removed_indices = {
            start + n for start in duplicate_starts for n in range(window_size)
        }
        words = split_on_whitespace(text)
        yield doc_id, len(words), len(removed_indices), [
            word for n, word in enumerate(words) if n not in removed_indices
        ]


def collect_dedup_results(docs_df, *args):
    rows = remove_repeated_passages(docs_df, *args).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in rows
    ]


def test_repeated_passage_report_matches_sql(spark, data_dir):
    report_df = queries.repeated_passage_report(spark, data_dir)
    assert_matches_sql(report_df, queries_sql.REPEATED_PASSAGES_SQL, data_dir)


@pytest.mark.parametrize("cells_per_byte", [1.0, 0.001])
def test_deduplication_matches_brute_force_regardless_of_sketch_size(
    spark, cells_per_byte
):
    rng = random.Random(3)
    fragments = ["a ", "b\n", "A  ", "é\t", "c\u00a0d "]
    rows = [
        (
            rng.choice([None, *range(-20, 80)]),
            "".join(rng.choices(fragments, k=rng.randrange(40))),
        )
        for _ in range(200)
    ]
    rows += [*rows[:10], (5, None), (None, None), (None, rows[0][1])]
    assert_same_rows(
        collect_dedup_results(make_documents(spark, rows, 7), 5, cells_per_byte),
        brute_force_deduplicate(rows, 5),
    )


def test_deduplicates_frequent_passage_and_very_long_texts(spark):
    passage = generate_prose("passage", 60)
    long_text = generate_prose("long", 30_000)
    rows = [(n, f"{generate_prose(n, 30)} {passage}") for n in range(300)]
    rows += [
        (400, "no " * 800_000),
        (401, "no " * 70),
        (402, long_text),
        (403, f"{long_text} end"),
    ]
    assert_same_rows(
        collect_dedup_results(make_documents(spark, rows, 5)),
        brute_force_deduplicate(rows, 50),
    )


def test_repeated_window_in_batch_emits_one_row_per_document():
    texts = pa.array(["no " * 500] * 3)
    tags = split_words(texts).run_hashes(np.array([0]), 50).astype(np.int32)
    batch = pa.record_batch(
        {"id": [7, 5, 6], "mark": [1, 2, 3], "text": texts, "tags": [tags] * 3}
    )
    rows = substrings._extract_candidate_windows(batch, 50).to_pylist()
    assert [(row["id"], row["is_settled"]) for row in rows] == [
        (7, True),
        (5, False),
        (6, True),
    ]
    assert len({row["high"] for row in rows}) == 3
    assert all(row["starts"] == list(range(451)) for row in rows)


def test_each_duplicate_document_in_batch_emits_one_row():
    texts = pa.array([generate_prose("copied", 149)] * 3)
    tags = split_words(texts).run_hashes(np.arange(100), 50).astype(np.int32)
    batch = pa.record_batch(
        {"id": [7, 5, 6], "mark": [1, 2, 3], "text": texts, "tags": [tags] * 3}
    )
    rows = substrings._extract_candidate_windows(batch, 50).to_pylist()
    assert [row["id"] for row in rows] == [7, *[5] * 100, 6]
    assert rows[0]["starts"] == rows[-1]["starts"] == list(range(100))


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b c\ty\r\na b c z a b c\n"), (3, None), (4, "")]
    docs_df = corpora.add_conflicting_columns(make_documents(spark, rows), "n_words")
    result_rows = remove_repeated_passages(docs_df, 3).orderBy("doc_id").collect()
    assert [row.text for row in result_rows] == ["a b c", " x\n\ny\r\nz ", None, ""]
    assert (result_rows[1].n_words, result_rows[1].removed) == (
        12,
        [(1, 4), (5, 8), (9, 12)],
    )
    assert all(map(corpora.has_clashes_intact, result_rows))


def test_prefilter_has_low_false_positive_rate(spark):
    texts_df = make_documents(
        spark, [(n, generate_prose(n, 549)) for n in range(100)]
    ).toDF("mark", "text")
    candidates_df = substrings.find_candidate_windows(texts_df, 50, cells_per_byte=1.0)
    assert (candidates_df.agg(F.sum(F.size("tags"))).first()[0] or 0) < 0.02 * 100 * 500


def test_merged_sketches_never_underestimate():
    tags = np.random.default_rng(0).integers(0, 4_000, 3_000).astype(
        np.uint32
    ) * np.uint32(99_991)
    batches = zip(np.split(np.arange(3_000), 6), np.split(tags, 6), strict=True)
    candidate_keys = np.concatenate(
        [doc_keys for doc_keys, _ in substrings._estimate_repeats(batches, 8_000)]
    )
    _, inverse, counts = np.unique(tags, return_inverse=True, return_counts=True)
    assert set(np.flatnonzero(counts[inverse] > 1)) <= set(candidate_keys)
    assert len(set(candidate_keys)) == len(candidate_keys) < 2_000


def test_entries_pack_to_one_row_per_shard_and_regroup_to_one_row_per_document():
    doc_keys = np.arange(-300, 300).repeat(2)
    tags = np.arange(1_200, dtype=np.uint32)
    packed_batch = substrings._pack_entries(doc_keys % 7, doc_keys, tags)
    assert packed_batch["shard"].to_pylist() == list(range(7))
    rows = substrings._group_tags_by_document(
        substrings._unpack_entries([packed_batch, packed_batch])
    ).to_pylist()
    assert rows == [{"mark": n - 300, "tags": [2 * n, 2 * n + 1]} for n in range(600)]
