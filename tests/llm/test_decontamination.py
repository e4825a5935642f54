import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from domewatch.llm import bm25, queries
from domewatch.llm.arrays import sizes_to_offsets
from domewatch.llm.decontamination import flag_contaminated, items_from_texts
from domewatch.sources.tables import create_dataframe
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_documents, apply_random_edits, generate_prose

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_wand_search_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "_CURSORS_AT_A_TIME", 2_000)
    rng = np.random.default_rng(7)
    entries = [rng.zipf(1.3, rng.integers(1, 25)) % 300 for _ in range(96)]
    query_terms = [
        np.unique(rng.zipf(1.3, rng.integers(0, 120)) % 300) for _ in range(150)
    ]
    query_terms += [np.unique(entry) for entry in entries[::9]]

    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    expected = []
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(1 + (96.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, terms in enumerate(query_terms):
            score = float(
                sum(weights.get(term, 0) for term in terms) / sum(weights.values())
            )
            expected += [(query_id, entry_id, score)] * (score >= threshold - 1e-9)

    offsets = sizes_to_offsets([len(terms) for terms in query_terms])
    hit_batches = bm25.Bm25Index(entries, 300).search(
        np.concatenate(query_terms), offsets, threshold
    )
    actual = [
        hit
        for batch in hit_batches
        for hit in zip(*map(np.ndarray.tolist, batch), strict=True)
    ]
    assert len(expected) > 10
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("item_bytes_per_index", [1 << 20, 1_200])
def test_detects_leaks_without_false_positives(spark, item_bytes_per_index):
    question = generate_prose("q", 30)
    answer = generate_prose("a", 12)
    essay = generate_prose("essay", 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (3, "Why?", "No."),
    ]
    items += [
        (4, None, None),
        (None, None, generate_prose("orphan", 20)),
        (5, generate_prose("five", 25), "B"),
    ]
    shuffled_question = " ".join(random.Random(8).sample(question.split(), 30))
    expected_leaks_by_text = {
        f"{generate_prose(1, 45)} {question} {answer} {generate_prose(2, 70)}": [
            (1, 1.0, 1.0)
        ],
        f"{generate_prose(3, 500_000)}\n{question.upper()}": [(1, 1.0, 0.0)],
        answer.replace(" ", " -- "): [(1, 0.0, 1.0)],
        " ".join(essay.split()[100:175]): [(2, 0.25, None)],
        generate_prose("orphan", 20): [(None, None, 1.0)],
        f"{generate_prose('five', 25)} Answer: B": [(5, 1.0, 1.0)],
        **{
            text: []
            for text in (
                shuffled_question,
                "Why? No.",
                generate_prose(4, 900),
                "",
                None,
            )
        },
    }
    rows = [
        (None if n % 2 else 1, text) for n, text in enumerate(expected_leaks_by_text)
    ]
    docs = corpora.add_conflicting_columns(
        make_documents(spark, rows + rows[:1]), "leaks", "contaminated"
    )
    benchmark = create_dataframe(spark, items, ITEMS_SCHEMA)
    actual = flag_contaminated(
        docs, benchmark, item_bytes_per_index=item_bytes_per_index
    ).collect()
    assert len(actual) == len(rows) + 1
    for row in actual:
        leaks = [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        assert (leaks, row.contaminated) == (
            expected_leaks_by_text[row.text],
            bool(leaks),
        )
        assert corpora.has_clashes_intact(row)


def test_detects_edited_item_at_any_offset(spark):
    item = generate_prose("item", 40)
    rows = [
        (
            n,
            f"{generate_prose(n, n)} {apply_random_edits(item, n, 2)} {generate_prose(-n, 50)}",
        )
        for n in range(100)
    ]
    items = create_dataframe(spark, [(1, item, None)], ITEMS_SCHEMA)
    assert (
        flag_contaminated(make_documents(spark, rows), items)
        .filter("NOT contaminated")
        .isEmpty()
    )
    assert (
        flag_contaminated(make_documents(spark, rows), items.limit(0))
        .filter("contaminated")
        .isEmpty()
    )


def test_detects_any_twenty_word_excerpt(spark):
    question = generate_prose("q", 57)
    answer = generate_prose("a", 6)
    words = f"{question} {answer}".split()
    rows = [
        (
            n,
            f"{generate_prose(n, n)} {' '.join(words[n : n + 20])} {generate_prose(-n, 30)}",
        )
        for n in range(44)
    ]
    items = create_dataframe(spark, [(1, question, answer)], ITEMS_SCHEMA)
    assert (
        flag_contaminated(make_documents(spark, rows), items)
        .filter("NOT contaminated")
        .isEmpty()
    )


def test_matching_is_case_insensitive_and_avoids_shuffle(spark, capsys):
    item = "Größe Straße Übung Ärger Maß Öl Füße Grüße Spaß"
    docs = create_dataframe(spark, [(1, item.upper())], "doc_id long, text string")
    result_df = flag_contaminated(
        docs, create_dataframe(spark, [(1, item, None)], ITEMS_SCHEMA)
    )
    assert result_df.first().contaminated
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_last_line_of_multiline_item_is_parsed_as_answer(spark):
    texts = create_dataframe(
        spark, [(1, "a\nb\nc"), (2, "a"), (3, None)], "item_id long, text string"
    )
    assert items_from_texts(texts).collect() == [
        (1, "a\nb", "c"),
        (2, "a", None),
        (3, None, None),
    ]


def test_report_flags_exact_copies_and_requires_ngram_overlap(spark, data_dir):
    def load_normalised_words(table_name):
        columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
        id_text_pairs = zip(next(iter(columns.values())), columns["text"], strict=True)
        return {
            row_id: re.findall(r"\w+", text.lower()) for row_id, text in id_text_pairs
        }

    def get_ngrams(words):
        return {tuple(words[n : n + 8]) for n in range(len(words) - 7)}

    docs = load_normalised_words("documents")
    items = load_normalised_words("benchmark").values()
    item_ngrams = set().union(*map(get_ngrams, items))
    overlapping_ids = {
        doc_id for doc_id, words in docs.items() if get_ngrams(words) & item_ngrams
    }
    exact_match_ids = {
        doc_id
        for doc_id in overlapping_ids
        if any(" ".join(item) in " ".join(docs[doc_id]) for item in items)
    }
    report = queries.contamination_report(spark, data_dir).collect()
    assert len(report) == len(docs) and len(exact_match_ids) > 10
    assert (
        exact_match_ids
        <= {row.doc_id for row in report if row.contaminated}
        <= overlapping_ids
    )
