import numpy as np
import pytest
from pyspark.sql import functions as F

from domewatch.llm import quality
from domewatch.llm.abuse import learn_abusive_words
from domewatch.llm.label_model import ABSTAIN, GOOD, JUNK, fit_label_model
from domewatch.llm.quality import classify_quality, fit_quality_model
from domewatch.llm.tables import read_corpus_table
from domewatch.sources.tables import create_dataframe
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_prose


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs_df.filter("doc_id % 2 = 0"))


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.6, 0.55])
    is_good = rng.random((40_000, 1)) < 0.6
    votes = np.where((rng.random((40_000, 6)) < accuracies) == is_good, GOOD, JUNK)
    votes[rng.random(votes.shape) < 0.15] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    model_correct = (label_model.chance_of_good(votes) > 0.5) == is_good.ravel()
    majority_correct = (votes.mean(axis=1) >= ABSTAIN) == is_good.ravel()
    assert model_correct.mean() > majority_correct.mean() + 0.05


def test_holdout_predictions_match_manual_labels(spark, data_dir, model):
    holdout_df = read_corpus_table(spark, data_dir, "documents").filter(
        "doc_id % 2 = 1"
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    classified_df = classify_quality(holdout_df, model).join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        classified_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[0] < 0.05 and keep_rate_by_label[1] > 0.98


def test_classifies_all_edge_case_rows(spark, model):
    long_text = generate_prose("long", 500_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, long_text),
        (4, "buy " * 99),
        (4, "buy " * 99),
    ]
    docs_df = corpora.add_conflicting_columns(make_documents(spark, rows), "keep")
    result_rows = classify_quality(docs_df, model).orderBy("doc_id").collect()
    assert [row.keep for row in result_rows] == [True] + [False] * 5
    assert [row.quality_score for row in result_rows[1:4]] == [0, 0, 0]
    assert all(map(corpora.has_clashes_intact, result_rows))


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [(n, generate_prose(n, 3 if n % 3 else 200)) for n in range(150)]
    docs_df = corpora.add_conflicting_columns(
        make_documents(spark, [*rows, (None, None)]), "n_words"
    )
    assert classify_quality(docs_df, fit_quality_model(docs_df)).filter(
        "keep"
    ).count() == len(rows)


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_documents(
        spark, [(n, f"text {min(n, 50)}") for n in range(500)] + [(0, None)]
    )
    sample = quality._sample_texts(docs_df.select("text"), 20).collect()
    assert len(sample) == len(set(sample)) == 20


def test_learns_abusive_words_and_rejects_toxic_text_regardless_of_quality(
    spark, model
):
    # "Zork" and "grue" are placeholders for abusive words.
    rows = [
        (n, generate_prose(n, 40) + (" Zork, grue!" if n < 6 else ""))
        for n in range(60)
    ]
    labels = [(n, int(n < 6)) for n in range(60)] + [(None, 1), (7, None), (0, 1)]
    labels_df = create_dataframe(spark, labels, "doc_id long, toxic int")
    abusive_words = learn_abusive_words(
        make_documents(spark, rows + rows[:1] * 9), labels_df
    )
    assert abusive_words == ["grue", "zork"]
    unseen_rows = [(n, generate_prose("new", 200) + " zork." * n) for n in range(3)]
    unseen_rows.append((3, generate_prose("long", 5_000) + " zork." * 3))
    classified_df = classify_quality(
        make_documents(spark, unseen_rows), model, abusive_words=abusive_words
    )
    assert sorted(classified_df.select("doc_id", "toxic", "keep").collect()) == [
        (0, False, True),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


def test_learns_abusive_word_that_also_appears_in_non_toxic_document(spark):
    rows = [(n, generate_prose(n, 40) + " zork" * (n < 9)) for n in range(80)]
    labels_df = create_dataframe(
        spark, [(n, int(n < 8)) for n in range(80)], "doc_id long, toxic int"
    )
    assert learn_abusive_words(make_documents(spark, rows), labels_df) == ["zork"]
