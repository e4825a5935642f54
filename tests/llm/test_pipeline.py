import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from domewatch.llm import queries
from domewatch.llm.packing import explode_packed_pieces
from domewatch.llm.tables import CORPUS_TABLES, read_corpus_table
from domewatch.sources.tables import create_dataframe
from domewatch.workspace import truncate_lineage
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, generate_prose

PASSAGE = generate_prose("passage", 66)
ITEM = generate_prose("item", 33)
CLEAN_DOCS = {n: generate_prose(n, 150) for n in range(40)} | {
    40: f"{generate_prose(40, 110)} {PASSAGE}"
}
LOW_QUALITY_DOCS = {n: f"buy{n} " * 80 for n in range(50, 56)} | {56: None, 57: ""}
DUPLICATE_DOCS = {60: CLEAN_DOCS[1], 61: apply_random_edits(CLEAN_DOCS[2], 0, 1)}
REPEATED_PASSAGE_DOCS = {70: f"{PASSAGE}\n{generate_prose(70, 110)}", 71: PASSAGE}
CONTAMINATED_DOCS = {80: f"{generate_prose(80, 110)} {ITEM}"}
EXPECTED_DOCS = CLEAN_DOCS | {70: generate_prose(70, 110)}


def write_tables(spark, output_dir, **rows_by_table):
    for name, schema in CORPUS_TABLES.items():
        create_dataframe(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    output_dir = tmp_path_factory.mktemp("planted")
    return write_tables(spark, output_dir, documents=rows, benchmark=[(1, ITEM)])


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no-rows"))


def test_packed_sequences_decode_to_expected_documents(spark, planted_dir):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    tokens_by_doc = {}
    for piece in (
        explode_packed_pieces(corpus_pipeline.run(spark, planted_dir))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == EXPECTED_DOCS


def test_each_stage_removes_expected_documents_and_preserves_columns(
    spark, planted_dir
):
    long_text = generate_prose("long", 50_000)
    edge_case_rows = [
        (None, long_text, None, None, len(long_text)),
        (3, CLEAN_DOCS[3], "en", None, len(CLEAN_DOCS[3])),
    ]
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    docs_df = docs_df.union(
        create_dataframe(spark, edge_case_rows, CORPUS_TABLES["documents"])
    )
    docs_df = corpora.add_conflicting_columns(
        docs_df, "keep", "toxic", "n_words", "leaks", "passenger_2"
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_removed_ids in zip(
        cleaning_stages,
        [LOW_QUALITY_DOCS, [*DUPLICATE_DOCS, 3], [71], CONTAMINATED_DOCS],
        strict=True,
    ):
        cleaned_df = truncate_lineage(stage(spark, docs_df, planted_dir))
        assert cleaned_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(cleaned_df.select("doc_id"))
        assert_same_rows(
            removed_df.collect(), [(doc_id,) for doc_id in expected_removed_ids]
        )
        docs_df = cleaned_df
    for row in docs_df.collect():
        assert row.n_chars == len(row.text) and row[5:] == tuple(docs_df.columns[5:])
    first_pieces_df = explode_packed_pieces(
        packing_stage(spark, docs_df, planted_dir)
    ).filter(F.col("start") == 0)
    assert first_pieces_df.count() == len(EXPECTED_DOCS) + 1


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.licence_report,
        queries.repeated_passage_report,
        queries.page_texts,
        queries.packing_report,
        queries.quality_report,
        queries.contamination_report,
        queries.near_duplicate_report,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
