import pytest

from domewatch.llm import queries, queries_sql
from domewatch.llm.licence_templates import TEMPLATES, Template
from domewatch.llm.licences import scan_licences
from tests.compare import assert_matches_sql
from tests.llm import corpora
from tests.llm.corpora import make_documents, generate_prose

MIT_TEXT = next(
    template.text
    for template in TEMPLATES
    if template.label == "mit" and template.key_phrases
)


def collect_licences(spark, texts, **kwargs):
    docs = make_documents(spark, enumerate(texts), partitions=1)
    return [
        row.licences
        for row in scan_licences(docs, **kwargs).orderBy("doc_id").collect()
    ]


def test_licence_names_match_sql(spark, data_dir):
    report = queries.licence_report(spark, data_dir)
    assert_matches_sql(
        report.drop("labels", "score"), queries_sql.LICENCE_NAMES_SQL, data_dir
    )
    assert {"gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} < {
        row.labels for row in report.collect()
    }


def test_detects_every_template_embedded_in_prose(spark):
    notices = (template.text.upper() for template in TEMPLATES)
    texts = [
        f"{generate_prose(n, 20)}\n{notice} {generate_prose(0, 9)}"
        for n, notice in enumerate(notices)
    ]
    for template, matches in zip(
        TEMPLATES, collect_licences(spark, texts), strict=True
    ):
        assert (template.label, 1.0) in [
            (match.label, match.score) for match in matches
        ]
        assert {match.label for match in matches if not match.is_name} <= {
            template.label
        }


def test_reworded_notices_match_unless_key_phrase_is_missing(spark):
    shifted, reworded, missing_key_phrase, large_gap, key_phrases_only = (
        collect_licences(
            spark,
            [
                MIT_TEXT.replace("to any person", "to any natural or legal person"),
                MIT_TEXT.replace("obtaining", "receiving"),
                MIT_TEXT.replace("free of charge", "charge of free"),
                MIT_TEXT.replace("copy of", f"copy {generate_prose(1, 40)} of"),
                f"Permission is hereby granted, free of charge {'x ' * 20} without restriction",
            ],
        )
    )
    assert shifted == [(0, "mit", False, 1.0)]
    assert [0.75 < match.score < 1 for match in reworded] == [True]
    assert missing_key_phrase == large_gap == key_phrases_only == []


def test_matches_every_name_occurrence_within_document_boundaries(spark):
    texts = ["cc-by CC_BY cc cc by", "x mit", "license", "émit license", "cc", "by"]
    actual = collect_licences(spark, texts)
    assert [[match.word for match in matches] for matches in actual] == [[0, 2, 5]] + [
        []
    ] * 5


def test_handles_null_empty_duplicate_and_large_documents(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "word " * 600_000 + "cc by " * 20_000)]
    docs = corpora.add_conflicting_columns(make_documents(spark, rows), "licences")
    actual = scan_licences(docs).orderBy("doc_id").collect()
    assert [(row.n_words, len(row.licences)) for row in actual] == [(0, 0)] * 3 + [
        (640_000, 20_000)
    ]
    assert all(map(corpora.has_clashes_intact, actual))


def test_key_phrase_must_be_part_of_its_template(spark):
    with pytest.raises(ValueError, match="not in its template"):
        collect_licences(
            spark, [], templates=[Template("own", "some words", ("other words",))]
        )
