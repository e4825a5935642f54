"""Tests for HTML parsing. All pages are synthetic, and some are intentionally malformed."""

import pytest
from pyspark.sql import functions as F

from domewatch.llm.html_page import Page
from domewatch.llm.main_text import extract_main_text


def extract_article_text(body):
    page = Page(f"<article><p>{body}</p></article>")
    return page.text(page.best_path())


@pytest.mark.parametrize(
    "icon", ["<svg/>", "<svg />", "<svg id='a'/>", '<svg id="a"/>']
)
def test_preserves_text_after_self_closing_tag(icon):
    assert extract_article_text(f"before {icon} after") == "before after"


def test_trailing_slash_in_unquoted_attribute_does_not_close_tag():
    assert (
        extract_article_text("before <button formaction=/buy/>Buy</button> after")
        == "before after"
    )


def test_character_references_may_have_any_number_of_digits():
    assert (
        extract_article_text(f"&#{'0' * 5_000}233; &#{'9' * 5_000}; &#00; &#128512;")
        == "é \ufffd \ufffd 😀"
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    html = F.lit(b"<article><p>caf\xe9 au lait</p></article>").cast("string")
    pages = spark.range(0, 2, numPartitions=1).withColumns(
        {"url": F.lit("a://b/"), "html": html}
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "caf\ufffd au lait"
    ] * 2
