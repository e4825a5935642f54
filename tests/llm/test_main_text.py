"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from domewatch.llm import queries
from domewatch.llm.html_page import Page
from domewatch.llm.main_text import MAX_BROADCAST_BYTES, extract_main_text
from domewatch.llm.tables import CORPUS_TABLES
from domewatch.sources.tables import create_dataframe
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_prose

ONE = generate_prose(1, 30)
TWO = generate_prose(2, 40)
NOISE = generate_prose("noise", 200)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
LINKS = "".join(f"<li><a href='/{n}'>{generate_prose(n, 9)}</a>" for n in range(9))

LAYOUTS = {
    "semantic tags": (
        f"<header>{NOISE}</header><main><article>{BODY}</article></main><aside>{NOISE}"
    ),
    "class names": (
        f"<div id=topNav>{NOISE}</div><div class=c>{BODY}</div><div class=comments>{NOISE}"
    ),
    "unnamed menu": (
        f"<div><ul>{LINKS}</ul></div><div>{BODY}<ul>{LINKS}</ul></div><div>Imprint</div>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "no container": f"<title>Site</title><nav>{NOISE}</nav>{BODY}<footer>{NOISE}</footer>",
    "headline in a header": (
        f"<article><header><h1>Title</h1><p>By someone</header>"
        f"<div><p>{ONE}<p>{TWO}</div></article>"
    ),
    "furniture inside": (
        f"<article><h1>Title</h1><p class='ad-slot'>Buy<p>{ONE}<span hidden>no</span></p>"
        f"<form><label>Mail</label></form><div style='display: none'>{NOISE}</div>"
        f"<script>'</p><p>'</script><!-- <p>no</p> --><p>{TWO}</p><section id=comments>{NOISE}"
    ),
    "wrappers": f"<form><div class='sidebar-left'><main>{BODY}</main><p>Imprint</p></div></form>",
    "described": f"<div class='post has-comments tag-social'>{BODY}</div>",
    "sections": f"<div><h1>Title</h1><section>{ONE}</section><section>{TWO}</section></div><p>Bye",
    "cut": f"<div class=ad>{NOISE}</div></span><article>{BODY}<a href='x",
}


def extract_text(markup):
    page = Page(markup)
    return page.text(page.best_path())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_text(LAYOUTS[layout]) == f"Title\n{ONE}\n{TWO}"


def test_handles_block_elements_character_references_and_whitespace():
    markup = """<DIV title="a>b"> 1 &lt;b&gt; <B>t</B>wo\n\t&amp;amp;&#233;&#x1F600; 3 < 4
        <ul><li>a<li> <li>b</ul>c<br/>d<pre> e\n f </pre></DIV>"""
    assert extract_text(markup) == "1 <b> two &amp;é😀 3 < 4\na\nb\nc\nd\ne f"
    assert extract_text(f"<nav>{NOISE}</nav><footer>{NOISE}</footer>") == ""


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<p><b>", "<a b='", "<!--", "<script "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_text("<article>text</article>" + piece * 50_000) == "text"


@pytest.mark.parametrize("broadcast_bytes", [0, MAX_BROADCAST_BYTES])
def test_host_consensus_overrides_per_page_heuristic(spark, broadcast_bytes):
    def make_page(n, article, sidebar):
        return f"<div class='s s-{n}'><p>{article}</p></div><div class='t'><p>{sidebar}</p></div>"

    articles = [generate_prose(n, 10 if n > 2 else 900) for n in range(9)] + [
        generate_prose("long", 500_000)
    ]
    rows = [
        (n, f"https://A.example/{n}", make_page(n, article, NOISE))
        for n, article in enumerate(articles)
    ]
    expected = [(n, article, True) for n, article in enumerate(articles)]
    for n in (20, 21):
        rows.append(
            (n, "https://b.example/", make_page(n, "Menu", generate_prose(n, 50)))
        )
        expected.append((n, generate_prose(n, 50), True))
    rows += [
        rows[5],
        (30, "https://a.example/", f"<main>{ONE}</main>"),
        (None, None, f"<p>{TWO}"),
    ]
    expected += [expected[5], (30, ONE, False), (None, TWO, False)]
    rows += [(31, "https://a.example/", None), (32, "", "")]
    expected += [(31, "", False), (32, "", False)]

    pages = create_dataframe(spark, rows, CORPUS_TABLES["pages"])
    pages = corpora.add_conflicting_columns(pages, "text", "host", "winners")
    actual = extract_main_text(pages, broadcast_bytes).collect()
    assert extract_text(rows[5][2]) == NOISE
    assert_same_rows(
        [(row.page_id, row.text, row.by_consensus) for row in actual], expected
    )
    assert all(
        corpora.has_clashes_intact(row) and row.winners == "winners" for row in actual
    )


def test_query_returns_the_blocks_of_each_article_element(spark, data_dir):
    def extract_expected_text(markup):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    result_df = queries.page_texts(spark, data_dir).select("page_id", "text")
    assert dict(result_df.collect()) == {
        page["page_id"]: extract_expected_text(page["html"]) for page in pages
    }
