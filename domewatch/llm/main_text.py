"""Extract the main text of web pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable: a long notice or comment may outscore a short article.
Each page first votes for its best container path, then is extracted using its host's top paths.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domewatch.llm.arrays import to_struct_array
from domewatch.llm.frames import with_computed_columns, join_lookup, unique_column_name
from domewatch.llm.html_page import Page
from domewatch.llm.urls import url_host
from domewatch.workspace import truncate_lineage

PATHS_PER_HOST = 3
MIN_VOTES = 2
MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_ROW = 64


def extract_main_text(
    pages: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add or replace ``text``, ``container_path`` and ``by_consensus`` from ``url`` and ``html``.

    ``text`` holds the article's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments are removed. A page with no host, or with no text under any of its
    host's top paths, falls back to its own highest-scoring container.

    Null or empty HTML produces empty text. Malformed or truncated markup is parsed on a best-effort
    basis, and long pages are parsed in full. Invalid UTF-8 bytes are replaced with U+FFFD. All rows
    and other columns are preserved.

    The top paths are broadcast if they fit in ``max_broadcast_bytes``, which avoids shuffling the
    pages. Otherwise a salted join distributes the pages of large hosts across tasks.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.StructArray:
        texts, paths, by_consensus = [], [], []
        for markup, top_paths in zip(*batch.to_pydict().values(), strict=True):
            page = Page(markup or "")
            consensus_path = page.first_path(top_paths or ())
            paths.append(consensus_path or page.best_path())
            texts.append(page.text(paths[-1]))
            by_consensus.append(consensus_path is not None)
        return to_struct_array(
            text=texts, container_path=paths, by_consensus=by_consensus
        )

    paths_by_host = truncate_lineage(get_top_paths_by_host(pages))
    row_bytes = F.octet_length(F.concat_ws("", "host", "paths")) + _BYTES_PER_ROW
    can_broadcast = (
        paths_by_host.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= max_broadcast_bytes
    lookup_df = F.broadcast(paths_by_host) if can_broadcast else paths_by_host
    paths_col = unique_column_name(pages, "winners")
    joined_df = join_lookup(
        pages, url_host(F.col("url")), lookup_df, paths_col, spread=not can_broadcast
    )
    schema_ddl = "text string, container_path string, by_consensus boolean"
    return with_computed_columns(
        joined_df,
        extract_batch,
        schema_ddl,
        text=_valid_utf8_html(),
        winners=F.col(paths_col),
    ).drop(paths_col)


def get_top_paths_by_host(pages: DataFrame) -> DataFrame:
    """Return the top ``paths`` for each ``host``, ordered by descending vote count, then by path.

    A path gets one vote per distinct text extracted from the pages that chose it, so neither
    duplicate pages nor a site-wide notice can outvote the articles.
    """

    def compute_votes(batch: pa.RecordBatch) -> pa.StructArray:
        paths, digests = [], []
        for markup in batch["text"].to_pylist():
            page = Page(markup or "")
            paths.append(page.best_path())
            digests.append(xxhash.xxh3_64_digest(page.text(paths[-1]).encode()))
        return to_struct_array(path=paths, digest=digests)

    pages_with_host = pages.select(url_host(F.col("url")).alias("host"), "html").filter(
        "host != ''"
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("n_votes"), "path")
    ranked_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))
    return (
        with_computed_columns(
            pages_with_host,
            compute_votes,
            "path string, digest binary",
            text=_valid_utf8_html(),
        )
        .filter("path != ''")
        .groupBy("host", "path")
        .agg(F.count_distinct("digest").alias("n_votes"))
        .filter(F.col("n_votes") >= MIN_VOTES)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= PATHS_PER_HOST)
        .groupBy("host")
        .agg(ranked_paths["path"].alias("paths"))
    )


def _valid_utf8_html() -> Column:
    """Return the ``html`` column with invalid UTF-8 sequences replaced.

    Spark strings can hold arbitrary bytes, and crawled pages often use other encodings.
    """
    return F.make_valid_utf8("html")
