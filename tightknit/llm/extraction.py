"""Extract the main text of web pages using per-host consensus on container paths.

Each page votes for the generalised tag-class path of its highest-scoring container. Pages on the same host share a
template, so the consensus paths locate the article even where single-page scoring fails, such as a short article
next to a long list of unmarked comments. Each page also emits a text hash for every named element (``box``) inside
that container. Elements whose text repeats across different articles are treated as host boilerplate, regardless of
their name. Only the votes are shuffled, with map-side aggregation, so a large host does not become a hot key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import make_text_udf, unused_column_name, workspace
from tightknit.llm.kernels.containers import ScoredPage
from tightknit.llm.urls import url_host
from tightknit.plans.joins import find_hot_keys, lookup, stage_counts, union
from tightknit.plans.staging import SizedFrame, stage

# An element is boilerplate if its text is duplicated in at least this number and share of the articles containing it.
MIN_REPEATS = 3
REPEAT_SHARE = 0.8

_BOX_TYPE = pa.struct({"box": pa.string(), "says": pa.string()})
_PAGE_VOTE_TYPE = pa.struct(
    {"path": pa.string(), "article": pa.string(), "boxes": pa.list_(_BOX_TYPE)}
)


def extract_main_text(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Add the article ``text`` (one line per block) and its length ``n_chars`` to each ``(url, html)`` row.

    Each page uses its host's top-voted path from ``find_consensus_paths`` that contains text on that page, with host
    boilerplate removed. If no path matches or there is no host (e.g. a null url), it falls back to its own best
    container. Null or textless html yields an empty string, and empty input yields no rows. Pages are never
    truncated; time and memory are linear in page length. Duplicate rows each cast a vote and each get their text.
    Existing ``text`` and ``n_chars`` columns are overwritten, and all other columns pass through.
    """
    with workspace(pages.sparkSession) as keep:
        consensus = find_consensus_paths(pages, min_share, min_votes)
        keep(consensus.df)
    temp_names = {
        name: unused_column_name(pages, name) for name in ("host", "paths", "furniture")
    }
    consensus, (host_col, *template_cols) = (
        consensus.renamed(temp_names),
        temp_names.values(),
    )
    hot_hosts = find_hot_keys(consensus.select(host_col, "n_pages"), "n_pages")
    pages_with_host = pages.withColumn(host_col, url_host("url"))
    joined = lookup(
        pages_with_host,
        consensus.select(host_col, *template_cols),
        [host_col],
        "left",
        hot_hosts,
    )
    text = make_text_udf(_extract_text_batch, "string")(
        F.make_valid_utf8("html"), *template_cols
    )
    return (
        joined.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(host_col, *template_cols)
    )


def find_consensus_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> SizedFrame:
    """Return each host's consensus container paths and boilerplate elements as ``(host, n_pages, paths, furniture)``.

    Paths are sorted by descending vote count, then by name. A path or element must be supported by at least
    ``min_votes`` pages and ``min_share`` of the host's pages with text, which keeps both lists short.
    """
    page_votes = stage(_compute_page_votes(pages)).df
    votes = stage(page_votes.groupBy("host", "path").count()).df
    n_votes = F.expr("sum(count) FILTER (WHERE path IS NOT NULL) AS n_votes")
    host_counts = stage_counts(
        votes.groupBy("host").agg(F.sum("count").alias("n_pages"), n_votes), "n_pages"
    )
    hot_hosts = find_hot_keys(host_counts.select("host", "n_pages"), "n_pages")
    votes = lookup(
        union([votes, _find_boilerplate_boxes(page_votes)]),
        host_counts,
        ["host"],
        hot=hot_hosts,
    )
    has_support = (F.col("host") != "") & (
        F.col("count") >= F.greatest(F.lit(min_votes), min_share * F.col("n_votes"))
    )
    ranked = F.sort_array(
        F.collect_list(
            F.when(has_support & F.isnotnull("path"), F.struct(-F.col("count"), "path"))
        )
    )
    boilerplate = F.sort_array(F.collect_list(F.when(has_support, F.col("box")))).alias(
        "furniture"
    )
    return stage_counts(
        votes.groupBy("host", "n_pages").agg(
            ranked["path"].alias("paths"), boilerplate
        ),
        "n_pages",
    )


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return ``(host, path, article, boxes)`` per page, with the article identifier and element texts hashed."""
    vote_udf = make_text_udf(
        _extract_vote_batch,
        "path string, article string, boxes array<struct<box: string, says: string>>",
    )
    return pages.select(
        url_host("url").alias("host"),
        vote_udf(F.make_valid_utf8("html")).alias("ballot"),
    ).selectExpr(
        "host",
        "ballot.path",
        "xxhash64(ballot.article) AS article",
        "transform(ballot.boxes, own -> struct(own.box AS box, xxhash64(own.says) AS says)) AS boxes",
    )


def _find_boilerplate_boxes(page_votes: DataFrame) -> DataFrame:
    """Return ``(host, box, count)``, the page count of each element whose text repeats across articles."""
    box_texts = page_votes.select("host", "article", F.inline("boxes")).groupBy(
        "host", "box", "says"
    )
    box_texts = box_texts.agg(
        F.count("*").alias("n_pages"), F.count_distinct("article").alias("n_articles")
    )
    box_counts = box_texts.groupBy("host", "box").agg(
        F.sum("n_pages").alias("count"),
        F.sum("n_articles").alias("n_articles"),
        F.expr("sum(n_articles) FILTER (WHERE n_articles > 1) AS n_repeats"),
    )
    repeat_threshold = F.greatest(
        F.lit(MIN_REPEATS), REPEAT_SHARE * F.col("n_articles")
    )
    return box_counts.where(F.col("n_repeats") >= repeat_threshold).select(
        "host", "box", "count"
    )


def _extract_vote_batch(htmls: pa.Array) -> pa.Array:
    votes = (
        (page.best_path(), *page.boxes()) for page in map(ScoredPage, htmls.to_pylist())
    )
    return pa.array(
        [(path, article, list(boxes.items())) for path, article, boxes in votes],
        _PAGE_VOTE_TYPE,
    )


def _extract_text_batch(
    htmls: pa.Array, paths: pa.Array, furniture: pa.Array
) -> pa.Array:
    pages = zip(htmls.to_pylist(), paths.to_pylist(), furniture.to_pylist())
    return pa.array(
        [
            ScoredPage(html).text(host_paths or (), boxes or ())
            for html, host_paths, boxes in pages
        ],
        pa.string(),
    )
