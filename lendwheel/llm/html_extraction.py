"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The trees of all pages on a host are merged. Nodes whose layout and text agree across pages are
treated as the site template; nodes that vary are treated as content. The merged tree is a table with
one row per node, built with aggregations, so it scales to any number of pages per host. The node
statistics are then joined back to each page to prune its low-importance branches.
"""

import re
from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.llm.arrays import strings
from lendwheel.llm.frames import (
    left_join_value,
    salted_left_join,
    staged,
    with_struct_fields,
)
from lendwheel.llm.page_pruning import NodeStats, main_text
from lendwheel.llm.page_tree import PageTree, stable_hash
from lendwheel.llm.workers import Columns, make_arrow_udf

_HOST_PATTERN = re.compile(r"(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)")
_OUTLINE_SCHEMA = "nodes array<struct<node: long, style: long, runs: array<struct<run: long, size: int>>>>"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, *, trust_markup: bool = True
) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``, grouping pages by the host of ``url``.

    A branch is pruned if nothing in it reaches ``threshold`` times the page's maximum importance.
    With ``trust_markup``, elements marked up as menus, ads, forms, comments or similar, or located
    outside the declared article, get zero importance. This handles cases that comparing pages
    cannot: single-page hosts, and boilerplate that differs on every page.

    Character references are decoded, and blocks and words are joined by single spaces. A null or
    empty ``html`` produces empty text. A page without a host is treated as its own site. Duplicate
    pages are counted once, so their article is not mistaken for a template.
    """
    outlines_df = staged(_extract_outlines(pages))
    shared_nodes_df = _merge_outlines(outlines_df).filter(F.col("pages") > 1)
    page_nodes_df = outlines_df.select("page", F.explode("nodes.node").alias("node"))
    node_stats = F.collect_set(F.struct("node", *NodeStats._fields)).alias("figures")
    page_stats_df = (
        salted_left_join(page_nodes_df, shared_nodes_df, "node", "page")
        .dropna()
        .groupBy("page")
        .agg(node_stats)
    )

    joined_df, stats_col = left_join_value(pages, _page_key(), staged(page_stats_df))
    extract_batch = partial(
        _extract_main_text_batch, threshold=threshold, trust_markup=trust_markup
    )
    extract_udf = make_arrow_udf(pages.sparkSession, extract_batch, "text string")
    return with_struct_fields(pages, extract_udf("html", "url", stats_col), joined_df)


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Return the merged trees of all hosts, with one row per ``node`` and its ``NodeStats``."""
    return _merge_outlines(staged(_extract_outlines(pages)))


def _page_key() -> Column:
    return F.xxhash64("page_id", "url", "html")


def _extract_outlines(pages: DataFrame) -> DataFrame:
    outline = make_arrow_udf(pages.sparkSession, _build_outline_batch, _OUTLINE_SCHEMA)(
        "html", "url"
    )
    return pages.select(_page_key().alias("page"), outline.nodes.alias("nodes"))


def _merge_outlines(outlines_df: DataFrame) -> DataFrame:
    page_nodes_df = outlines_df.select("nodes").distinct().select(F.inline("nodes"))
    count = F.col("count")
    entropy = F.log(F.sum(count)) - F.sum(count * F.log(count)) / F.sum(count)
    style_stats_df = (
        page_nodes_df.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            entropy.alias("style_entropy"),
        )
    )
    # A text run that appears once on each of n pages has an entropy of log n.
    weight = F.col("size") * count
    content_stats_df = (
        page_nodes_df.select("node", F.inline("runs"))
        .groupBy("node", "run", "size")
        .count()
        .groupBy("node")
        .agg((F.sum(weight * F.log(count)) / F.sum(weight)).alias("content_entropy"))
    )
    return style_stats_df.join(content_stats_df, "node", "left").fillna(
        0.0, "content_entropy"
    )


def _parse_page(html: str, url: str) -> PageTree:
    return PageTree(html, _HOST_PATTERN.match(url.strip().lower())[1] or html)


def _build_outline_batch(htmls: pa.Array, urls: pa.Array) -> Columns:
    return {
        "nodes": [
            _build_outline(page)
            for page in map(_parse_page, strings(htmls), strings(urls))
        ]
    }


def _build_outline(page: PageTree) -> list[tuple]:
    """Return the node id, layout hash and text run hashes and sizes for each branch."""
    runs_by_branch = defaultdict(dict)
    for run in page.runs:
        # Strip digits, since dates and counters make the same template differ between pages.
        if text := run.text.encode().translate(None, b"0123456789").strip():
            runs_by_branch[run.branch][stable_hash(text)] = len(text)
    return [
        (
            branch.node,
            stable_hash(" ".join(branch.layout).encode()),
            list(runs_by_branch[branch].items()),
        )
        for branch in page.branches
    ]


def _extract_main_text_batch(
    htmls: pa.Array,
    urls: pa.Array,
    figures: pa.Array,
    threshold: float,
    trust_markup: bool,
) -> Columns:
    pages = map(_parse_page, strings(htmls), strings(urls))
    page_stats = map(_index_stats_by_node, figures.to_pylist())
    extract_text = partial(main_text, threshold=threshold, trust_markup=trust_markup)
    return {"text": list(map(extract_text, pages, page_stats))}


def _index_stats_by_node(figures: list[dict] | None) -> dict[int, NodeStats]:
    return {stats.pop("node"): NodeStats(**stats) for stats in figures or ()}
