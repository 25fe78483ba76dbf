"""Prune a page to its main text using the site style tree's statistics for its branches."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from lendwheel.llm.page_tree import BREAK, Branch, PageTree

# Weight of a branch's content in its importance score when the branch has a single style.
_ATTENUATION = 0.9


class NodeStats(NamedTuple):
    """Statistics for a site style tree node. Entropies are in nats, and 0 for a node seen once.

    ``style_entropy`` is the entropy of the node's child layouts. ``content_entropy`` is the mean
    entropy of the distribution of each of its own text runs across the site's pages.
    """

    pages: int = 1
    styles: int = 1
    style_entropy: float = 0.0
    content_entropy: float = 0.0


def main_text(
    page: PageTree, tree: Mapping[int, NodeStats], threshold: float, trust_markup: bool
) -> str:
    """Return the text of branches whose importance is at least ``threshold`` times the maximum."""
    plain_chars, link_chars = Counter(), Counter()
    for run in page.runs:
        (link_chars if run.linked else plain_chars)[run.branch] += len(run.text.strip())

    branches = (
        _filter_by_semantic_markup(page.branches, plain_chars)
        if trust_markup
        else page.branches
    )
    num_site_pages = tree.get(page.branches[0].node, NodeStats()).pages
    max_importance = _compute_max_importance(
        branches, tree, num_site_pages, plain_chars, link_chars
    )
    cutoff = threshold * max_importance[branches[0]]
    branches = _get_subtree(
        branches[0], (branch for branch in branches if max_importance[branch] >= cutoff)
    )
    if trust_markup and not branches[0].markup.label.startswith("article"):
        branches = _get_subtree(_find_article_root(branches, plain_chars), branches)

    content_branches = set(branches)
    text = "".join(
        run.text for run in page.runs if run is BREAK or run.branch in content_branches
    )
    return " ".join(text.split())


def _compute_max_importance(
    branches: list[Branch],
    tree: Mapping[int, NodeStats],
    num_site_pages: int,
    plain_chars: Counter[Branch],
    link_chars: Counter[Branch],
) -> Counter[Branch]:
    """Return the maximum importance, from 0 to 1, within each branch's subtree.

    Text scores higher the fewer pages it appears on, and anchor text scores zero. A branch's
    composite importance is a weighted average of its style diversity and its content's importance.
    """
    max_entropy = math.log(max(num_site_pages, 2))
    sizes = _totals(branches, plain_chars + link_chars)
    child_scores = Counter()
    max_importance = Counter()
    for branch in filter(sizes.get, reversed(branches)):
        stats = tree.get(branch.node, NodeStats())
        own_score = plain_chars[branch] * max(
            1 - stats.content_entropy / max_entropy, 0
        )
        content = own_score / max(plain_chars[branch] + link_chars[branch], 1)
        weight = _ATTENUATION**stats.styles
        presentation = stats.style_entropy / max_entropy
        composite = (1 - weight) * presentation + weight * (
            own_score + child_scores[branch]
        ) / sizes[branch]
        max_importance[branch] = round(
            max(max_importance[branch], content, composite), 9
        )
        child_scores[branch.parent] += composite * sizes[branch]
        max_importance[branch.parent] = max(
            max_importance[branch.parent], max_importance[branch]
        )
    return max_importance


def _filter_by_semantic_markup(
    branches: list[Branch], plain_chars: Counter[Branch]
) -> list[Branch]:
    """Drop branches marked as boilerplate, and keep only the article if the page declares one."""
    root, sizes, title_counts = (
        branches[0],
        _totals(branches, plain_chars),
        _count_titles(branches),
    )

    def is_boilerplate(branch: Branch) -> bool:
        text_fraction = sizes[branch] / max(sizes[root], 1)
        is_page_wrapper = (
            text_fraction > 0.5
            if title_counts[branch]
            else text_fraction > 0.9 and not title_counts[root]
        )
        return branch.markup.furniture or (
            branch.markup.suspect and not is_page_wrapper
        )

    branches = _get_subtree(
        root, (branch for branch in branches if not is_boilerplate(branch))
    )
    sizes, title_counts = _totals(branches, plain_chars), _count_titles(branches)
    articles = [
        branch
        for branch in branches
        if branch.markup.article and (title_counts[branch] or not title_counts[root])
    ]
    # For nested article elements, such as <article> inside <main>, use the innermost one.
    article_counts = _totals(branches, Counter(articles))
    innermost = [branch for branch in articles if article_counts[branch] == 1]
    largest = max(innermost, key=sizes.__getitem__, default=root)
    is_main_article = title_counts[largest] or 3 * sizes[largest] >= sizes[root]
    return _get_subtree(largest if is_main_article else root, branches)


def _find_article_root(branches: list[Branch], plain_chars: Counter[Branch]) -> Branch:
    """Return the smallest branch with the title, the longest text and no similar sibling.

    A similar sibling is treated as a continuation of the article. This step excludes user comments,
    which are as page-specific as the article itself. If the page has no title, the branch must
    contain more than two thirds of all text.
    """
    root = branches[0]
    sizes = _totals(branches, plain_chars)
    title_counts = _count_titles(branches)

    def get_sibling_key(branch: Branch) -> tuple:
        return (
            branch.parent,
            branch.markup.label,
            2 * plain_chars[branch] > sizes[branch],
        )

    def contains_full_article(branch: Branch) -> bool:
        is_complete = (
            title_counts[branch]
            if title_counts[root]
            else 3 * sizes[branch] > 2 * sizes[root]
        )
        return branch is root or (
            is_complete and sibling_counts[get_sibling_key(branch)] == 1
        )

    sibling_counts = Counter(map(get_sibling_key, branches))
    candidate = max(branches, key=plain_chars.__getitem__)
    while not contains_full_article(candidate):
        candidate = candidate.parent
    return candidate


def _get_subtree(root: Branch, candidates: Iterable[Branch]) -> list[Branch]:
    """Return ``root`` and its descendants that are reachable through ``candidates`` only."""
    reachable = {root: None}
    for branch in candidates:
        if branch.parent in reachable:
            reachable[branch] = None
    return list(reachable)


def _count_titles(branches: list[Branch]) -> Counter[Branch]:
    return _totals(branches, Counter(branch for branch in branches if branch.has_title))


def _totals(branches: list[Branch], counts: Counter[Branch]) -> Counter[Branch]:
    totals = counts.copy()
    for branch in reversed(branches[1:]):
        totals[branch.parent] += totals[branch]
    return totals
