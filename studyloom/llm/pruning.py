"""Prune low-importance subtrees from a page using its site's style tree.

Entropy cannot distinguish rotating ads or user comments from an article, since they vary just as
much. Subtrees that are marked up as boilerplate or have high link density are therefore also pruned.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Set
from math import log
from typing import NamedTuple

from studyloom.llm.markup import Block, Element, Page, digest

# Per-layout decay of the weight of a node's children relative to its own presentation score.
_ATTENUATION = 0.9
_MAX_LINK_DENSITY = 0.6


class NodeStats(NamedTuple):
    """Statistics for a style tree node. The defaults describe a node that occurs on only one page.

    ``text_pages`` counts how many of its ``pages`` have text directly in the node.
    ``block_spread`` is the mean log page frequency of its blocks.
    """

    pages: int = 1
    text_pages: int = 1
    layouts: int = 1
    presentation: float = 1.0
    block_spread: float = 0.0

    def content(self, template_pages: int = 1) -> float:
        """Return the content score: one minus the mean entropy of the node's blocks across pages.

        Entropy is normalized by the page counts of both the template and the node, since a
        quotation shared by two of many articles does not indicate boilerplate.
        """
        scale = log(self.pages * max(self.pages, template_pages)) / 2
        return 1 - self.block_spread / scale if scale else 1.0


def block_feature(page: Page, block: Block) -> int:
    """Hash a block's text and node path, ignoring digits (dates, counts) in mostly textual blocks."""
    normalized = (
        block.text.encode(errors="replace").translate(None, b"0123456789").decode()
    )
    is_mostly_text = 2 * len(normalized) > len(block.text)
    return digest(
        normalized if is_mostly_text else block.text,
        page.elements[block.element].path + 1,
    )


def flag_markup_boilerplate(page: Page) -> list[bool]:
    """Flag elements that are marked up as boilerplate, along with their descendants.

    The markup is ignored for a wrapper that contains the headline and more text than would remain
    (such as a form around the whole page), and for a header containing an article's own headline.
    """
    char_counts = _sum_subtrees(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    headlines = [block.element for block in page.blocks if block.tag == "h1"]
    main_elements = [
        idx
        for idx, element in enumerate(page.elements)
        if element.tag in ("main", "article")
    ]
    headline_counts = _sum_subtrees(
        page, ((idx, 1) for idx in headlines or main_elements[:1])
    )
    is_flagged = _propagate_to_descendants(
        page, [element.furniture for element in page.elements]
    )
    remaining_chars = sum(
        len(block.text) for block in page.blocks if not is_flagged[block.element]
    )
    in_article = _propagate_to_descendants(
        page, [element.tag == "article" for element in page.elements]
    )

    def is_boilerplate(idx: int, element: Element) -> bool:
        is_wrapper = char_counts[idx] > remaining_chars and element.tag not in (
            "header",
            "nav",
            "aside",
            "footer",
        )
        return element.furniture and not (
            headline_counts[idx] and (is_wrapper or in_article[idx])
        )

    return _propagate_to_descendants(
        page, [is_boilerplate(*item) for item in enumerate(page.elements)]
    )


def select_main_blocks(
    page: Page,
    tree: Mapping[int, NodeStats],
    boilerplate_features: Set[int],
    noise_ratio: float,
) -> list[Block]:
    """Return the article's blocks: the subtree around the top-scoring text, with noise removed."""
    is_boilerplate = flag_markup_boilerplate(page)
    blocks = [block for block in page.blocks if not is_boilerplate[block.element]]
    regions = _find_semantic_regions(page, is_boilerplate)
    if any(regions[block.element] for block in blocks):
        blocks = [block for block in blocks if regions[block.element]]
    nodes = [tree.get(element.path, NodeStats()) for element in page.elements]

    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) - block.linked
    if not any(non_link_chars.values()):
        return []
    template_pages = _count_template_pages(page, nodes, non_link_chars)
    scores = [node.content(template_pages) for node in nodes]
    top_idx = _find_top_scoring_element(non_link_chars, scores)
    is_noise = _flag_noisy_branches(
        page, blocks, nodes, scores, top_idx, noise_ratio * scores[top_idx]
    )
    blocks = [block for block in blocks if not is_noise[block.element]]
    article_root = regions[top_idx] or _find_article_root(page, blocks, top_idx)
    in_article = _propagate_to_descendants(
        page, [idx == article_root for idx in range(len(nodes))]
    )
    blocks = [block for block in blocks if in_article[block.element]]
    if not boilerplate_features:
        return blocks
    return [
        block
        for block in blocks
        if block_feature(page, block) not in boilerplate_features
    ] or blocks


def _find_top_scoring_element(
    char_counts: Mapping[int, int], scores: list[float]
) -> int:
    """Return the index of the element with the most text, weighted by content score."""
    return max(
        char_counts, key=lambda idx: char_counts[idx] * max(scores[idx], 1e-3) ** 2
    )


def _count_template_pages(
    page: Page, nodes: list[NodeStats], char_counts: Mapping[int, int]
) -> int:
    """Count the pages with text at this page's top-scoring element or an ancestor that has text.

    Pages that use the site's other templates are excluded, regardless of their number. If no other
    page has text there, fall back to the page count of the nearest shared ancestor.
    """
    ancestors = _get_ancestors(
        page, _find_top_scoring_element(char_counts, [node.content() for node in nodes])
    )
    max_text_pages = max(
        nodes[idx].text_pages for idx in ancestors if idx in char_counts
    )
    if max_text_pages > 1:
        return max_text_pages
    return next((nodes[idx].pages for idx in ancestors if nodes[idx].pages > 1), 1)


def _flag_noisy_branches(
    page: Page,
    blocks: list[Block],
    nodes: list[NodeStats],
    scores: list[float],
    top_idx: int,
    threshold: float,
) -> list[bool]:
    """Flag elements whose text should be pruned, based on their own or an ancestor's importance."""
    char_counts = _sum_subtrees(
        page, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _sum_subtrees(
        page, ((block.element, block.linked) for block in blocks)
    )
    weighted_chars = [0.0] * len(nodes)
    for block in blocks:
        weighted_chars[block.element] += len(block.text) * scores[block.element]

    is_noise = [False] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        element = page.elements[idx]
        child_weight = _ATTENUATION ** nodes[idx].layouts
        importance = weighted_chars[idx] / max(char_counts[idx], 1)
        if element.layout:
            importance = (1 - child_weight) * nodes[
                idx
            ].presentation + child_weight * importance
        is_menu = link_chars[idx] > _MAX_LINK_DENSITY * char_counts[
            idx
        ] and element.tag not in ("h1", "td")
        is_noise[idx] = importance < threshold or is_menu
        weighted_chars[element.parent] += importance * char_counts[idx]

    for idx in _get_ancestors(page, top_idx):
        is_noise[idx] = False
    is_pruned = _propagate_to_descendants(page, is_noise)
    return [
        is_pruned[idx] or (idx != top_idx and scores[idx] < threshold)
        for idx in range(len(nodes))
    ]


def _find_semantic_regions(page: Page, is_boilerplate: list[bool]) -> list[int]:
    """Return each element's outermost enclosing ``article``, or ``main`` if the page has none."""
    tags = {
        element.tag
        for element, excluded in zip(page.elements, is_boilerplate, strict=True)
        if not excluded
    }
    region_tag = "article" if "article" in tags else "main"
    regions = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        regions.append(
            regions[element.parent] or (idx if element.tag == region_tag else 0)
        )
    return regions


def _find_article_root(page: Page, blocks: list[Block], top_idx: int) -> int:
    """Find the lowest common ancestor of the top element, similar siblings and preceding headline."""
    element = page.elements[top_idx]
    first_block_idx = next(
        idx for idx, block in enumerate(blocks) if block.element == top_idx
    )
    headlines = [
        block.element for block in blocks[: first_block_idx + 1] if block.tag == "h1"
    ]
    if element.parent is None or top_idx in headlines:
        return top_idx
    has_similar_siblings = (
        element.label != element.tag
        and page.elements[element.parent].layout.count(element.label) > 1
    )
    container_idx = (
        top_idx
        if element.tag in ("div", "td") and not has_similar_siblings
        else element.parent
    )
    headline_ancestors = set(
        _get_ancestors(page, headlines[-1] if headlines else container_idx)
    )
    return next(
        idx for idx in _get_ancestors(page, container_idx) if idx in headline_ancestors
    )


def _get_ancestors(page: Page, element_idx: int) -> list[int]:
    ancestors = [element_idx]
    while ancestors[-1]:
        ancestors.append(page.elements[ancestors[-1]].parent)
    return ancestors


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    propagated = flags[:1]
    for idx, element in enumerate(page.elements[1:], 1):
        propagated.append(flags[idx] or propagated[element.parent])
    return propagated


def _sum_subtrees(page: Page, values: Iterable[tuple[int, int]]) -> list[int]:
    """Sum the given values over each element and its descendants."""
    totals = [0] * len(page.elements)
    for element_idx, value in values:
        totals[element_idx] += value
    for idx in range(len(totals) - 1, 0, -1):
        totals[page.elements[idx].parent] += totals[idx]
    return totals
