"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into a tree by aggregating on element path. A node's importance
depends on how much its presentation (the sequence of its children) and its content vary. Both are
measured as entropies over the pages that contain the node. Each page is then compared with its
site's tree, and low-importance branches are pruned.

The trees are stored in one table, with a row per node shared by two or more pages of a site. Each
page is joined only with its own nodes and their template blocks (``fixtures``), so row size does not
grow with site size. Pages with the same set of nodes have the same layout fingerprint (``outline``)
and share one lookup row. If there are few enough fingerprints to broadcast, no HTML is shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.markup import Page, digest
from studyloom.llm.pruning import (
    NodeStats,
    block_feature,
    flag_markup_boilerplate,
    select_main_blocks,
)
from studyloom.llm.steps import checkpoint, checkpoint_result, salted_join_totals
from studyloom.llm.words import map_blocks, encode_utf8
from studyloom.operators.skew import salted_lookup_join

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_FEATURES_SCHEMA = (
    "site long, outline long, page long, path long, feature long, chars long"
)
_FINGERPRINTED_SCHEMA = "page_id long, url string, html string, outline long"
_NODE_KEY = ["site", "path"]
# Sentinel feature for elements that directly contain text. Digests are never negative.
_HAS_TEXT = -1


@dataclass(frozen=True)
class StyleTreeSettings:
    """Thresholds for detecting template blocks and pruning noisy branches.

    A block is part of the template if it appears on at least ``min_fixture_pages`` pages and on at
    least ``fixture_share`` of the pages with text at its node. A branch is noise if its importance
    is below ``noise_ratio`` times the article's importance.
    """

    min_fixture_pages: int = 5
    fixture_share: float = 0.8
    noise_ratio: float = 0.6


def extract_main_text(
    pages: DataFrame, settings: StyleTreeSettings = StyleTreeSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, one article block per line.

    The text is empty if ``html`` is null, empty or all boilerplate. Pages without a host are
    filtered by markup alone. Duplicate pages count once in the style tree, but each produces an
    output row.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", _site_key().alias("site")
    )
    trees = checkpoint_result(
        pages.sparkSession, lambda: _build_style_trees(pages, settings)
    )
    fingerprinted = map_blocks(
        pages, _add_layout_fingerprints, _FINGERPRINTED_SCHEMA, "html"
    )
    pages_with_trees = salted_join_totals(
        fingerprinted, trees, "outline", ["page_id", "url"], "left"
    )
    schema = "page_id long, url string, text string"
    return map_blocks(
        pages_with_trees, partial(_extract_text_batch, settings), schema, "html"
    )


def _site_key() -> Column:
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    return F.when(host != "", F.xxhash64(host))


def _build_style_trees(pages: DataFrame, settings: StyleTreeSettings) -> DataFrame:
    """Return the row count, shared nodes and template blocks for each layout fingerprint."""
    pages_with_host = pages.filter(F.isnotnull("site")).select("site", "html")
    page_features = checkpoint(
        map_blocks(pages_with_host, _extract_features, _FEATURES_SCHEMA, "html")
    )
    feature_counts = checkpoint(
        page_features.groupBy(*_NODE_KEY, "feature").agg(
            F.count_distinct("page").alias("holders"), F.max("chars").alias("chars")
        )
    )
    nodes = checkpoint(_compute_node_stats(feature_counts))
    template_blocks = checkpoint(_find_template_blocks(feature_counts, nodes, settings))

    elements = page_features.filter(_is_layout()).select("outline", *_NODE_KEY)
    layout_nodes = salted_lookup_join(
        elements.distinct(), nodes, _NODE_KEY, ["outline"]
    )
    text_blocks = page_features.filter(F.col("chars") > 0).select(
        "outline", "site", "feature"
    )
    layout_templates = salted_lookup_join(
        text_blocks, template_blocks, ["site", "feature"], ["outline"]
    )
    pages_without_host = pages.filter(F.isnull("site")).select(
        F.col("site").alias("outline")
    )
    fingerprints = (
        elements.filter(F.col("path") == 0).select("outline").union(pages_without_host)
    )

    row_counts = fingerprints.groupBy("outline").agg(F.count("*").alias("n_rows"))
    node = F.struct("path", *NodeStats._fields)
    trees = layout_nodes.groupBy("outline").agg(F.collect_list(node).alias("nodes"))
    template_sets = layout_templates.groupBy("outline").agg(
        F.collect_set("feature").alias("fixtures")
    )
    return row_counts.join(trees, "outline", "left").join(
        template_sets, "outline", "left"
    )


def _compute_node_stats(feature_counts: DataFrame) -> DataFrame:
    """Compute layout and content variation for each node shared by multiple pages.

    ``presentation`` is the layout entropy. ``block_spread`` weights blocks by their length.
    """
    page_freq = F.col("holders")
    n_pages = F.col("pages")
    is_layout = _is_layout()
    weight = page_freq * F.col("chars")
    totals = feature_counts.groupBy(*_NODE_KEY).agg(
        F.sum(F.when(is_layout, page_freq)).alias("pages"),
        F.sum(F.when(F.col("feature") == _HAS_TEXT, page_freq).otherwise(0)).alias(
            "text_pages"
        ),
        F.count_if(is_layout).alias("layouts"),
        F.sum(F.when(is_layout, page_freq * F.ln(page_freq))).alias("layout_spread"),
        (F.sum(weight * F.ln(page_freq)) / F.greatest(F.sum(weight), F.lit(1))).alias(
            "block_spread"
        ),
    )
    layout_entropy = 1 - F.col("layout_spread") / n_pages / F.ln(n_pages)
    shared_nodes = totals.filter(n_pages > 1).withColumn("presentation", layout_entropy)
    return shared_nodes.select(*_NODE_KEY, *NodeStats._fields)


def _find_template_blocks(
    feature_counts: DataFrame, nodes: DataFrame, settings: StyleTreeSettings
) -> DataFrame:
    """Return the blocks that appear on most of the pages with text at the same node."""
    page_freq = F.col("holders")
    frequent_blocks = feature_counts.filter(
        (F.col("chars") > 0) & (page_freq >= settings.min_fixture_pages)
    )
    return (
        salted_lookup_join(
            frequent_blocks,
            nodes.select(*_NODE_KEY, "text_pages"),
            _NODE_KEY,
            ["feature"],
        )
        .filter(page_freq >= settings.fixture_share * F.col("text_pages"))
        .select("site", "feature")
    )


def _is_layout() -> Column:
    return (F.col("chars") == 0) & (F.col("feature") != _HAS_TEXT)


def _layout_fingerprint(site: int, page: Page, boilerplate_mask: list[bool]) -> int:
    """Hash the site key and the paths of the page's non-boilerplate elements."""
    paths = (
        element.path
        for element, skip in zip(page.elements, boilerplate_mask, strict=True)
        if not skip
    )
    return digest(f"{site} {sorted(paths)}")


def _add_layout_fingerprints(block: pa.RecordBatch) -> list:
    def fingerprint_html(site: int, html: bytes) -> int:
        page = Page(html.decode(errors="replace"))
        return _layout_fingerprint(site, page, flag_markup_boilerplate(page))

    pages = zip(block["site"].to_pylist(), encode_utf8(block["html"]), strict=True)
    fingerprints = [
        None if site is None else fingerprint_html(site, html) for site, html in pages
    ]
    return [block["page_id"], block["url"], block["html"], fingerprints]


def _extract_features(block: pa.RecordBatch) -> list:
    """Emit a row per text block, plus a ``chars = 0`` row per layout and per element with text."""
    rows = []
    for site, html in zip(
        block["site"].to_pylist(), encode_utf8(block["html"]), strict=True
    ):
        page = Page(html.decode(errors="replace"))
        boilerplate_mask = flag_markup_boilerplate(page)
        text_blocks = [
            text_block
            for text_block in page.blocks
            if not boilerplate_mask[text_block.element]
        ]
        content_hash = digest("\n".join(text_block.text for text_block in text_blocks))
        page_key = site, _layout_fingerprint(site, page, boilerplate_mask), content_hash
        rows += [
            (*page_key, element.path, digest("<".join(element.layout)), 0)
            for element, skip in zip(page.elements, boilerplate_mask, strict=True)
            if not skip
        ]
        paths = [page.elements[text_block.element].path for text_block in text_blocks]
        rows += [(*page_key, path, _HAS_TEXT, 0) for path in set(paths)]
        for path, text_block in zip(paths, text_blocks, strict=True):
            rows.append(
                (*page_key, path, block_feature(page, text_block), len(text_block.text))
            )
    return list(np.array(rows, np.int64).T)


def _extract_text_batch(settings: StyleTreeSettings, block: pa.RecordBatch) -> list:
    texts = []
    tree_columns = block["nodes"].to_pylist(), block["fixtures"].to_pylist()
    for html, nodes, template_blocks in zip(
        encode_utf8(block["html"]), *tree_columns, strict=True
    ):
        page = Page(html.decode(errors="replace"))
        tree = {node.pop("path"): NodeStats(**node) for node in nodes or []}
        main_blocks = select_main_blocks(
            page, tree, set(template_blocks or []), settings.noise_ratio
        )
        texts.append("\n".join(text_block.text for text_block in main_blocks))
    return [block["page_id"], block["url"], texts]
