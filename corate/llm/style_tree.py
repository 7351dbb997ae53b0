"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host share a template, so their DOM trees match on boilerplate and differ on
content. This variation is measured by the entropy of each node's style (how it presents its
children) and of its text. Low-importance branches are then pruned from each page.

A site's tree is built by aggregation as a table with one row per node, so hosts of any size are
distributed across the cluster. Pages with the same nodes share a *layout*, which is pruned once.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.scalars import aliased_columns
from corate.llm.batches import Columns, map_batches
from corate.llm.dom import Page, digest
from corate.plans.scratch import materialize, scratch_scope
from corate.plans.skew import size_aware_join

# A node with n > 1 styles derives a fraction ATTENUATION ** n of its importance from its children.
ATTENUATION = 0.9
# Weight, in pages, of the prior that every node is important. Observed pages quickly outweigh it.
PRIOR_PAGES = 0.5
# Importance multiplier for nodes outside the article, on pages with article markup.
OUTSIDE_ARTICLE_WEIGHT = 0.4

_HOST = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_TREES_SCHEMA = (
    "layout bigint, nodes array<struct<key: bigint, parent: int, in_article: boolean, "
    "style: bigint>>, features array<struct<key: bigint, block: bigint, chars: bigint, "
    "link_chars: bigint>>"
)
_BLOCKS_SCHEMA = (
    "page_id bigint, url string, layout bigint, owners array<int>, blocks array<string>"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return (page_id, url, text, n_chars) with the main text of each (page_id, url, html) row.

    A branch is pruned if its importance is below ``threshold`` times that of the page's main
    content node, the one with the most important text. Scripts, styles, and elements marked as a
    menu, advert, form or comment are always excluded: entropy cannot distinguish reader comments
    from the article, and gives no signal for single-page hosts. Text blocks are decoded, trimmed
    and joined with newlines.

    Null or empty HTML yields empty text. Malformed and very long pages are parsed in full. Pages
    whose URL has no host are grouped as one site. Every input row produces an output row,
    regardless of its id and including duplicates. Other columns are ignored, and empty input
    returns no rows.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)).alias("site"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    with scratch_scope(pages.sparkSession) as materialize_result:
        page_trees = materialize(map_batches(pages, _extract_trees, _TREES_SCHEMA))
        content_masks = materialize_result(
            _prune_layouts(page_trees, build_style_tree(page_trees), threshold)
        )
    blocks = map_batches(pages, _extract_blocks, _BLOCKS_SCHEMA)
    text = F.array_join(F.expr("filter(blocks, (block, i) -> kept[owners[i]])"), "\n")
    return (
        size_aware_join(
            blocks, content_masks, "layout", width="size(kept)", frequency="n_pages"
        )
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def build_style_tree(page_trees: DataFrame) -> DataFrame:
    """Aggregate page trees into a site style tree with one row per node ``key``.

    ``presentation`` is the entropy of the node's styles across its pages, from 0 to 1. ``content``
    is 1 minus the length-weighted mean entropy of its distinct text blocks across pages, scaled by
    the fraction of text outside links. ``chars`` is the mean length of its direct text per page.
    """

    def smoothed_diversity_sql(mean_log_count: str, n_pages: str) -> str:
        evidence_weight = f"({n_pages} - 1) / ({n_pages} - 1 + {PRIOR_PAGES}D)"
        return f"(1 - IF({n_pages} > 1, {mean_log_count} / ln({n_pages}) * {evidence_weight}, 0))"

    presentation_aggs = {
        "n_visits": "sum(count)",
        "n_styles": "count(*)",
        "presentation": smoothed_diversity_sql(
            "sum(count * ln(count)) / sum(count)", "sum(count)"
        ),
    }
    style_counts = (
        page_trees.selectExpr("inline(nodes)").groupBy("key", "style").count()
    )

    # A feature with a null block represents all of the node's text on a page.
    block_aggs = {"n": "count(*)", "chars": "sum(chars)", "links": "sum(link_chars)"}
    block_stats = (
        page_trees.selectExpr("inline(features)")
        .groupBy("key", "block")
        .agg(*aliased_columns(block_aggs))
    )
    diversity = smoothed_diversity_sql(
        "sum(chars / n * ln(n)) / sum(chars / n)", "max(n)"
    )
    content_aggs = {
        "content": f"{diversity} * (1 - sum(links) / sum(chars))",
        "all_chars": "sum(chars)",
    }
    return (
        style_counts.groupBy("key")
        .agg(*aliased_columns(presentation_aggs))
        .join(
            block_stats.groupBy("key").agg(*aliased_columns(content_aggs)),
            "key",
            "left",
        )
        .selectExpr(
            "key",
            "n_visits",
            "n_styles",
            "round(presentation, 9) AS presentation",
            "round(coalesce(content, 0), 9) AS content",
            "coalesce(all_chars, 0) / n_visits AS chars",
        )
    )


def compute_content_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep the direct text of each node in a layout.

    ``nodes`` must list parents before children and include the ``build_style_tree`` statistics.
    """
    has_article = any(node["in_article"] and node["chars"] for node in nodes)
    weights = [
        OUTSIDE_ARTICLE_WEIGHT if has_article and not node["in_article"] else 1
        for node in nodes
    ]
    text_scores = [weight * node["content"] for weight, node in zip(weights, nodes)]
    chars = [node["chars"] for node in nodes]
    weighted_chars = [score * length for score, length in zip(text_scores, chars)]
    # Weight diversity more than length so that a long template does not outrank a short article.
    main_index = max(
        range(len(nodes)), key=lambda i: weighted_chars[i] * nodes[i]["content"] ** 2
    )
    main_path = {main_index}
    branch_scores = [0.0] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        child_weight = ATTENUATION ** node["n_styles"] if node["n_styles"] > 1 else 1
        subtree_mean = weighted_chars[i] / chars[i] if chars[i] else 0
        branch_scores[i] = max(
            text_scores[i],
            (1 - child_weight) * weights[i] * node["presentation"]
            + child_weight * subtree_mean,
        )
        if i:
            chars[node["parent"]] += chars[i]
            weighted_chars[node["parent"]] += branch_scores[i] * chars[i]
            if i in main_path:
                main_path.add(node["parent"])

    min_score = threshold * text_scores[main_index]
    branch_mask = []
    for i, node in enumerate(nodes):
        branch_mask.append(
            i in main_path
            or branch_mask[node["parent"]]
            and branch_scores[i] >= min_score
        )
    return [
        is_retained and score >= min_score > 0
        for is_retained, score in zip(branch_mask, text_scores)
    ]


def _prune_layouts(
    page_trees: DataFrame, style_tree: DataFrame, threshold: float
) -> DataFrame:
    layouts = page_trees.groupBy("layout").agg(
        *aliased_columns({"nodes": "first(nodes)", "n_pages": "count(*)"})
    )
    nodes = layouts.selectExpr(
        "layout", "n_pages", "posexplode(nodes) AS (place, node)"
    )
    fields = [
        "place",
        "parent",
        "in_article",
        "n_styles",
        "presentation",
        "content",
        "chars",
    ]
    scored_layouts = (
        size_aware_join(
            nodes.select("*", "node.*"), style_tree, "key", frequency="n_visits"
        )
        .groupBy("layout", "n_pages")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("nodes"))
    )

    def prune_batch(batch: pa.RecordBatch) -> Columns:
        masks = [
            compute_content_mask(layout, threshold)
            for layout in batch["nodes"].to_pylist()
        ]
        return {"layout": batch["layout"], "n_pages": batch["n_pages"], "kept": masks}

    return map_batches(
        scored_layouts,
        prune_batch,
        "layout bigint, n_pages bigint, kept array<boolean>",
    )


def _parse_pages(batch: pa.RecordBatch) -> list[Page]:
    return list(map(Page, batch["site"].to_pylist(), batch["html"].to_pylist()))


def _hash_layout(page: Page) -> int:
    return digest(str([(node.key, node.in_article) for node in page.nodes]))


def _extract_features(page: Page) -> list[tuple]:
    chars, link_chars = Counter(), Counter()
    for node_index, text, n_link_chars in page.blocks:
        feature = page.nodes[node_index].key, digest(text)
        chars[feature] += len(text)
        link_chars[feature] += n_link_chars
        chars[page.nodes[node_index].key, None] = 0
    return [
        (*feature, length, link_chars[feature]) for feature, length in chars.items()
    ]


def _extract_trees(batch: pa.RecordBatch) -> Columns:
    pages = _parse_pages(batch)
    return {
        "layout": list(map(_hash_layout, pages)),
        "nodes": [page.nodes for page in pages],
        "features": list(map(_extract_features, pages)),
    }


def _extract_blocks(batch: pa.RecordBatch) -> Columns:
    pages = _parse_pages(batch)
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "layout": list(map(_hash_layout, pages)),
        "owners": [[block.node for block in page.blocks] for page in pages],
        "blocks": [[block.text for block in page.blocks] for page in pages],
    }
