"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, KDD 2003).

Elements with the same host and DOM path map to one node. A node is important if its text and layout
vary across pages; otherwise it is part of the site template. The tree is a table built by
aggregation, so no task has to hold all of a site's pages.

Entropy is uninformative for single-page sites and misclassifies reader comments and rotating ads as
content, so a second step removes any remaining boilerplate identified by the markup. The tree never
removes plain prose marked up as an article, regardless of how many pages repeat it.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from pledgebook.llm.dom import PROSE_TAGS, Page, Role
from pledgebook.llm.tasks import Batches, rebatch_by_size, map_batches, to_utf8_bytes
from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize

MIN_IMPORTANCE = 0.5
# A subtree with at least this fraction of its site's informative text is never removed.
ESSENTIAL_SHARE = 0.2
# For a node with n layouts, content has weight ATTENUATION ** n and presentation has the remainder.
ATTENUATION = 0.9
# Stored paths keep at most this many nodes from each end. Node ids still hash the full path.
PATH_END_LENGTH = 64

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_NUMBER = re.compile(r"(?<=[^\W\d] )[0-9][0-9.,:/-]*")
_SHORT_BLOCK_LENGTH = 120
_PARSED_PAGE_SCHEMA = (
    "site long, layout long, nodes array<struct<node: long, style: long, path: array<long>>>,"
    " blocks array<struct<node: long, feature: long, chars: int, role: int, text: string>>"
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, with ``page_id``, ``url``, ``n_chars``.

    The text contains the page's remaining blocks in order, one per line. HTML is not truncated, and
    null or empty HTML yields empty text. Pages without a host are not compared with other pages. If
    all of a site's pages are alike, no template can be detected and only boilerplate identified by
    the markup is removed. Duplicate rows are preserved, ids may be null, and other columns are
    dropped.

    ``template_chars`` counts the characters removed by the style tree, and ``furniture_chars``
    counts those removed only by the markup check.
    """
    parsed = materialize(parse_pages(pages), compression="zstd")
    is_noise = (F.col("importance") < min_importance) & (
        F.col("share") < ESSENTIAL_SHARE
    )
    noise_nodes = (
        build_style_tree(parsed).filter(is_noise).select(F.col("node").alias("branch"))
    )

    # Pages with the same nodes are pruned identically, so aggregate the removed nodes per layout.
    layouts = parsed.select("layout", F.inline("nodes")).drop("style").distinct()
    removed_nodes = (
        layouts.select("layout", "node", F.explode("path").alias("branch"))
        .join(materialize(noise_nodes), "branch", "semi")
        .groupBy("layout")
        .agg(F.collect_set("node").alias("removed"))
    )
    keep_sql = f"block.role = {Role.ARTICLE} OR array_contains(removed, block.node) IS NOT TRUE"
    pruned = F.expr(f"filter(blocks, block -> {keep_sql})")
    content_blocks = F.filter(
        pruned, lambda block: block["role"] != int(Role.FURNITURE)
    )
    text = F.array_join(content_blocks["text"], "\n")
    return lookup_join(
        parsed, materialize(removed_nodes), ["layout"], "page_id"
    ).select(
        *("page_id", "url", text.alias("text")),
        F.length(text).cast("long").alias("n_chars"),
        (_count_chars(F.col("blocks")) - _count_chars(pruned)).alias("template_chars"),
        (_count_chars(pruned) - _count_chars(content_blocks)).alias("furniture_chars"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its style tree ``nodes`` and their text ``blocks``."""
    host = F.regexp_extract(F.lower("url"), _HOST, 1).alias("host")
    rows = pages.select("page_id", "url", host, to_utf8_bytes("html"))
    parsed_schema = StructType.fromDDL(_PARSED_PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "html"):
            parsed_rows = map(
                _parse_page, batch["host"].to_pylist(), batch["html"].to_pylist()
            )
            columns = pa.record_batch(
                list(zip(*parsed_rows)), schema=arrow_schema
            ).columns
            names = ["page_id", "url", *arrow_schema.names]
            yield pa.record_batch([batch["page_id"], batch["url"], *columns], names)

    return map_batches(
        rows, parse_batches, StructType([*rows.schema[:2], *parsed_schema])
    )


def build_style_tree(parsed: DataFrame) -> DataFrame:
    """Return the ``site`` and importance metrics of each ``node`` whose subtree contains text.

    ``content`` is 1 minus a text's entropy across the site's pages, averaged over the subtree's
    characters. ``presentation`` is the entropy of the node's layouts. Both are 1 for a single page.
    ``importance`` is their weighted average, floored at ``content`` so that a fixed layout never
    penalises varied content. ``share`` is the subtree's fraction of the site's informative text, or
    null if the site has none.
    """
    page_nodes = parsed.select("site", F.inline("nodes"))
    style_counts = page_nodes.groupBy("site", "node", "path", "style").count()
    nodes = materialize(
        style_counts.groupBy("site", "node", "path").agg(
            F.sum("count").alias("pages"),
            F.count("style").alias("styles"),
            F.expr("sum(count * ln(count)) / sum(count)").alias("style_spread"),
        )
    )
    # Text that appears on n of m pages has entropy ln(n) / ln(m). `spread` is the numerator, ln(n).
    node_text_stats = (
        parsed.select(
            F.inline(F.arrays_zip("blocks.node", "blocks.feature", "blocks.chars"))
        )
        .filter("chars > 0")
        .groupBy("node", "feature")
        .agg(F.sum("chars").alias("chars"), F.ln(F.count("*")).alias("spread"))
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"), F.expr("sum(chars * spread)").alias("spread")
        )
    )
    subtree_text_stats = (
        node_text_stats.join(nodes, "node")
        .select(F.explode("path").alias("node"), "chars", "spread")
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            F.expr("sum(spread) / sum(chars)").alias("spread"),
        )
    )
    subtrees = materialize(nodes.drop("path").join(subtree_text_stats, "node"))

    def diversity_sql(spread_col: str, pages_col: str) -> str:
        return f"round(1 - coalesce(try_divide({spread_col}, ln({pages_col})), 0), 9)"

    sites = subtrees.filter("node = site").selectExpr(
        "site",
        "pages AS site_pages",
        f"chars * {diversity_sql('spread', 'pages')} AS informative",
    )
    metrics = lookup_join(subtrees, sites, ["site"], "node").selectExpr(
        "*",
        f"{diversity_sql('spread', 'site_pages')} AS content",
        f"{diversity_sql('style_spread', 'pages')} AS presentation",
        f"pow({ATTENUATION}, styles) AS weight",
    )
    return metrics.selectExpr(
        *("site", "node", "pages", "styles", "content", "presentation"),
        "greatest(content, weight * content + (1 - weight) * presentation) AS importance",
        "try_divide(chars * content, informative) AS share",
    )


def _count_chars(blocks: Column) -> Column:
    return F.aggregate(
        blocks["text"], F.lit(0).cast("long"), lambda n, text: n + F.length(text)
    )


def _hash_text(text: str | bytes, seed: int = 0) -> int:
    return (
        xxh3_64_intdigest(text.encode() if isinstance(text, str) else text, seed) >> 1
    )


def _extend_path(path: tuple[int, ...], segment: str) -> tuple[int, ...]:
    extended = (*path, _hash_text(segment, path[-1]))
    return (
        extended
        if len(extended) <= 2 * PATH_END_LENGTH
        else extended[:PATH_END_LENGTH] + extended[-PATH_END_LENGTH:]
    )


def _parse_page(host: str | None, html: bytes) -> tuple:
    """Return a ``_PARSED_PAGE_SCHEMA`` row. Text repeated in a node counts once in ``chars``."""
    page = Page(html.decode(errors="replace"))
    site = _hash_text(host or html)
    paths, nodes = {page.elements[0]: (site,)}, {}
    for element in page.elements:
        path, style = paths[element], None
        if element.children:
            label_counts: Counter[str] = Counter()
            for child in element.children:
                label_counts[child.label] += child.tag not in PROSE_TAGS
                paths[child] = _extend_path(
                    path, f"{child.label} {label_counts[child.label]}"
                )
            label_runs = groupby(child.label for child in element.children)
            style = _hash_text("/".join(label for label, _ in label_runs))
        nodes.setdefault(path[-1], (path[-1], style, path))

    blocks = []
    seen_features = set()
    roles = page.roles()
    for element, text in page.blocks:
        path = paths[element]
        if element.children:
            path = _extend_path(path, "#text")
            nodes.setdefault(path[-1], (path[-1], None, path))
        # Normalise numbers in short blocks so that dates and counters do not hide repeated text.
        feature = _hash_text(
            _NUMBER.sub("0", text) if len(text) <= _SHORT_BLOCK_LENGTH else text,
            path[-1],
        )
        chars = 0 if feature in seen_features else len(text)
        seen_features.add(feature)
        blocks.append((path[-1], feature, chars, int(roles[element]), text))
    return site, _hash_text(str(sorted(nodes))), list(nodes.values()), blocks
