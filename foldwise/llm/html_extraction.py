"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged by node path. Template nodes repeat across pages, so they
have low entropy in both presentation (child elements) and content (text), while article nodes have
high entropy. Subtrees that contain no important node are pruned from each page.

The tree is a table built by partial aggregation over hashes, so a host may have any number of
pages. Pages are scanned twice, to build the tree and to prune them, instead of being persisted.
Tree size scales with the number of templates rather than pages. If the tree is small enough to
broadcast, pages are pruned during the scan; otherwise they are shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import join_by_row_key, restore_columns
from foldwise.llm.kernels.batches import map_texts
from foldwise.llm.kernels.page_outline import describe
from foldwise.llm.kernels.page_pruning import Pruner
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import MeasuredTable, materialize, measure

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OUTLINE_SCHEMA = (
    "struct<digest: long, nodes: array<struct<path: long, style: long, content: long>>>"
)

# Weight of content entropy in a node's importance; presentation entropy gets the remainder.
_CONTENT_WEIGHT = 0.9


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.85, furniture_weight: float = 0.2
) -> DataFrame:
    """Add the extracted main ``text`` to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A node is pruned if its importance is below ``min_importance`` times that of the page's
    top-scoring node, the one with the most importance-weighted text. Character references are
    decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Scripts, styles, controls and hidden elements contribute no text.

    Entropy alone is not enough: reader comments vary as much as articles, and a host's only page
    has nothing to be compared with. Nodes identified as boilerplate by markup or link density
    therefore have their importance multiplied by ``furniture_weight``; at 1, pruning uses entropy
    only. A page's single unambiguous article is favoured, but entropy takes precedence: the article
    is pruned if the host repeats it as a template, and unmarked text next to it is kept if it varies
    between pages and is at least about a paragraph long.

    Null or empty HTML yields an empty string, and malformed markup is parsed leniently. A page
    without a host is treated as its own site. Duplicate pages are counted once. IDs may be null or
    non-unique. An existing ``text`` column is overwritten.
    """
    key = F.struct("page_id", F.xxhash64("url", "html").alias("digest")).alias("key")
    outline_col = map_texts(describe, _OUTLINE_SCHEMA, F.col("html")).alias("outline")
    outlines = materialize(pages.select(key, _site_key().alias("site"), outline_col))
    nodes = outlines.select("key", "site", "outline.digest", F.inline("outline.nodes"))

    tree = measure(build_style_tree(nodes))
    pruner = Pruner(min_importance, furniture_weight)
    if tree.is_small:
        return pages.withColumn("text", _prune_with_broadcast(tree, pruner))
    importance_by_page = measure(
        join_lookup_table(nodes.select("key", "site", "path"), tree, ["site", "path"])
        .dropna(subset="importance")
        .groupBy("key")
        .agg(F.collect_set(F.struct("path", "importance")).alias("entries"))
    )
    text = map_texts(pruner.by_own_nodes, "string", F.col("row.html"), F.col("entries"))
    return restore_columns(
        join_by_row_key(pages, key, importance_by_page), {"text": text}
    )


def build_style_tree(nodes: DataFrame) -> DataFrame:
    """Compute ``importance`` (0 to 1) for each ``site`` and ``path`` found on multiple pages.

    For a node on m pages, entropy uses log base m: 0 if all pages agree, 1 if all differ.
    """
    aspects = F.create_map(
        F.lit("style"), F.col("style"), F.lit("content"), F.col("content")
    )
    variant_counts = (
        nodes.groupBy("site", "path", "digest")
        .agg(F.min("style").alias("style"), F.min("content").alias("content"))
        .select("site", "path", F.explode(aspects).alias("aspect", "variant"))
        .groupBy("site", "path", "aspect", "variant")
        .count()
    )
    count = F.col("count")
    n_pages = F.sum(F.when(F.col("aspect") == "content", count))

    def entropy(aspect: str) -> Column:
        weighted_log_sum = F.sum(F.when(F.col("aspect") == aspect, count * F.ln(count)))
        return 1 - F.try_divide(weighted_log_sum, n_pages * F.ln(n_pages))

    importance = _CONTENT_WEIGHT * entropy("content") + (1 - _CONTENT_WEIGHT) * entropy(
        "style"
    )
    tree = variant_counts.groupBy("site", "path").agg(
        F.round(importance, 9).alias("importance")
    )
    return tree.dropna(subset="importance")


def _prune_with_broadcast(tree: MeasuredTable, pruner: Pruner) -> Column:
    """Broadcast the style tree and return an expression for each page's main text."""
    key = F.col("site").bitwiseXOR(F.col("path")).alias("key")
    table = tree.rows.select(key, "importance").toArrow().sort_by("key")
    arrays = [column.to_numpy() for column in table.columns]
    broadcast_tree = tree.rows.sparkSession.sparkContext.broadcast(arrays)

    def prune_page(html: bytes, site: int) -> str:
        return pruner.by_whole_tree(html, site, *broadcast_tree.value)

    return map_texts(prune_page, "string", F.col("html"), _site_key())


def _site_key() -> Column:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    return F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("html"))
