"""Main text extraction from web pages using a site style tree.

The pages of a host are merged into one tree (Yi, Liu and Li, "Eliminating Noisy Information in Web
Pages for Data Mining", 2003). A node whose layout and text are similar across pages is template;
one where they vary is content. Both are measured by entropy and combined bottom-up. The tree is a
table with one row per node, built by aggregation, so no task has to hold all of a host's pages.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopgrade.functions.expressions import aliased_columns
from shopgrade.llm.batches import slice_batches
from shopgrade.llm.dom import Page, fingerprint
from shopgrade.llm.frames import look_up, relay, salted_join, scratch
from shopgrade.llm.main_text import (
    SiteTree,
    extract_page_text,
    position_independent_hash,
)
from shopgrade.llm.markup import subtree_sums, filter_boilerplate_blocks
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.workspace import materialize, staged

THRESHOLD = 0.3
MIN_PAGES = 4
BROADCAST_NODES = 200_000

# Controls how quickly a node's presentation outweighs its descendants as its style count grows.
ATTENUATION = 0.9
# Text on more than this fraction of its element's pages is template text and is scored separately.
TEMPLATE_TEXT_SHARE = 0.4
# It counts as a duplicated article instead if this fraction of pages have other text in its place.
RIVAL_SHARE = 0.1

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# A feature is an element with its style, or a text (null node), plus its share of the parent's text.
# Each text also gets a position-independent feature under the negative parent id ``~root``.
_FEATURE = dict.fromkeys(["node", "parent", "feature"], pa.int64()) | {
    "share": pa.float64()
}
_OUTLINE = pa.schema({"digest": pa.int64(), "features": pa.list_(pa.struct(_FEATURE))})


def extract_main_text(
    pages: DataFrame,
    threshold: float = THRESHOLD,
    min_pages: int = MIN_PAGES,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Subtrees with importance below ``threshold`` are pruned. Markup rules remove only what entropy
    cannot detect: landmarks such as ``<nav>``, content outside an ``<article>``, ads and reader
    comments. Hosts with fewer than ``min_pages`` distinct pages use markup rules alone. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a space.

    A tree with at most ``broadcast_nodes`` nodes is broadcast to the tasks; otherwise each page is
    joined to the nodes it needs. Both strategies produce the same text.

    Null or empty HTML yields empty text, and pages are parsed in full regardless of length or
    depth. Pages without a host are processed individually. If two articles on a page tie, the later
    one is used. Every input row produces an output row, including duplicates and rows with a null
    id. Duplicate pages keep their article, as do near-duplicates provided that ``RIVAL_SHARE`` of
    the host's pages contain other articles. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    pages = _with_host(pages.select("page_id", "url", "html"))
    tree = site_style_tree(pages, min_pages).select("node", "importance")
    if tree.count() <= broadcast_nodes:
        trees = partial(_repeat_shared_tree, dict(tree.collect()))
    else:
        pages, trees = _join_page_nodes(pages, tree), _own
    passthrough_ddl = pages.select("page_id", "url").schema.toDDL()
    return pages.mapInArrow(
        partial(_extract, trees, threshold), f"{passthrough_ddl}, text string"
    )


def site_style_tree(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Build the site style tree: one row per ``node``, with its ``parent`` and ``importance``.

    Pages are deduplicated by text, and an element must appear on at least ``min_pages`` of its
    host's pages. Entropies are computed over an element's ``pages`` with that count as the log
    base, so they range from 0 to 1. An element's ``presentation`` is the entropy of its ``styles``
    (its sequences of children). Leaves represent texts, and a leaf's importance is 1 minus their
    mean entropy. An element's importance is the mean of its children's, weighted by their share of
    its text and shifted towards 1 by ``(1 - ATTENUATION ** styles) * presentation``.

    A wrapper with a topic-specific class gives each page different DOM paths. To handle this, text
    that appears anywhere on nearly all pages also gets a zero-weight leaf under the root.
    """
    if min_pages < 2:
        raise ValueError("min_pages must be at least 2")
    with scratch() as stage:
        features = stage(_count_features(pages))
        elements = features.where(f"node IS NOT NULL AND n >= {min_pages}").selectExpr(
            *("node", "parent", "share", "n AS pages", "kinds AS styles"),
            "round(1 - sameness / n / ln(n), 9) AS presentation",
        )
        parents = elements.selectExpr(
            "node AS parent",
            "pages AS parent_pages",
            f"1 - (1 - pow({ATTENUATION}, styles)) * presentation AS inherited",
        )
        texts = look_up(features.where("node IS NULL"), parents, "parent", "feature")
        leaves = _build_leaves(texts, min_pages)
        nodes = stage(union_by_name([elements.withColumn("noise", F.lit(0.0)), leaves]))
        children = look_up(nodes, parents, "parent", "node").selectExpr(
            *nodes.columns, "inherited * share / parent_pages AS weight"
        )
        site_wide = _site_wide_leaves(features, parents, min_pages)
        tree = _propagate_noise_to_ancestors(
            union_by_name([children, nodes.where("parent IS NULL"), site_wide])
        )
    return tree.selectExpr(
        "node",
        "parent",
        "pages",
        "styles",
        "presentation",
        "round(1 - noise, 9) AS importance",
    )


def _count_features(pages: DataFrame) -> DataFrame:
    """Count features per element: one row for styles, one for unique texts, one per repeated text."""
    repeated_text = "if(node IS NULL AND n > 1, feature, NULL)"
    return (
        _with_host(pages.select("url", "html"))
        .where("host != ''")
        .mapInArrow(_extract_outlines, from_arrow_schema(_OUTLINE))
        .dropDuplicates(["digest"])
        .select(F.inline("features"))
        .groupBy("node", "parent", "feature")
        .agg(*aliased_columns(n="count(*)", share="sum(share)"))
        .groupBy("node", "parent", *aliased_columns(feature=repeated_text))
        .agg(
            *aliased_columns(n="sum(n)", share="sum(share)", kinds="count(*)"),
            *aliased_columns(sameness="sum(n * ln(n))", spread="sum(ln(n))"),
        )
    )


def _build_leaves(texts: DataFrame, min_pages: int) -> DataFrame:
    """Build each element's leaves with their mean entropy: one per template text, one for the rest.

    A boilerplate notice appears alongside its element's varying texts, whereas a heavily duplicated
    article replaces them: they make up less than half of the element on those pages. Such an
    article gets the same importance as the varying texts.
    """
    is_template = f"feature IS NOT NULL AND n > {TEMPLATE_TEXT_SHARE} * parent_pages"
    leaves = texts.groupBy(
        "parent",
        "parent_pages",
        *aliased_columns(node=f"if({is_template}, parent ^ feature, ~parent)"),
    ).agg(
        *aliased_columns(n="sum(n)", kinds="sum(kinds)", share="sum(share)"),
        *aliased_columns(noise="sum(spread / ln(parent_pages)) / sum(kinds)"),
    )
    varying_leaf_value = (
        "max(if(node = ~parent, {}, NULL)) OVER (PARTITION BY parent)".format
    )
    num_alternatives = f"least(parent_pages - n, {varying_leaf_value('kinds')})"
    is_article = (
        f"{num_alternatives} >= greatest({min_pages}, {RIVAL_SHARE} * parent_pages)"
        f" AND {varying_leaf_value('share')} < parent_pages - n / 2"
    )
    noise = f"if({is_article}, {varying_leaf_value('noise')}, noise)"
    return leaves.select("parent", "node", "share", *aliased_columns(noise=noise))


def _site_wide_leaves(
    features: DataFrame, parents: DataFrame, min_pages: int
) -> DataFrame:
    """Build leaves for site-wide template texts that are too common to be duplicated articles."""
    repeated = features.where(
        f"parent < 0 AND feature IS NOT NULL AND n >= {min_pages}"
    )
    return (
        look_up(
            repeated.withColumn("parent", F.expr("~parent")),
            parents,
            "parent",
            "feature",
        )
        .where(f"n > {TEMPLATE_TEXT_SHARE} * parent_pages")
        .where(
            f"parent_pages - n < greatest({min_pages}, {RIVAL_SHARE} * parent_pages)"
        )
        .selectExpr(
            "parent",
            "~parent ^ feature AS node",
            "ln(n) / ln(parent_pages) AS noise",
            "0D AS weight",
        )
    )


def _propagate_noise_to_ancestors(nodes: DataFrame) -> DataFrame:
    """Add each node's ``noise`` to all its ancestors, multiplied by the weights along the path.

    Uses pointer jumping: in each iteration a node adds its accumulated noise to an ancestor, then
    points to the ancestor twice as far up. The iteration count is logarithmic in the tree depth.
    """
    with relay() as stage:
        nodes = stage(nodes.withColumn("ancestor", F.col("parent")))
        while not (active := nodes.where("ancestor IS NOT NULL")).isEmpty():
            by_ancestor = active.groupBy(*aliased_columns(node="ancestor"))
            contributions = by_ancestor.agg(
                *aliased_columns(gain="sum(weight * noise)")
            )
            ancestors = nodes.selectExpr(
                "node AS ancestor", "ancestor AS next", "weight AS onward"
            )
            advanced = look_up(active, ancestors, "ancestor", "node").withColumns(
                {"ancestor": F.col("next"), "weight": F.expr("weight * onward")}
            )
            joined = union_by_name([advanced, nodes.where("ancestor IS NULL")]).join(
                contributions, "node", "left"
            )
            total_noise = F.expr("noise + coalesce(gain, 0)")
            nodes = stage(
                joined.withColumn("noise", total_noise).select(*nodes.columns)
            )
        return materialize(nodes)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1))
    return pages.withColumn("host", host)


def _join_page_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    pages = pages.withColumn("page", F.xxhash64("page_id", "host", "html"))
    with staged(
        pages.mapInArrow(_list_nodes, "page long, nodes array<long>")
    ) as page_nodes:
        page_trees = materialize(
            salted_join(
                page_nodes.selectExpr("page", "explode(nodes) AS node"),
                tree,
                "node",
                "page",
            )
            .groupBy("page")
            .agg(
                *aliased_columns(
                    tree="map_from_entries(collect_set(struct(node, importance)))"
                )
            )
        )
    return pages.join(page_trees, "page", "left")


def _repeat_shared_tree(tree: SiteTree, batch: pa.RecordBatch) -> list[SiteTree]:
    return [tree] * len(batch)


def _own(batch: pa.RecordBatch) -> list[SiteTree]:
    return [dict(entries or ()) for entries in batch["tree"].to_pylist()]


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    tag_cache = {}
    sources = batch["html"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    for host, html in zip(batch["host"].to_pylist(), sources, strict=True):
        yield Page(host, html.decode("utf-8-sig", "replace"), tag_cache)


def _extract_features(page: Page) -> list[tuple[int | None, int | None, int, float]]:
    """Return features for the distinct texts that pass the markup rules and their ancestors."""
    direct_lengths = [0] * len(page.elements)
    text_lengths = Counter()
    blocks = filter_boilerplate_blocks(page)
    for element, text, _ in blocks:
        direct_lengths[element] += len(text)
        text_lengths[page.elements[element].node, fingerprint(text)] += len(text)
    lengths = Counter()
    parents = {}
    styles = defaultdict(list)
    for (parent, node, tag), length in zip(
        page.elements, subtree_sums(page, direct_lengths), strict=True
    ):
        if length:
            lengths[node] += length
            parents[node] = page.elements[parent].node if parent >= 0 else None
            styles[parents[node]].append(tag.label)
    lengths[None] = sum(direct_lengths)
    element_features = [
        (
            node,
            parent,
            fingerprint(",".join(styles[node])),
            lengths[node] / lengths[parent],
        )
        for node, parent in parents.items()
    ]
    text_features = [
        (None, node, text, length / lengths[node])
        for (node, text), length in text_lengths.items()
    ]
    site_wide_features = {
        (None, ~page.elements[0].node, position_independent_hash(page, block), 0.0)
        for block in blocks
    }
    return [*element_features, *text_features, *site_wide_features]


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        outlines = [_extract_features(page) for page in _parse_pages(batch)]
        texts = (
            [text for node, _, text, share in features if node is None and share]
            for features in outlines
        )
        digests = map(
            fingerprint, map(str, zip(batch["host"].to_pylist(), texts, strict=True))
        )
        yield pa.record_batch([list(digests), outlines], _OUTLINE)


def _list_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_node_ids(page: Page) -> Iterator[int]:
        for node, parent, text, _ in _extract_features(page):
            yield from (parent ^ text, ~parent) if node is None else (node,)

    for batch in slice_batches(batches, "html"):
        nodes = [
            list({page.elements[0].node, *iter_node_ids(page)})
            for page in _parse_pages(batch)
        ]
        yield pa.record_batch({"page": batch["page"], "nodes": nodes})


def _extract(
    trees: Callable[[pa.RecordBatch], list[SiteTree]],
    threshold: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = zip(_parse_pages(batch), trees(batch), strict=True)
        texts = [extract_page_text(page, tree, threshold) for page, tree in pages]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
