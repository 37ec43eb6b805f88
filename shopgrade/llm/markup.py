"""Markup-based main content extraction, the only signal available for a standalone page."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from shopgrade.llm.dom import HEADINGS, PARAGRAPHS, Block, Page

_MOSTLY_LINKS = 0.6
_CONTAINERS = ("div", "section")
# Minimum paragraph text, relative to the densest element, for a sibling to count as a continuation.
_CONTINUATION_THRESHOLD = 0.2


def filter_boilerplate_blocks(page: Page, alone: bool = False) -> list[Block]:
    """Return the blocks outside hidden elements, landmarks such as ``<nav>``, ads and comments.

    With ``alone`` (a standalone page), class names that suggest boilerplate also exclude text.
    Wrappers around the page body are kept. They are detected by their title or, inside a frame,
    by a declared body element that holds most of the page's text.
    """
    lengths = subtree_sums(page, text_weights(page, page.blocks))
    title_counts = subtree_sums(
        page, [e.tag.name == "h1" or e.tag.role == "main" for e in page.elements]
    )
    has_most_text = [2 * length > lengths[0] for length in lengths]
    is_declared_body = (
        e.tag.body and not (e.tag.furniture or e.tag.hinted) for e in page.elements
    )
    body_counts = subtree_sums(
        page,
        [all(flags) for flags in zip(is_declared_body, has_most_text, strict=True)],
    )
    excluded, in_body = [False], [False]
    for index, (parent, _, tag) in enumerate(page.elements[1:], 1):
        in_body.append(in_body[parent] or tag.body)
        is_site_header = (
            tag.header and not in_body[index] and (alone or not title_counts[index])
        )
        is_wrapper = title_counts[index] > 0 and (tag.body or has_most_text[index])
        is_boilerplate = is_site_header or (
            (tag.furniture or (alone and tag.hinted)) and not is_wrapper
        )
        excluded.append(
            excluded[parent]
            or tag.hidden
            or (is_boilerplate and not (tag.frame and body_counts[index]))
        )
    return [block for block in page.blocks if not excluded[block.element]]


def extract_standalone_article(page: Page) -> list[Block]:
    """Extract the declared article, or else the subtree around the densest text and its title."""
    blocks = filter_boilerplate_blocks(page, alone=True)
    own_weights = text_weights(page, blocks)
    subtree_weights = subtree_sums(page, own_weights)
    branches, excluded = {scope := find_declared_body(page, subtree_weights)}, set()
    if page.elements[scope].tag.role != "article":
        branches, excluded = _densest_branches(
            page, scope, own_weights, subtree_weights
        )
    included = [False] * len(page.elements)
    for index, element in enumerate(page.elements):
        included[index] = index in branches or (
            included[element.parent] and index not in excluded
        )
    return [
        block
        for block in blocks_in_scope(page, scope, blocks)
        if included[block.element]
    ]


def find_declared_body(page: Page, subtree_weights: Sequence[float]) -> int:
    """Return the index of the article, falling back to the main element and then the page root.

    Ties go to the last element. Teasers are not treated as articles.
    """
    scope = 0
    title_counts = _count_titles(page, subtree_weights)
    for role in ("main", "article"):
        candidates = [
            i
            for i, e in enumerate(page.elements)
            if e.tag.role == role and subtree_weights[i] > 0
        ]
        best = max(
            candidates,
            key=lambda i: (title_counts[i] > 0, subtree_weights[i], i),
            default=scope,
        )
        is_only_candidate = len(candidates) == 1 and not title_counts[scope]
        if (
            title_counts[best]
            or is_only_candidate
            or 2 * subtree_weights[best] >= subtree_weights[scope]
        ):
            scope = best
    return scope


def blocks_in_scope(page: Page, scope: int, blocks: Iterable[Block]) -> list[Block]:
    """Return the blocks in ``scope``, dropping nested articles if it is an article, else menus."""
    is_article = page.elements[scope].tag.role == "article"
    in_scope = [False] * len(page.elements)
    for index, (parent, _, tag) in enumerate(page.elements):
        is_nested_article = is_article and tag.role == "article"
        in_scope[index] = index == scope or (in_scope[parent] and not is_nested_article)
    return [
        b
        for b in blocks
        if in_scope[b.element] and (is_article or not _is_menu_entry(page, b))
    ]


def text_weights(page: Page, blocks: Iterable[Block]) -> list[float]:
    """Return each element's own text length in ``blocks``, with link text weighted at 1%."""
    weights = [0.0] * len(page.elements)
    for element, text, link_length in blocks:
        weights[element] += len(text) - 0.99 * link_length
    return weights


def subtree_sums(page: Page, values: Sequence[float]) -> list[float]:
    """Return, for each element, the sum of its own value and those of its descendants."""
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _count_titles(page: Page, subtree_weights: Sequence[float]) -> list[float]:
    is_title = [
        e.tag.name == "h1" and w > 0
        for e, w in zip(page.elements, subtree_weights, strict=True)
    ]
    return subtree_sums(page, is_title)


def _is_menu_entry(page: Page, block: Block) -> bool:
    name = page.elements[block.element].tag.name
    return block.linked > _MOSTLY_LINKS * len(block.text) and name not in PARAGRAPHS - {
        "li"
    }


def _densest_branches(
    page: Page,
    scope: int,
    own_weights: Sequence[float],
    subtree_weights: Sequence[float],
) -> tuple[set[int], set[int]]:
    """Find the subtree around the densest text (first on ties) and the siblings that continue it.

    Also returns the containers to exclude from that subtree: those that follow the text and have
    a different structure, such as a comment list.
    """
    elements = page.elements
    title_counts = _count_titles(page, subtree_weights)
    content_scores = {scope: own_weights[scope]}
    children = defaultdict(list)
    for index, (parent, _, tag) in enumerate(elements):
        if parent in content_scores:
            content_scores[index] = 0.0
            content_scores[parent if tag.name in PARAGRAPHS else index] += own_weights[
                index
            ]
            children[parent] += [index] * (subtree_weights[index] > 0)

    def get_tag_signature(index: int) -> tuple[str, str]:
        return elements[index].tag.name, elements[index].tag.classes

    def is_fragment(index: int) -> bool:
        parent, _, tag = elements[index]
        has_matching_sibling = (
            sum(
                get_tag_signature(other) == get_tag_signature(index)
                for other in children[parent]
            )
            > 1
        )
        if has_matching_sibling and (tag.classes or tag.name not in ("div", "td")):
            return True
        if title_counts[scope]:
            return not title_counts[index]
        starts_with_heading = elements[children[parent][0]].tag.name in HEADINGS
        return (
            starts_with_heading or 2 * subtree_weights[index] < subtree_weights[scope]
        )

    main, excluded = max(content_scores, key=content_scores.__getitem__), set()
    min_score = _CONTINUATION_THRESHOLD * content_scores[main]
    while main != scope and is_fragment(main):
        body, main = main, elements[main].parent
        for child in children[main]:
            is_dissimilar = (
                get_tag_signature(child) != get_tag_signature(body)
                and 2 * content_scores[child] < subtree_weights[child]
            )
            if (
                child > body
                and elements[child].tag.name in _CONTAINERS
                and is_dissimilar
            ):
                excluded.add(child)
    siblings = children[elements[main].parent]
    return {
        main,
        *(
            i
            for i in siblings
            if i > main and content_scores[i] - own_weights[i] >= min_score
        ),
    }, excluded
