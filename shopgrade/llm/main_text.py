"""Extract a page's main text by pruning subtrees with low importance in the site style tree."""

from collections.abc import Mapping, Sequence

from shopgrade.llm import markup
from shopgrade.llm.dom import HEADINGS, Block, Page, fingerprint

# Maps each node to its composite importance. Missing nodes are too rare to be part of the template.
SiteTree = Mapping[int, float]

# Subtrees with at least this share of a page's non-template text are traversed, regardless of how
# much template text they contain.
_MIN_CONTENT_SHARE = 0.1
# Elements that label the content that follows them.
_LABELS = HEADINGS | {"th", "dt", "caption", "summary"}


def extract_page_text(page: Page, tree: SiteTree, threshold: float) -> str:
    """Return the text of the subtrees whose importance is at least ``threshold``.

    Headings are kept with their content, even if they are identical on every page. Falls back to
    markup heuristics if the page's site is not in the tree.
    """
    is_known_site = page.elements[0].node in tree
    blocks = (
        _important_blocks(page, tree, threshold)
        if is_known_site
        else markup.extract_standalone_article(page)
    )
    return " ".join(block.text for block in blocks)


def text_importance(page: Page, tree: SiteTree, block: Block) -> float:
    """Look up the importance of a text block in the site style tree.

    Each template text under a node has its own leaf; all other texts under that node share one.
    For elements too rare to be in the tree, only site-wide template texts are recognized.
    """
    node = page.elements[block.element].node
    if node not in tree:
        return tree.get(
            ~page.elements[0].node ^ position_independent_hash(page, block), 1.0
        )
    return tree.get(node ^ fingerprint(block.text), tree.get(~node, 1.0))


def position_independent_hash(page: Page, block: Block) -> int:
    """Hash a block's tag name and text, ignoring its position on the page."""
    return fingerprint(f"{page.elements[block.element].tag.name} {block.text}")


def _important_blocks(page: Page, tree: SiteTree, threshold: float) -> list[Block]:
    elements = page.elements
    blocks = markup.filter_boilerplate_blocks(page)
    candidates = [
        block for block in blocks if text_importance(page, tree, block) >= threshold
    ]
    weights = markup.subtree_sums(page, markup.text_weights(page, candidates))
    scope = markup.find_declared_body(page, weights)
    candidates = markup.blocks_in_scope(page, scope, candidates)
    title_path = _path_to_title(page, candidates)

    noisy, hinted = [False], [False]
    for index, (parent, node, tag) in enumerate(elements[1:], 1):
        share = 1 if index in title_path else weights[index] / (weights[scope] or 1)
        noisy.append(
            noisy[parent]
            or (tree.get(node, 1.0) < threshold and share < _MIN_CONTENT_SHARE)
        )
        hinted.append(hinted[parent] or (tag.hinted and share <= 0.5))

    content = [block for block in candidates if not noisy[block.element]]
    if elements[scope].tag.role != "article":
        # Boilerplate with dynamic text scores as important, so trim it from both ends of the article.
        body_idx = [i for i, block in enumerate(content) if not hinted[block.element]]
        content = content[body_idx[0] : body_idx[-1] + 1] if body_idx else content
    return _with_labels(
        page, markup.blocks_in_scope(page, scope, blocks), content, noisy
    )


def _path_to_title(page: Page, blocks: Sequence[Block]) -> set[int]:
    """Return the element indices of the blocks' first highest-ranking heading and its ancestors."""
    tags = ((page.elements[block.element].tag.name, block.element) for block in blocks)
    _, index = min(
        (heading for heading in tags if heading[0] in HEADINGS), default=("", 0)
    )
    path = set()
    while index > 0:
        path.add(index)
        index = page.elements[index].parent
    return path


def _with_labels(
    page: Page, blocks: Sequence[Block], content: Sequence[Block], noisy: Sequence[bool]
) -> list[Block]:
    """Return the content blocks and their directly preceding labels, except before the title."""
    content_set = set(content)
    selected = []
    accepts_label = False
    for block in reversed(blocks):
        parent, _, tag = page.elements[block.element]
        keep = block in content_set or (
            accepts_label and tag.name in _LABELS and not noisy[parent]
        )
        selected += [block] * keep
        accepts_label = keep and not (block == content[0] and tag.name in HEADINGS)
    return selected[::-1]
