"""Recursive, single-machine reference site style tree and a synthetic site generator."""

import random
from collections import Counter, defaultdict
from math import log
from statistics import mean
from typing import NamedTuple

from shopgrade.llm.style_tree import (
    ATTENUATION,
    MIN_PAGES,
    RIVAL_SHARE,
    TEMPLATE_TEXT_SHARE,
)
from tests.llm.corpus import generate_text


class Element(NamedTuple):
    """A DOM element: its opening tag without angle brackets, and its text and element children."""

    tag: str
    parts: list

    def html(self) -> str:
        inner_html = "".join(
            part if isinstance(part, str) else part.html() for part in self.parts
        )
        return f"<{self.tag}>{inner_html}</{self.tag.split()[0]}>"


class Node(NamedTuple):
    """A style tree node representing one element merged across pages.

    ``leaves`` maps each template text to its importance. The None key covers all other texts.
    """

    importance: float = 1.0
    children: dict = {}
    leaves: dict = {}

    def all_importances(self) -> list[float]:
        child_importances = (
            x for child in self.children.values() for x in child.all_importances()
        )
        return [self.importance, *self.leaves.values(), *child_importances]


def generate_site(rng: random.Random, pages: int) -> tuple[list[Element], list[str]]:
    """Generate page DOMs with random class names and no semantic tags, plus their article texts."""

    def random_text(n_words: int) -> str:
        return generate_text(rng.randrange(10**9), n_words)

    tags = defaultdict(lambda: "div class=q" + "".join(rng.choices("jkqvwxz", k=6)))
    boilerplate = defaultdict(lambda: random_text(rng.randint(15, 25)))

    def make_div(name: object, *parts: Element | str) -> Element:
        return Element(tags[name], list(parts or [boilerplate[name]]))

    doms = []
    articles = []
    wrapper_depth = rng.randint(0, 9)
    for i in range(pages):
        title, lead, *body = [
            random_text(4),
            *(random_text(20) for _ in range(rng.randint(2, 5))),
        ]
        paragraphs = [Element("p", [text]) for text in body]
        paragraphs.insert(
            rng.randint(0, len(body)), Element("p", [boilerplate["notice"]])
        )
        header = make_div(
            "head", Element("h2", [title]), make_div("offer"), Element("p", [lead])
        )
        article_div = make_div("story", header, make_div("rest", *paragraphs))
        for depth in range(wrapper_depth):
            article_div = make_div(depth, article_div)
        # The visitor counter is unique per page, so only its subtree identifies it as boilerplate.
        footer = make_div(
            "foot",
            make_div("legal"),
            make_div("address"),
            make_div("counter", f"No. {i}"),
        )
        doms.append(Element("body", [make_div("top"), article_div, footer]))
        articles.append(" ".join([title, lead, *body]))
    return doms, articles


def merge_elements(pages: list[Element]) -> Node:
    """Merge the occurrences of an element, one per page containing it, into a style tree node."""
    n_pages = len(pages)
    children = defaultdict(list)
    text_counts = Counter()
    weights = Counter()
    for page in pages:
        own = defaultdict(list)
        for part in page.parts:
            weights[getattr(part, "tag", part)] += (
                _text_length(part) / _text_length(page) / n_pages
            )
            if isinstance(part, Element):
                own[part.tag] += part.parts
        text_counts.update({part for part in page.parts if isinstance(part, str)})
        for tag, parts in own.items():
            children[tag].append(Element(tag, parts))

    nodes = {
        tag: merge_elements(group)
        for tag, group in children.items()
        if len(group) >= MIN_PAGES
    }
    leaves = {
        text: 1 - log(n, n_pages)
        for text, n in text_counts.items()
        if n > TEMPLATE_TEXT_SHARE * n_pages
    }
    if other_entropies := [
        log(n, n_pages) for text, n in text_counts.items() if text not in leaves
    ]:
        leaves[None] = 1 - mean(other_entropies)
    content_score = sum(
        weights[tag] * nodes.get(tag, Node()).importance for tag in children
    )
    content_score += sum(
        weights[text] * leaves.get(text, leaves.get(None)) for text in text_counts
    )
    styles = Counter(
        tuple(p.tag for p in page.parts if isinstance(p, Element)) for page in pages
    )
    own = (1 - ATTENUATION ** len(styles)) * -sum(
        n / n_pages * log(n / n_pages, n_pages) for n in styles.values()
    )
    return Node(own + (1 - own) * content_score, nodes, leaves)


def compute_site_wide_importances(pages: list[Element]) -> list[float]:
    """Return the importance of each (tag name, text) pair found anywhere on nearly every page."""

    def collect_texts(element: Element) -> set[tuple[str, str]]:
        tag = element.tag.split()[0]
        text_sets = (
            {(tag, part)} if isinstance(part, str) else collect_texts(part)
            for part in element.parts
        )
        return set().union(*text_sets)

    n_pages = len(pages)
    counts = Counter(text for page in pages for text in collect_texts(page))
    return [
        1 - log(n, n_pages)
        for n in counts.values()
        if n_pages - n < max(MIN_PAGES, RIVAL_SHARE * n_pages)
    ]


def main_text(page: Element, node: Node, threshold: float) -> str:
    """Extract a page's text, pruning subtrees with importance below ``threshold``."""
    fragments = []
    for part in page.parts:
        if isinstance(part, str):
            fragments += [part] * (
                node.leaves.get(part, node.leaves.get(None, 1)) >= threshold
            )
        elif (child := node.children.get(part.tag, Node())).importance >= threshold:
            fragments.append(main_text(part, child, threshold))
    return " ".join(filter(None, fragments))


def _text_length(part: Element | str) -> int:
    return len(part) if isinstance(part, str) else sum(map(_text_length, part.parts))
