"""Parse HTML into a tree of block elements and their text, as input to the site style tree.

Real pages have unclosed tags and unmatched closing tags, so the parser tolerates malformed markup.
Elements are stored in document order, parents first, so no step needs recursion at any depth.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# HTML tag names, grouped by purpose.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "dt",
    "dd",
    "figcaption",
    "caption",
}
_INLINE_LANDMARKS = frozenset(
    "button select datalist svg canvas object video audio".split()
)
_LANDMARKS = _INLINE_LANDMARKS.union("nav aside footer form dialog menu".split())
_BLOCKS = (PARAGRAPHS | _LANDMARKS).union(
    "address article center details div dl fieldset figure header hgroup main ol section".split(),
    "legend summary table tbody td tfoot th thead tr ul".split(),
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Some sites wrap the whole page in a form, and an unclosed nav or header wraps everything after it.
_WRAPPER_TAGS = frozenset("form nav header".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCKS - _INLINE_LANDMARKS,
} | dict.fromkeys(HEADINGS, HEADINGS | {"p"})

# ARIA roles treated as landmarks.
_LANDMARK_ROLES = frozenset(
    "banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)

# Class and ID keywords that indicate ads, user comments, other boilerplate, or main content.
_ADVERTS = frozenset(
    "ad ads adsense advert adverts advertisement promo sponsor sponsored".split()
)
_COMMENTS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_HINTS = frozenset(
    """aside banner breadcrumb breadcrumbs consent cookie cookies copyright dialog foot footer gdpr
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup related search share sharing side sidebar signup social subscribe toolbar topbar widget
    """.split()
)
_CONTENT_HINTS = frozenset("article content entry post story".split())
# Modifiers that only describe an element's position, owner or layout.
_QUALIFIERS = frozenset(
    """area bar block bottom box buttons container form inline item left links list main page reader
    right section site slot thread top unit user wrapper""".split()
)
_KNOWN_KEYWORDS = _ADVERTS | _COMMENTS | _BOILERPLATE_HINTS | _CONTENT_HINTS
_SERIAL_NUMBER = re.compile("(?<=[-_])[0-9]+|[0-9]{3,}")
# Truncate decimal character references to eight digits, which is already outside the Unicode range.
# Python raises an error when parsing an integer with thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

_TOKEN = re.compile(
    r"""<(?: !-- (?: -?> | .*?(?:--!?>|\Z) ) | [!?][^>]*>?
    | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
      (?: (?:[^>]*["'\s])?/> | .*? (?:</\1\b[^>]*>?|\Z) )
    | (/?[a-z] (?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ ) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Tag(NamedTuple):
    """A parsed HTML tag. ``label`` is its name, class, ID and role, with serial numbers normalized.

    ``furniture`` marks boilerplate that is never part of an article. ``hinted`` marks elements
    whose class only suggests boilerplate, so they may still be article content.
    """

    name: str
    label: str = ""
    classes: str = ""
    closes: bool = False
    block: bool = False
    hidden: bool = False
    furniture: bool = False
    hinted: bool = False
    frame: bool = False
    header: bool = False
    body: bool = False
    role: str = ""


class Element(NamedTuple):
    """A block element. ``node`` is a hash of its DOM path, stable across pages of the same host."""

    parent: int
    node: int
    tag: Tag


class Block(NamedTuple):
    """A run of text directly inside an element. ``linked`` counts its anchor text characters."""

    element: int
    text: str
    linked: int


class Page:
    """The parsed ``elements`` and text ``blocks`` of a page. Element 0 is the document root."""

    def __init__(self, host: str, html: str, tag_cache: dict[str, Tag]):
        self.elements = [Element(-1, fingerprint(host), Tag(""))]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_names: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._interrupted: dict[int, tuple[list[str], int, bool]] = {}

        tokens = _TOKEN.split(html)
        for text, raw_tag in zip(tokens[::3], [*tokens[2::3], None], strict=True):
            if text:
                self._pieces.append(_decode_entities(text))
                self._linked += self._in_link and len(self._pieces[-1].strip())
            if raw_tag:
                if raw_tag not in tag_cache:
                    tag_cache[raw_tag] = _parse_tag(raw_tag)
                self._take(tag_cache[raw_tag])
        while self._interrupted:
            self._close()
        self._end_block()

    def _take(self, tag: Tag) -> None:
        if tag.name == "a":
            self._in_link = not tag.closes
        if tag.name in _VOID:
            self._pieces.append(" " if tag.name in ("br", "hr") else "")
        elif tag.closes:
            while self._open_names[tag.name] and self._close() != tag.name:
                pass
            if tag.name == "p":
                self._end_block()
        elif (
            tag.block
            or tag.name in _INLINE_LANDMARKS
            or tag.hidden
            or self._open_names[tag.name]
        ):
            self._start(tag)

    def _start(self, tag: Tag) -> None:
        while tag.name in _IMPLICITLY_CLOSED_BY.get(
            self.elements[self._open[-1]].tag.name, ()
        ):
            self._close()
        if tag.block:
            self._end_block()
        else:
            # An icon or hidden span does not end the text block, so save the state to resume later.
            self._interrupted[len(self.elements)] = (
                self._pieces,
                self._linked,
                self._in_link,
            )
            self._pieces, self._linked = [], 0
        parent = self._open[-1]
        # Paragraph counts vary between pages, so sibling paragraphs share a node.
        self._siblings[parent, tag.label] += (
            tag.name not in PARAGRAPHS and tag.name != "tr"
        )
        path = f"{self.elements[parent].node} {self._siblings[parent, tag.label]} {tag.label}"
        self._open.append(len(self.elements))
        self._open_names[tag.name] += 1
        self.elements.append(Element(parent, fingerprint(path), tag))

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        name = self.elements[element].tag.name
        self._open_names[name] -= 1
        self._pieces, self._linked, self._in_link = self._interrupted.pop(
            element, ([], 0, False)
        )
        return name

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def fingerprint(text: str) -> int:
    """Return a 63-bit hash of the text, which fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _parse_tag(raw_tag: str) -> Tag:
    (name, *_), *raw_attrs = _ATTRIBUTE.findall(raw_tag)
    name = name.lower()
    if raw_tag[0] == "/" or (name == "svg" and raw_tag[-1] == "/"):
        return Tag(name, closes=True)
    attrs = {key.lower(): "".join(values) for key, *values in raw_attrs}
    identifiers = " ".join(
        attrs[key] for key in ("class", "id", "role") if key in attrs
    )
    # Treat the name of a custom element, such as <cookie-banner>, like a class name.
    name_hints = _extract_class_keywords(name) if "-" in name else set()
    hint_sets = (
        [name_hints, *map(_extract_class_keywords, identifiers.split())]
        if name not in HEADINGS
        else []
    )
    keywords = set().union(*hint_sets)
    css_hidden = re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    role = attrs.get("role", name)
    inline_ad = name not in _BLOCKS and keywords & _ADVERTS
    is_ad_or_comment = bool(keywords & (_ADVERTS | _COMMENTS))
    is_boilerplate = name in _LANDMARKS or role in _LANDMARK_ROLES or is_ad_or_comment
    is_content = any(
        hints & _CONTENT_HINTS and hints <= _CONTENT_HINTS | {"header"}
        for hints in hint_sets
    )
    return Tag(
        name,
        label=f"{name} {_SERIAL_NUMBER.sub('0', identifiers)}".strip(),
        classes=attrs.get("class", ""),
        block=(name in _BLOCKS and name not in _INLINE_LANDMARKS)
        or bool(name_hints - _CONTENT_HINTS),
        hidden=name not in ("html", "body")
        and bool("hidden" in attrs or css_hidden or inline_ad),
        furniture=is_boilerplate,
        hinted=bool(keywords & _BOILERPLATE_HINTS - {"header"}),
        frame=name in _WRAPPER_TAGS or not is_boilerplate,
        header=name == "header" or "header" in keywords,
        body=role in ("article", "main") or is_content,
        role=role,
    )


def _extract_class_keywords(token: str) -> set[str]:
    """Return the keywords in a class or ID, or an empty set if any word is unrecognized.

    For example, "ad-slot" matches but "ad-hoc" does not.
    """
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", token)
    } - _QUALIFIERS
    return words if words <= _KNOWN_KEYWORDS else set()
