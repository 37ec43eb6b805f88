"""Main text extraction keeps the article and removes site boilerplate. All pages are synthetic."""

import random
from collections import Counter
from html import unescape
from math import log
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pytest import approx

from shopgrade.llm.dom import Page
from shopgrade.llm.main_text import extract_page_text
from shopgrade.llm.queries import page_texts, read_table
from shopgrade.llm.style_tree import THRESHOLD, extract_main_text, site_style_tree
from tests.llm import plain_style_tree
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BODY = generate_text(0, 60)


def pages(spark, rows):
    records = [dict(zip(PAGE_SCHEMA.names, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, PAGE_SCHEMA))
    )


def make_page_without_semantic_markup(page_num):
    """Return HTML whose boilerplate is only detectable by comparing pages from the same site."""
    return f"""<div class=a1><div class=zq>Welcome to our site, {generate_text(1, 30)}</div>
        <div class=k><h1>Title {page_num}</h1><p>{generate_text(10 + page_num, 20)}</p>
        <div class=w>Buy two, get one free</div><p class=m>All rights reserved</p>
        <p>End of {page_num}</p></div></div>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;\n\t c&eacute; 1 < 2</p>",
            "a &lt; b 😀 cé 1 < 2",
        ),
        (
            "<p>un<b>bro<i>ken</b> line<br>next<p>last</div></p>",
            "unbroken line next last",
        ),
        (
            '<title>t</title><SCRIPT>a="</p>"</script><style>p{}</style><!-- <p>c -->kept',
            "kept",
        ),
        (
            '<p title="a > b">kept<span hidden>no<span>t</span> this</span></p><script>x',
            "kept",
        ),
        (
            "<header>Site</header><nav>Menu</nav><article><header><h1>Head</h1></header><p>Text"
            "<aside>Side</aside><div class='ad-slot'>Advert</div><form>Sign up</form>"
            "<ul><li>one<li>two</ul><table><tr><td>x<td>y<tr><td>z</table><footer>Tags</footer>"
            f"</article><section id=comments><article>{BODY}</article></section>",
            "Head Text one two x y z",
        ),
        (
            f"<form><div class='sidebar-left'><h1>Head</h1><p>{BODY}</div></form>",
            f"Head {BODY}",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div>"
            f"<div><p>{BODY} <a href=x>link</a></p></div><div>Small print</div>",
            f"{BODY} link",
        ),
        (
            f"<div><h1>Head</h1><p>{BODY}</div><article>A teaser</article>",
            f"Head {BODY}",
        ),
        (
            f"<div><div class=t><h1>Head</h1><p>{BODY}</div><div class=t><p>Part two</div></div>"
            "<div>Small print</div>",
            f"Head {BODY} Part two",
        ),
        (
            f"<div><h2>Head</h2><div class=t><p>{BODY}<span class=ad>Buy</span></div>"
            "<div class=u><div><b>Ann</b><p>Nice</div><div><b>Bo</b><p>Thanks</div></div></div>",
            f"Head {BODY}",
        ),
        (
            "<div id=header><h1>Site</h1></div><div class=post-header><h1>Head</h1></div><p>Text",
            "Head Text",
        ),
        (
            "<table><tr><td><a href=/>Home</a><td><h1>Head</h1>Some text<br>and more<td>Box",
            "Head Some text and more",
        ),
        (
            "<article><p>See<ul><li><a href=x>this</a></ul><article>Nice!</article>",
            "See this",
        ),
        (
            f"<div class='post sponsored'><h1>Head</h1></div><div id=comments>{BODY}",
            "Head",
        ),
        (
            "<div class=c1>Box</div><div class=c2><h1>Head</h1><p>Text</div>",
            "Head Text",
        ),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#0;", "\ufffd A \ufffd"),
        ("<p>a <!-->b <!--->c <!-- no --!>d", "a b c d"),
        (
            '<p>a <svg><title/></svg><iframe src="x" />b<script src=//x/>no</script>',
            "a b",
        ),
        ("<p>un<span hidden>no</span>broken<svg><path/></svg>, too", "unbroken, too"),
        ("<p>kept<span hidden>never closed", "kept"),
        ("<div><a href=/><svg></svg>Home</a></div><p>Text", "Text"),
        ("<article>one</p>two", "one two"),
        (
            "<article>Text<cookie-banner>OK?</cookie-banner><canvas>No canvas</canvas>",
            "Text",
        ),
        (
            f"<form><nav>Menu</nav><div class=content><h2>Head</h2><p>{BODY}",
            f"Head {BODY}",
        ),
        (
            f"<div class='layout sidebar-left'><article><p>{BODY}</article><aside>Side",
            BODY,
        ),
        (f"<header>Site<nav><a href=/>Home</a><article><p>{BODY}</article>", BODY),
        (
            f"<nav>Menu</nav><section id=comments><article>{BODY}</article></section>",
            "",
        ),
        (
            f"<div class=lead><h1>Head</h1><p>{BODY}</div><div><p>{BODY}",
            f"Head {BODY} {BODY}",
        ),
        ("<article>one</article><article>two</article>", "two"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>" + "word " * 500_000, "word " * 499_999 + "word"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_page_text_without_style_tree(html, text):
    assert extract_page_text(Page("host", html, {}), {}, THRESHOLD) == text


def test_importance_is_entropy_over_pages(spark):
    layouts = [
        "<p>same</p>",
        "<p>same</p>",
        "<p>else</p>",
        "<p>same</p><p>more</p>",
        "<p>last</p>",
    ]
    rows = [(i, "http://site/", html) for i, html in enumerate(layouts)]
    tree_df = site_style_tree(
        pages(spark, [*rows, (9, "http://elsewhere/", layouts[0])])
    )
    repeated_text, unique_text, paragraph, page = tree_df.sort(
        "styles", "importance"
    ).collect()
    assert (page.pages, page.styles, paragraph.presentation) == (4, 2, 0)
    assert page.presentation == approx(-0.75 * log(0.75, 4) - 0.25 * log(0.25, 4))
    assert (repeated_text.importance, unique_text.importance) == (
        approx(1 - log(2, 4)),
        1,
    )
    assert paragraph.importance == approx((0.5 + 1 + 0.75 + 1) / 4)
    weighted_presentation = (1 - 0.9**2) * page.presentation
    assert page.importance == approx(
        weighted_presentation + (1 - weighted_presentation) * paragraph.importance
    )


def test_sites_without_semantic_markup_match_reference_style_tree(spark):
    rows, articles, importances = [], [], []
    for site in range(6):
        doms, texts = plain_style_tree.generate_site(random.Random(site), pages=25)
        tree = plain_style_tree.merge_elements(doms)
        assert [
            plain_style_tree.main_text(dom, tree, THRESHOLD) for dom in doms
        ] == texts
        rows += [
            (len(rows) + i, f"http://site{site}/", dom.html())
            for i, dom in enumerate(doms)
        ]
        articles += texts
        importances += (
            tree.all_importances()
            + plain_style_tree.compute_site_wide_importances(doms)
        )

    pages_df = pages(spark, rows).coalesce(2)
    actual = sorted(row.importance for row in site_style_tree(pages_df).collect())
    assert actual == approx(sorted(importances), abs=1e-6)
    assert [
        row.text for row in extract_main_text(pages_df).sort("page_id").collect()
    ] == articles
    texts_without_tree = (
        extract_page_text(Page("", html, {}), {}, THRESHOLD) for *_, html in rows
    )
    assert not set(texts_without_tree) & set(articles)


def test_preserves_articles_with_misleading_attributes_or_split_content(spark):
    topics = (
        "related-work",
        "social-impact",
        "side-effects",
        "binary-search",
        "search",
    )
    sections = "".join(
        f"<section id={t}><h2>On {t}</h2><p>{{1}} {t}</section>" for t in topics
    )
    full_text = "{0} {1} {2}"
    sectioned_text = " ".join(["{0}", *(f"On {t} {{1}} {t}" for t in topics)])
    layouts = {
        "<article class='post comments-open'><h2>{0}</h2><p>{1}<p>{2}": full_text,
        "<div class='page sidebar-right'><article><h2>{0}</h2><p>{1}<p>{2}": full_text,
        "<div class='page sidebar-right'><div><h2>{0}</h2><p>{1}<p>{2}": full_text,
        f"<article><h1>{{0}}</h1>{sections}": sectioned_text,
        "<div class=lead><h1>{0}</h1><p>{1}</div><div class=rest><p>{2}</div>": full_text,
        "<article><h1>{0}</h1><p>{1}<p>Subscribe to our newsletter<p>{2}": full_text,
        "<h1>Our site</h1><h2>{0}</h2><p>{1}<p>{2}<h3>Newsletter</h3><p>Subscribe": full_text,
        "<div class=cookie-bar>{3}</div><h1>{0}</h1><p>{1}<div class=ad>{3}</div><p>{2}"
        "<div id=comments><p>{3}<p>{3}</div><div class=sidebar>{3}</div>": full_text,
        "<header><h1>{0}</h1></header><p>{1}<table><tr><th>Price<td>{2}": "{0} {1} Price {2}",
    }
    rows, expected = [], []
    for site, (html, text) in enumerate(layouts.items()):
        for article_id in [*range(30), *[0] * 40]:
            parts = [
                generate_text(4 * article_id + i, num_words)
                for i, num_words in enumerate((3, 50, 4, 12))
            ]
            rows.append(
                (len(rows), f"http://site{site}/{len(rows)}", html.format(*parts))
            )
            expected.append(text.format(*parts))
    result_df = extract_main_text(pages(spark, rows).coalesce(2)).sort("page_id")
    assert [row.text for row in result_df.collect()] == expected


def test_preserves_near_duplicate_articles_and_removes_frequent_notices(spark):
    html = """<div class=a>Welcome to our site</div><div class=b><h2>{}</h2><p>{}{notice}<p>{}
        <p>{}</div><div class=c>{offer}</div><div class=d>{legal}</div>"""
    rows, expected = [], []
    for site, num_duplicates in enumerate((0, 25, 40)):
        for page_num in range(50):
            article_id = 0 if page_num < num_duplicates else page_num
            parts = [
                generate_text(3 * article_id + i, num_words)
                for i, num_words in enumerate((3, 40, 30))
            ]
            parts.append(f"Read {page_num} times")
            boilerplate = {
                "notice": "<p>Subscribe to our newsletter"
                * bool(num_duplicates or page_num % 3),
                "offer": f"Our offer: {generate_text(900 + page_num % 2, 20)}",
                "legal": (
                    f"Our terms: {generate_text(800, 20)}"
                    if page_num < 48
                    else "New terms"
                ),
            }
            rows.append(
                (len(rows), f"http://site{site}/", html.format(*parts, **boilerplate))
            )
            expected.append(" ".join(parts))
    result_df = extract_main_text(pages(spark, rows).coalesce(2)).sort("page_id")
    assert [row.text for row in result_df.collect()] == expected


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_removes_boilerplate_with_page_specific_wrappers(spark, broadcast_nodes):
    html = """<div class="post about-{topic}"><div class=a>Welcome to our site</div><div class=b>
        <h2>{}</h2><p>{}<p>Subscribe to our newsletter<table><tr><td>{}<td>{}</table></div>
        <div class=c>1</div></div>"""
    rows, expected = [], []
    for site, (num_topics, num_duplicates) in enumerate([(26, 0), (26, 20), (8, 0)]):
        for page_num in range(26):
            article_id = 0 if page_num < num_duplicates else page_num
            # On some pages the first cell's text matches the last boilerplate div but must be kept.
            parts = [
                generate_text(article_id, 3),
                generate_text(50 + article_id, 40),
                str(page_num % 5),
                f"{page_num} views",
            ]
            page = html.format(*parts, topic=ascii_lowercase[page_num % num_topics])
            rows.append((len(rows), f"http://site{site}/", page))
            expected.append(" ".join(parts))
    result_df = extract_main_text(
        pages(spark, rows).coalesce(2), broadcast_nodes=broadcast_nodes
    )
    assert [row.text for row in result_df.sort("page_id").collect()] == expected


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_infers_site_template_and_preserves_edge_case_rows(spark, broadcast_nodes):
    duplicate_html = "<div class=x><h1>Same</h1><p>everywhere</p></div>"
    rows = [
        (
            i,
            f"https://{'Ss'[i % 2]}ite.example:8{i}/{i}",
            make_page_without_semantic_markup(i),
        )
        for i in range(5)
    ]
    expected = [
        (i, f"Title {i} {generate_text(10 + i, 20)} End of {i}") for i in range(5)
    ]
    rows += [(7, "http://mirror/", duplicate_html)] * 3 + [
        (None, None, duplicate_html),
        (8, "", None),
        (9, "x", ""),
    ]
    expected += [(7, "Same everywhere")] * 3 + [
        (None, "Same everywhere"),
        (8, ""),
        (9, ""),
    ]
    result_df = extract_main_text(
        pages(spark, rows).coalesce(2), broadcast_nodes=broadcast_nodes
    )
    assert Counter((row.page_id, row.text) for row in result_df.collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_sample_page_text_matches_article_element(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    article_expr = "regexp_extract(html, '(?s)<article>(.*)</article>')"
    expected_df = read_table(spark, input_dir, "pages").selectExpr(
        "page_id", f"regexp_replace({article_expr}, '<[^>]*>', ' ') AS article"
    )
    joined_rows = page_texts(spark, input_dir).join(expected_df, "page_id").collect()
    assert len(joined_rows) == expected_df.count()
    for row in joined_rows:
        assert row.text == " ".join(
            unescape(row.article).split()
        ) and row.n_chars == len(row.text)
