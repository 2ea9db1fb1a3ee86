"""Tests for HTML main text extraction. All pages defined here are synthetic, including the malformed ones."""

import html
import re
from itertools import product

import numpy as np
import pytest

from fareloom.llm import queries
from fareloom.llm.html_dom import parse_pages
from fareloom.llm.html_extraction import decode_tree, train_text_extractor
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_only_columns_replaced,
    in_order,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TITLE = "A title of some words"
FIRST = prose(1, 70) + "."
SECOND = "A short one."
THIRD = prose(3, 45) + "."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in prose(4, 6).split()
)
ASIDE = prose(5, 40)
REMARK = prose(6, 90)
LEGAL = "© 2024 A site. " + prose(7, 8)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header><h1>{TITLE}</h1>
        </header>{BODY}<footer>Filed under news</footer></article><section id="comments"><h2>Replies</h2>
        <article><p>{REMARK}</p></article></section></main><aside><p>{ASIDE}</p></aside><footer>{LEGAL}</footer>""",
    "named": f"""<div id="cookieBar">We use cookies. {ASIDE}</div><div class="wrap has-sidebar"><div class="post">
        <h1>{TITLE}</h1><div class="entry-content"><p>{FIRST}</p><div class="ad-slot">{prose(8, 15)}</div>
        <p>{SECOND}<p>{THIRD}</div></div><div class="sidebar"><p>{ASIDE}</p></div></div>
        <div class="comment-list"><div><p>{REMARK}</p></div></div><div class="site-footer">{LEGAL}</div>""",
    "nameless": f"""<div class="k1"><ul>{LINKS}</ul></div><div class="k2"><div class="k3"><h1>{TITLE}</h1>{BODY}</div>
        <div class="k4"><h3>Said</h3><div><b>ann</b><p>{ASIDE}</p></div><div><b>bo</b><p>{REMARK}</p></div></div></div>
        <div class="k5">{LEGAL}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br><br>{THIRD}
        <td><form><label>Your address</label><input name=a><button>Join</button></form></table><div>{LEGAL}</div>""",
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return train_text_extractor(table(spark, PAGES_SCHEMA, []))


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x41; &copy &bogus; 1 < 2",
            ["<p> &amp; éA © &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>var p="</p>"</script><STYLE>p{}</style ><!-- <p>c -->x',
            ["x"],
        ),
        (
            '<p title="a > b">x</p><p hidden>y<b>z</b></p><i style="display: none">w</i><svg><text>v</text></svg>',
            ["x"],
        ),
        ("</div>a</p>b<ul><li>c<li>d</ul><script>never closed", ["a", "b", "c", "d"]),
        ("<div>" * 5000 + "deep" + "<a " * 5000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=[
        "blocks",
        "characters",
        "scripts",
        "hidden",
        "unbalanced",
        "deep",
        "huge number",
    ],
)
def test_parses_pages_into_text_runs(page, runs):
    assert list(filter(None, parse_pages([page]).texts)) == runs


def test_decode_tree_finds_optimal_consistent_labeling():
    forest = parse_pages(["<div><p>a</p><ul><li>b</ul></div>c", "d"])
    labelings = np.array(list(product([False, True], repeat=len(forest.parent))))
    valid_labelings = labelings[(labelings <= labelings[:, forest.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(1).normal(size=(50, len(forest.parent))):
        assert (
            decode_tree(forest, log_odds)
            == valid_labelings[(valid_labelings @ log_odds).argmax()]
        ).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert extractor.main_texts([LAYOUTS[layout].encode()]) == [
        f"{TITLE} {FIRST} {SECOND} {THIRD}"
    ]


def test_extract_handles_edge_cases(spark, extractor):
    long_text = " ".join([TITLE] + [FIRST] * 1500)
    long_page = f"<nav>{LINKS}</nav><article><h1>{TITLE}</h1>{f'<p>{FIRST}</p>' * 1500}</article>"
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        *[(None, "u", long_page)] * 2,
    ]
    rows = extractor.extract(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)).selectExpr(
            "*", "7 AS text"
        )
    ).collect()
    assert in_order((row.page_id, row.text) for row in rows) == [
        *[(None, long_text)] * 2,
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert_only_columns_replaced(rows)
    assert extractor.extract(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_learns_site_specific_layout_from_labeled_pages(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        article = prose(seed, 30 + seed)
        return (
            f"<article><p>{prose(-seed - 100, 50)}</p></article><footer><pre>{article}</pre></footer>",
            article,
        )

    labeled_df = table(
        spark,
        "html string, article string",
        [*map(make_labeled_page, range(60)), (None, None)],
    )
    unseen_page, expected = make_labeled_page(61)
    site_extractor = train_text_extractor(
        labeled_df, article_column="article", layouts=20
    )
    assert site_extractor.main_texts([unseen_page.encode()]) == [expected]


def test_extracts_articles_from_sample_pages(spark, medium):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(queries.read_table(spark, medium.folder, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_rows(queries.extract_main_text(spark, medium.folder)) == expected
    )
