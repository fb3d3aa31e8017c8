"""All pages defined in this module are synthetic."""

import random
import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm.block_features import (
    BLOCK_FEATURES,
    ARTICLE_START_FEATURES,
    PageFeatures,
)
from hexloom.llm.decision_tree import Split, predict_probabilities, fit_tree
from hexloom.llm.html_blocks import extract_text_blocks
from hexloom.llm.jobs import default_block_tree, page_main_texts
from hexloom.llm.labelled_pages import labelled_page
from hexloom.llm.main_text import (
    extract_main_text,
    train_block_classifier,
    extract_page_text,
)
from tests.llm.orderly_pages import orderly_page
from tests.llm.support import CONFLICTING_COLUMNS, row_counts, get_executed_plan, table
from tests.llm.written_pages import (
    FOOTER,
    MENU,
    MISLEADING_PAGES,
    SITES,
    HELD_OUT_SITES,
    with_expected,
    without_names,
)

PAGE_SCHEMA = "page_id long, html string"
STORY = " ".join(
    ["The river rose slowly through the night, and the village moved its boats uphill."]
    * 4
)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
EXPECTED = f"Flood {STORY} Yes. See the map for more. {STORY}"
ARTICLE = f"<h1>Flood</h1><p>{STORY}<p>Yes.<p>See <a href=/map>the map</a> for more.<p>{STORY}</p>"
HTML_FRAGMENTS = [
    *"<>/=\"' &;a!-",
    "<p",
    "<li",
    "<a href",
    "</",
    "script",
    "<svg",
    "<main>",
]
LAYOUTS = [
    f"""<header><h1>Daily</h1>All the news</header><nav>{LINKS}</nav><main><article>{ARTICLE}
        <aside>Buy a boat today and save</aside><footer>Filed under weather</footer></article>
        <section id=comments><article><p>{STORY}</p></article></section></main><footer><p>{STORY}</footer>""",
    f"""<body class="has-sidebar"><div class="cookieBanner"><p>{STORY}</p></div><div id="menu">{LINKS}</div>
        <div class="wrap with-sidebar"><div class="post-body">{ARTICLE}
        <form><p>{STORY}<button>Send</button></form></div>
        <div class="sidebar"><p>{STORY}</p></div></div><div class="comment-content">{STORY}</div>""",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{LINKS}<div>Copyright 2024</div></table>",
    f"<div><div><p>{STORY}</p></div><div>{ARTICLE}</div><div>{f'<div><b>Ann</b><p>{STORY}</div>' * 4}</div></div>",
    f"<form><div>A short notice</div><main>{ARTICLE}{LINKS}</main></form>",
    f"<form id=page-form><nav>{LINKS}</nav><div>{ARTICLE}</div><div class=comments><p>{STORY}</div></form>",
    f"""<header><h1>Daily</h1></header><div class="layout sidebar-right"><article class="post ad-free">{ARTICLE}
        <div class=ad><p>{STORY}</div></article><div class=sidebar><p>{STORY}</div></div>""",
]


@pytest.fixture(scope="module")
def tree(spark):
    return default_block_tree(spark)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>c<br>d \n\t e</P>f", ["abc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600; &copy&nbsp;x &unknown; 1 < 2",
            ["<p> &amp; 😀 © x &unknown; 1 < 2"],
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>a='</p><p>'</script >b<!-- <p>c --><?x?>d",
            ["bd"],
        ),
        ("""<a title="a > b" href='>'>link</a><img alt=it's>""", ["link"]),
        (
            "<div hidden>a<p>b</div><i style='display: none'>c</i><select><option>d</select><svg/>e",
            ["e"],
        ),
        ("<p>before <span class=ad>buy</span> after", ["before buy after"]),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};",
            ["A \ufffd"],
            id="references of thousands of digits",
        ),
        ("kept<script>never closed<p>text", ["kept"]),
        ("kept<!-- never closed<p>text", ["kept"]),
        ("</div></p>kept<a href='cut", ["kept"]),
    ],
)
def test_blocks_contain_only_visible_text(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_unclosed_elements_do_not_leak_class_names_to_siblings():
    page = PageFeatures(
        "<p class=ad>a<p>b <a href=x>c</a><ul><li class='x share-box'>d<li>e</ul>"
    )
    assert [
        row[ARTICLE_START_FEATURES.index("furniture_class")]
        for row in page.opening_features()
    ] == [1, 0, 0.5, 0]
    assert [block.link_density for block in page.blocks] == [0, 0.5, 0, 0]


@pytest.mark.parametrize(
    "html",
    [
        "<form><h1>Sign in</h1><p>Enter your name and password</form>",
        f"<div class=comments><h1>Comments</h1><p>{STORY}</div>",
        f"<article>Brief.</article><div class=sidebar><h1>About us</h1><p>{STORY}</div>",
        f"<h1>Brief</h1><div class=sidebar><h1>About us</h1><p>{STORY}</div>",
    ],
    ids=["short form", "comments alone", "beside an article", "beside a headline"],
)
def test_boilerplate_with_own_heading_is_not_treated_as_content_wrapper(tree, html):
    assert extract_page_text(html, tree) == " ".join(
        block.text for block in extract_text_blocks(html)[:-2]
    )


class ReferenceWordCounter(HTMLParser):
    """Count total words and linked words between block-level tags."""

    def __init__(self, html: str):
        super().__init__()
        self.counts, self.in_link = [[0, 0]], False
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self.in_link = tag == "a"

    def handle_endtag(self, tag):
        self.in_link = False
        self.counts += [[0, 0]] * (tag not in ("a", "b", "br", "img", "label"))

    def handle_data(self, data):
        self.counts[-1][0] += len(data.split())
        self.counts[-1][1] += len(data.split()) * self.in_link


def test_block_and_neighbour_features_match_reference_parser():
    rng = random.Random(4)
    for html in (orderly_page("mixed", rng)[0] for _ in range(50)):
        stats = [
            (0, 0),
            *(
                (words, linked / words)
                for words, linked in ReferenceWordCounter(html).counts
                if words
            ),
            (0, 0),
        ]
        expected = [
            current + before + after
            for before, current, after in zip(stats, stats[1:], stats[2:])
        ]
        rows = PageFeatures(html).block_features(0)
        assert [row[:6] for row in rows] == expected and len(rows[0]) == len(
            BLOCK_FEATURES
        )


@pytest.mark.parametrize("name", MISLEADING_PAGES)
def test_extracts_text_without_comments_despite_misleading_markup(tree, name):
    for html, expected in map(
        with_expected, (MISLEADING_PAGES[name], MENU + MISLEADING_PAGES[name] + FOOTER)
    ):
        assert extract_page_text(html, tree) == expected


@pytest.mark.parametrize("name", SITES)
def test_extracts_exact_text_from_handwritten_pages(tree, name):
    html, expected = with_expected(SITES[name])
    assert extract_page_text(html, tree) == expected


def test_extracts_article_inside_form_regardless_of_length(tree):
    for words in (" ".join(["word"] * count) for count in range(1, 130)):
        assert (
            extract_page_text(
                f"<form><article><h1>Flood</h1><p>{words}</article></form>", tree
            )
            == f"Flood {words}"
        )


@pytest.mark.parametrize(
    "pages", [MISLEADING_PAGES | SITES, HELD_OUT_SITES], ids=["known", "unseen"]
)
@pytest.mark.parametrize(("change", "least"), [(str, 0.99), (without_names, 0.96)])
def test_word_f1_on_handwritten_pages_with_and_without_name_hints(
    tree, pages, change, least
):
    overlap = total = 0
    for html, expected in map(with_expected, pages.values()):
        actual_words = Counter(extract_page_text(change(html), tree).split())
        expected_words = Counter(expected.split())
        overlap = overlap + (actual_words & expected_words).total()
        total = total + (actual_words + expected_words).total()
    assert 2 * overlap >= least * total


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(tree, html):
    assert extract_page_text(html, tree) == " ".join(
        extract_page_text(html, tree).split()
    )
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_text_blocks(html)
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", '<a b="', "<!--", "</x>", "<b>x", "<script ", "<"]
)
def test_degenerate_markup_takes_linear_time(unit):
    assert len(extract_text_blocks(unit * 100_000)) <= 1


@pytest.mark.parametrize(
    "unit", ["<div>x", "<div><h2>x</h2>", "<section><p>x</p></section>"]
)
def test_features_of_deep_or_long_pages_take_linear_time(unit):
    page = PageFeatures(unit * 20_000)
    assert len(page.opening_features()) == len(page.block_features(10_000)) == 20_000


def test_decision_tree_splits_on_informative_features():
    words = np.repeat([2.0, 30.0], 8)
    links = np.tile([0.0, 1.0], 8)
    tree = fit_tree(
        {"words": words, "links": links},
        (words > 10) & (links == 0),
        max_depth=5,
        min_gain=1,
    )
    assert tree == Split("words", 16.0, False, Split("links", 0.5, True, False))
    assert predict_probabilities(
        tree, ["links", "words"], [(0, 30), (1, 30), (0, 2)]
    ) == [1, 0, 0]


def test_extracts_article_from_every_layout(spark, tree):
    result = extract_main_text(
        table(spark, list(enumerate(LAYOUTS)), PAGE_SCHEMA), tree
    )
    assert "Exchange" not in get_executed_plan(result)
    assert [row.text for row in result.collect()] == [EXPECTED] * len(LAYOUTS)


@pytest.mark.parametrize(
    ("make", "style", "least"),
    [
        *(
            (orderly_page, *case)
            for case in [("sections", 0.99), ("classes", 0.99), ("bare", 0.9)]
        ),
        *(
            (labelled_page, *case)
            for case in [("sections", 0.97), ("classes", 0.97), ("bare", 0.9)]
        ),
    ],
)
def test_word_f1_on_held_out_pages(spark, tree, make, style, least):
    rng = random.Random(99)
    pages = table(
        spark, [make(style, rng) for _ in range(200)], "html string, main array<string>"
    )
    rows = extract_main_text(pages, tree).collect()
    actual_words = Counter(word for row in rows for word in row.text.split())
    expected_words = Counter(
        word for row in rows for block in row.main for word in block.split()
    )
    assert (
        2 * (actual_words & expected_words).total()
        >= least * (actual_words + expected_words).total()
    )


def test_extraction_handles_edge_cases(spark, tree):
    long_page = f"<article>{f'<p>{STORY}' * 5000}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}"),
        (None, LAYOUTS[0]),
        (None, LAYOUTS[0]),
        (4, long_page),
    ]
    result = extract_main_text(
        table(spark, rows, PAGE_SCHEMA).selectExpr("*", "1 AS text", "2 AS blocks"),
        tree,
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, EXPECTED),
        (None, EXPECTED),
        (4, " ".join([STORY] * 5000)),
    ]
    assert row_counts(
        result.filter("blocks = 2").drop(*CONFLICTING_COLUMNS, "blocks")
    ) == Counter(expected)
    assert extract_main_text(table(spark, [], PAGE_SCHEMA), tree).collect() == []
    untrained_model = train_block_classifier(
        table(spark, [], "html string, main_blocks array<string>")
    )
    assert extract_page_text("<nav>Home</nav><p>Text", untrained_model) == "Home Text"


def test_job_returns_the_article_of_each_sample_page(spark, data_dir, sample_rows):
    expected = Counter()
    for page in sample_rows("pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert row_counts(page_main_texts(spark, data_dir)) == expected
