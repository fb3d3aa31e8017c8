"""A small dataset of labelled web pages, for users without their own training data.

The pages are synthetic. Each is assembled from the hand-labelled templates below in one of four markup
styles: HTML5 semantic elements, class names and ids, no semantic hints, or a mix of these. As on real pages,
class names and ids are often misleading: an article, its sections or its wrapper may be named like
boilerplate. The text is filler, since the classifier uses little about the words beyond their count.
"""

import random
import re
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hexloom.llm.html_blocks import extract_text_blocks

STYLES = ("sections", "classes", "bare", "mixed")

# Template syntax: {3-9} expands to three to nine words, [...] to a link, and (...)* to one to six repetitions.
_HEADLINES = (
    *("<h1>{1-12}</h1>",) * 5,
    "<h1>{1-3}</h1>",
    "<h1>[{1-10}]</h1>",
    "<h1>{0-3} comments {2-6}</h1>",
    "<h2>{1-10}</h2>",
    "<h2>{1-4}</h2>",
    "<h2>[{1-10}]</h2>",
    "",
    "",
)
_BYLINES = ("<p>{2-8}</p>", "<p>{1-2} [{2-2}] {2-4}</p>", "<p>{12-30}</p>")
_PARAGRAPHS = (
    "<p>{25-140}</p>",
    "<p>{10-60}</p>",
    "<p>{1-12}</p>",
    "<p>{8-50} [{1-5}] {5-40}</p>",
    "<p>{1-5} [{1-3}] {1-6}</p>",
    "<p><b>{2-6}</b> {10-40}<br>{5-30}</p>",
)
_SUBHEADINGS = (
    *("<h2>{1-4}</h2>", "<h2>{1-8}</h2>", "<h3>{1-6}</h3>") * 4,
    "<h2>{0-2} comments {3-6}</h2>",
)
_ARTICLE_INSERTS = (
    "<ul>(<li>{1-16}</li>)*</ul>",
    "<ol>(<li><p>{5-30}</p></li>)*</ol>",
    "<ul>(<li>[{1-3}] {5-16}</li>)*</ul>",
    "<dl>(<dt>{1-3}</dt><dd>{3-25}</dd>)*</dl>",
    "<blockquote>{6-40}</blockquote>",
    "<blockquote><p>{6-40}</p></blockquote>",
    "<pre>{2-30}</pre>",
    "<div><pre>{2-30}</pre></div>",
    '<pre><span class="code-comment">{2-12}</span></pre>',
    "<table>(<tr><td>{1-4}</td><td>{1-4}</td></tr>)*</table>",
    "<figure><img src=a.png><figcaption>{3-14}</figcaption></figure>",
    "<p>{1-4} [{2-8}]</p>",
    "<div>{25-90}</div>",
)

# Boilerplate entries are (content template, HTML5 element, class name or id).
_HEADER_BOILERPLATE = (
    ("<div>[{1-3}]</div><div>{3-8}</div>", "header", "header"),
    ("<h1>{1-3}</h1><p>{3-9}</p>", "header", "masthead"),
    ("<h1>[{1-3}]</h1><ul>(<li>[{1-2}]</li>)*</ul>", "header", "header"),
    ("<h1>{1-3}</h1>{0-5}", "header", "header"),
    ("<h1>[{1-3}]</h1><div>{0-6}</div>", "header", "header"),
    ("<ul>(<li>[{1-2}]</li><li>[{1-1}]</li>)*</ul>", "nav", "menu"),
    ("<ul>(<li>[{1-2}]</li>)*<li>{1-2}</li></ul>", "nav", "navigation"),
    ("([{1-2}] | )*", "nav", "breadcrumbs"),
    ("<p>{8-40} [{1-3}]</p>", "dialog", "cookie-notice"),
    ("{6-30}", "dialog", "cookie"),
    ("<p>{30-90}</p>", "aside", "notice"),
    ("{2-24}", "aside", "ad"),
)
_INLINE_BOILERPLATE = (
    ("{1-20}", "aside", "advert"),
    ("<p>{8-70}</p>", "aside", "ad"),
    ("<p>{0-8} [{2-8}]</p>", "aside", "promo"),
    ("<p>{6-70}</p><label>{0-2}</label>", "form", "newsletter"),
    ("<h3>{1-4}</h3><p>{6-20}</p><label>{1-2}</label>", "form", "signup"),
    ("<h3>{1-3}</h3><ul>(<li>[{3-9}]</li>)*</ul>", "section", "related"),
    ("<ul>(<li>[{3-9}]</li>)*</ul>", "div", "box"),
    ("<li>[{1-3}]</li>(<li>[{1-6}]</li>)*", "ul", "list"),
    ("{0-2} ([{1-2}] )*", "div", "share"),
    ("{2-9} [{0-2}]", "footer", "footer"),
)
_SIDEBAR_BOILERPLATE = (
    ("<h3>{1-3}</h3><ul>(<li>[{3-10}]</li>)*</ul>", "aside", "related"),
    (
        "<h4>{1-3}</h4><div>{8-40}</div><ul>(<li>[{1-3}] {0-1}</li>)*</ul>",
        "aside",
        "sidebar",
    ),
    ("<h2>{1-2}</h2><p>{8-70}</p>", "aside", "sidebar"),
    ("<p>{20-80}</p>", "aside", "sidebar"),
    ("<h1>{1-2}</h1><p>{3-9}</p><label>{0-2}</label>", "form", "login"),
    ("<div>{4-16}</div><label>{1-2}</label>", "form", "signup"),
    ("<p>{6-24}</p>", "div", "box"),
    ("(<article><h3>[{3-8}]</h3><p>{6-24}</p></article>)*", "section", "recommended"),
    ("{4-16} [{1-3}]", "div", "ad"),
)
# Hard negatives: boilerplate that looks more like an article than a short article on the same page does.
_ARTICLE_DISTRACTORS = (
    "<h1>{1-4}</h1><p>{20-120}</p>",
    "<h2>{1-4}</h2>(<p>{20-60}</p>)*",
)
_FOOTERS = (
    ("<div>([{1-2}] )*</div><p>{4-22}</p>", "footer", "footer"),
    ("{2-20}", "footer", "copyright"),
    ("<p>{20-80}</p>", "footer", "footer"),
)
_COMMENT_HEADINGS = (
    "Comments",
    "12 comments",
    "{1-1} comments",
    "{1-2} replies",
    "3 responses {1-2}",
    "{1-3}",
    "",
    "",
)
_COMMENT_SECTION_NAMES = ("comments", "comments", "replies", "talk")
_COMMENTS = (
    "<div>[{1-2}] {2-4}</div><p>{4-70}</p><div>[{1-1}]</div>",
    "<b>{1-3}</b><p>{4-120}</p>",
    "<p>{1-5}</p><p>{4-90}</p>[{1-1}]",
    "<h4>{1-3}</h4><p>{4-70}</p><p>[{1-1}]</p>",
    "<p><b>{1-2}</b> {4-80} [{0-1}]</p>",
    "{4-90}",
)

# Templates for full pages with no main text.
_NON_ARTICLE_PAGES = (
    "<nav><ul>(<li>[{1-2}]</li>)*</ul></nav><footer>{0-20}</footer>",
    "<div><ul>(<li>[{1-6}]</li>)*</ul></div>",
    "<aside><h2>{0-3}</h2><p>{5-70}</p></aside><footer><p>{0-40}</p></footer>",
    "<form><h1>{1-3}</h1><p>{3-8}</p><label>{0-2}</label></form>",
    "<div><h1>Comments</h1>(<p>{8-100}</p>)*</div>",
)

# Boilerplate keywords that also appear in article class names and ids, as a topic or a layout modifier.
_MISLEADING_CLASS_WORDS = "ad comment comments cookie form header legal menu notice search share side sidebar social widget".split()
_NEUTRAL_CLASS_WORDS = (
    "area block box column inner item layout open page right site theme wrap".split()
)


class _PageGenerator:
    """Generates one page and records the HTML of its main text."""

    def __init__(self, style: str, chance: random.Random):
        self.style = style
        self.chance = chance
        self.main = []

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def filled(self, template: str) -> str:
        def generate_words(match: re.Match) -> str:
            start = self.chance.randrange(10**6)
            count = self.chance.randint(int(match[1]), int(match[2]))
            return " ".join(f"w{i}" for i in range(start, start + count))

        expanded = re.sub(
            r"\((.*?)\)\*", lambda match: match[1] * self.chance.randint(1, 6), template
        )
        return (
            re.sub(r"\{(\d+)-(\d+)}", generate_words, expanded)
            .replace("[", '<a href="/">')
            .replace("]", "</a>")
        )

    def main_part(self, templates: tuple[str, ...]) -> str:
        self.main.append(self.filled(self.chance.choice(templates)))
        return self.main[-1]

    def compound(self, name: str, *extra_word_counts: int) -> str:
        words = [
            name,
            *self.chance.sample(
                _NEUTRAL_CLASS_WORDS, self.chance.choice(extra_word_counts)
            ),
        ]
        return "-".join(self.chance.sample(words, len(words)))

    def misleading(self, probability: float, *extra_word_counts: int) -> str:
        has_name = self.style != "bare" and self.sometimes(probability)
        return (
            self.compound(
                self.chance.choice(_MISLEADING_CLASS_WORDS), *extra_word_counts
            )
            if has_name
            else ""
        )

    def wrapped(
        self,
        content: str,
        element: str,
        name: str,
        extra_name: str = "",
        marked: bool = False,
    ) -> str:
        """Wrap content in a container element.

        Set ``marked`` for content that needs a semantic tag, class or id to be distinguished from main text.
        It is omitted if the style provides no such hint.
        """
        mixed_styles = ["sections", "classes", "both", *["bare"] * (not marked)]
        style = (
            self.chance.choice(mixed_styles) if self.style == "mixed" else self.style
        )
        if marked and (
            style == "bare" or style == "sections" and element in ("div", "section")
        ):
            return ""
        tag = element if style in ("sections", "both") else "div"
        names = (
            f"{self.compound(name, 0, 0, 1)} {extra_name}"
            if style in ("classes", "both")
            else extra_name
        )
        attribute = "id" if len(names.split()) == 1 and self.sometimes(0.3) else "class"
        return f'<{tag} {attribute}="{names.strip()}">{content}</{tag}>'

    def furniture(
        self, templates: tuple[tuple[str, str, str], ...], *sample_sizes: int
    ) -> str:
        sampled = self.chance.sample(templates, self.chance.choice(sample_sizes))
        return "".join(
            self.wrapped(
                self.filled(content),
                element,
                name,
                marked=templates is _INLINE_BOILERPLATE and "[" not in content,
            )
            for content, element, name in sampled
        )

    def comments(self, in_article: bool = False) -> str:
        title = self.chance.choice(_COMMENT_HEADINGS)
        level = self.chance.choice("2334")
        comment = self.wrapped(
            self.chance.choice(_COMMENTS),
            self.chance.choice(["article", "div", "div"]),
            "comment",
        )
        list_template = self.chance.choice(
            [f"({comment})*"] * 3
            + [f"<ol>(<li>{comment}</li>)*</ol>", "(<p>{8-100}</p>)*"]
        )
        list_template = (
            f"({self.chance.choice(_COMMENTS[:4])})*"
            if self.sometimes(0.15)
            else list_template
        )
        thread = self.filled(f"<h{level}>{title}</h{level}>{list_template}")
        if re.search("[a-z]", title):
            return (
                thread
                if self.sometimes(0.3)
                else self.wrapped(
                    thread, "section", self.chance.choice(_COMMENT_SECTION_NAMES)
                )
            )
        return self.wrapped(
            thread,
            "section",
            "comments",
            marked=in_article and comment not in list_template,
        )

    def body(self, in_sections: bool) -> list[str]:
        parts = []
        for _ in range(
            self.chance.choice([1, 1, 2, 3] if in_sections else [1, 1, 2, 3, 4, 7, 12])
        ):
            if parts and not in_sections and self.sometimes(0.15):
                parts.append(self.main_part(_SUBHEADINGS))
            parts.append(self.main_part(_PARAGRAPHS))
            if self.sometimes(0.25):
                parts.append(self.main_part(_ARTICLE_INSERTS))
        parts.insert(
            self.chance.randint(1, len(parts)),
            self.furniture(_INLINE_BOILERPLATE, 0, 0, int(not in_sections), 2),
        )
        return parts

    def section(self) -> str:
        content = self.main_part(_SUBHEADINGS) + "".join(self.body(in_sections=True))
        tag = "div" if self.style == "bare" or self.sometimes(0.25) else "section"
        if self.sometimes(0.7):
            return f'<{tag} id="{self.misleading(0.5, 1, 1, 2)}">{content}</{tag}>'
        return f'<{tag} class="{self.misleading(0.3, 1, 1, 2)}">{content}</{tag}>'

    def article(self) -> str:
        header = self.main_part(_HEADLINES)
        header += self.main_part(_BYLINES) if header and self.sometimes(0.25) else ""
        header = (
            self.wrapped(header, "header", "entry-header")
            if header and self.sometimes(0.25)
            else header
        )
        if self.sometimes(0.18):
            body = [
                self.main_part(
                    (
                        "<p>{1-12}</p>",
                        "<p>{10-60}</p>",
                        "{1-4}<hr>",
                        *[""] * bool(header),
                    )
                )
            ]
        elif self.sometimes(0.35):
            intro = self.body(in_sections=True) if self.sometimes(0.7) else []
            body = intro + [self.section() for _ in range(self.chance.randint(1, 4))]
            body += self.body(in_sections=True) if self.sometimes(0.2) else []
        elif self.sometimes(0.06 if header else 0.3):
            body = [self.main_part(("{1-12}<hr>", "{5-150}<hr>"))]
        elif self.sometimes(0.08):
            body = [
                self.main_part(
                    ("<div>{15-120}</div>", "<div>{40-200}<br>{20-80}</div>")
                )
                for _ in range(3)
            ]
        else:
            body = self.body(in_sections=False)
            if parts_per_div := self.chance.choice([0] * 8 + [1, 3]):
                body = [
                    f"<div>{''.join(group)}</div>"
                    for group in batched(body, parts_per_div)
                ]
        body_html = "".join(body) + self.furniture(_INLINE_BOILERPLATE, 0, 0, 1)
        body_html = (
            self.wrapped(body_html, "div", "content")
            if self.sometimes(0.4)
            else body_html
        )
        article_html = (
            header
            + body_html
            + (self.comments(in_article=True) if self.sometimes(0.2) else "")
        )
        if self.sometimes(0.12) and self.style in ("bare", "mixed"):
            return article_html
        element, name = self.chance.choice(
            [("article", "post")] * 3 + [("main", "content"), ("section", "story")]
        )
        return self.wrapped(
            article_html, element, name, self.misleading(0.35, 0, 1, 1, 1, 2)
        )

    def page(self) -> str:
        header = self.furniture(_HEADER_BOILERPLATE, 0, 1, 2, 3, 4)
        footer = self.furniture(_FOOTERS, 0, 1, 1, 1)
        if self.sometimes(0.04):
            return self.filled(self.chance.choice(_NON_ARTICLE_PAGES))
        content = self.article() + (self.comments() if self.sometimes(0.35) else "")
        content = (
            self.wrapped(content, "main", "main")
            if "<main" not in content and self.sometimes(0.35)
            else content
        )
        left = self.furniture(_SIDEBAR_BOILERPLATE, 0, 0, 0, 0, 1)
        right = self.furniture(_SIDEBAR_BOILERPLATE, 0, 0, 1, 2)
        if self.sometimes(0.25):
            header = left = footer = ""
        if self.sometimes(0.5 if len(self.main) <= 3 else 0.05):
            distractor = self.filled(self.chance.choice(_ARTICLE_DISTRACTORS))
            right += self.wrapped(
                distractor,
                "aside",
                self.chance.choice(["sidebar", "footer", "promo"]),
                marked=True,
            )
        columns = left + content + right
        if self.sometimes(0.08):
            top_row, menu, bottom_row = map(
                self.filled, ["{0-6}", "([{1-2}]<br>)*", "{0-12} [{0-2}]"]
            )
            columns = f"<table><tr><td>{top_row}<tr><td>{left or menu}<td>{content}<td>{right}<tr><td>{bottom_row}</table>"
        if self.sometimes(0.25):
            columns = self.wrapped(
                columns, "div", "layout", self.misleading(0.6, 0, 1, 1, 2)
            )
        wrapper_tag = self.chance.choice(["div", "form"] + ["body"] * 5)
        return f"<html><{wrapper_tag}>{header}{columns}{footer}</{wrapper_tag}></html>"


def labelled_page(style: str, chance: random.Random) -> tuple[str, list[str]]:
    """Generate a page in one of the :data:`STYLES` and return its HTML and main text blocks."""
    generator = _PageGenerator(style, chance)
    return generator.page(), [
        block.text for block in extract_text_blocks("".join(generator.main))
    ]


def generate_labelled_pages(
    spark: SparkSession, pages_per_style: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate pages (``html``) labelled with their main text (``main_blocks``). Deterministic for a given seed."""
    rng = random.Random(seed)
    pages = [
        labelled_page(style, rng) for style in STYLES for _ in range(pages_per_style)
    ]
    return spark.createDataFrame(
        pd.DataFrame(pages), "html string, main_blocks array<string>"
    )
