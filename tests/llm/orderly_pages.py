"""Synthetic pages with no misleading tag or class names. This generator is held out from decision tree training."""

import random
import re
from itertools import batched

from hexloom.llm.html_blocks import extract_text_blocks

STYLES = ("sections", "classes", "bare", "mixed")

# Template syntax: {3-9} expands to three to nine words, [...] to a link, and (...)* to two to six repetitions.
_PARAGRAPHS = (
    "<p>{25-140}</p>",
    "<p>{10-60}</p>",
    "<p>{1-12}</p>",
    "<p>{8-50} [{1-5}] {5-40}</p>",
    "<p>{1-5} [{1-3}] {1-6}</p>",
    "<p><b>{2-6}</b> {10-40}<br>{5-30}</p>",
)
_ARTICLE_INSERTS = (
    "<h2>{1-8}</h2>",
    "<ul>(<li>{1-16}</li>)*</ul>",
    "<blockquote>{6-40}</blockquote>",
    "<pre>{2-30}</pre>",
    "<table>(<tr><td>{1-4}</td><td>{1-4}</td></tr>)*</table>",
    "<figure><img src=a.png><figcaption>{3-14}</figcaption></figure>",
    "<p>{0-4} [{2-8}]</p>",
    "<div>{20-90}</div>",
)

# Boilerplate templates, as (content, HTML5 tag, class name).
_HEADER_TEMPLATES = (
    ("<div>[{1-3}]</div><div>{3-8}</div>", "header", "header"),
    ("<h1>{1-3}</h1><p>{3-9}</p>", "header", "site-header"),
    ("<ul>(<li>[{1-2}]</li>)*</ul>", "nav", "menu"),
    ("([{1-2}] | )*", "nav", "breadcrumbs"),
    ("<p>{12-40} [{1-3}]</p>", "dialog", "cookie-notice"),
    ("<p>{30-90}</p>", "aside", "notice"),
    ("{4-16}", "aside", "ad"),
)
_INLINE_BOILERPLATE_TEMPLATES = (
    ("{4-20}", "aside", "advert"),
    ("<p>{0-8} [{2-8}]</p>", "aside", "promo"),
    ("<p>{1-3} [{1-3}]</p><div>{2-6}</div>", "header", "post-header"),
    ("<p>{10-40}</p><label>{1-2}</label>", "form", "newsletter"),
    ("<ul>(<li>[{3-9}]</li>)*</ul>", "div", "box"),
    ("(<li>[{1-6}]</li>)*", "ul", "list"),
    ("{0-1} ([{1-2}] )*", "div", "row"),
)
_TRAILING_BOILERPLATE_TEMPLATES = (
    (
        "<h3>{1-3}</h3>(<div>[{1-2}] {2-4}</div><p>{4-70}</p><div>[{1-1}]</div>)*",
        "aside",
        "comments",
    ),
    ("(<div><b>{1-3}</b><p>{4-120}</p></div>)*", "aside", "comments"),
    ("(<p>{20-100}</p>)*", "aside", "replies"),
    ("<h3>{1-3}</h3><ul>(<li>[{3-10}]</li>)*</ul>", "aside", "related"),
    (
        "<h4>{1-3}</h4><div>{8-40}</div><ul>(<li>[{1-3}] {0-1}</li>)*</ul>",
        "aside",
        "sidebar",
    ),
    ("<div>{4-16}</div><label>{1-2}</label>", "form", "signup"),
    ("<p>{6-24}</p>", "div", "box"),
    ("(<article><h3>[{3-8}]</h3><div>{6-16}</div></article>)*", "aside", "widget"),
    ("{4-16} [{1-3}]", "div", "ad"),
)
_FOOTER_TEMPLATE = ("<div>([{1-2}] )*</div><p>{4-22}</p>", "footer", "footer")


def _render_template(template: str, chance: random.Random) -> str:
    def generate_words(bounds: re.Match) -> str:
        return " ".join(
            f"w{chance.randrange(10**6)}"
            for _ in range(chance.randint(int(bounds[1]), int(bounds[2])))
        )

    expanded = re.sub(
        r"\((.*?)\)\*", lambda match: match[1] * chance.randint(2, 6), template
    )
    return (
        re.sub(r"\{(\d+)-(\d+)}", generate_words, expanded)
        .replace("[", '<a href="/">')
        .replace("]", "</a>")
    )


def orderly_page(style: str, chance: random.Random) -> tuple[str, list[str]]:
    """Generate a page in one of the :data:`STYLES` and return its HTML and main-content text blocks."""

    def wrap_in_tag(content: str, tag: str, class_name: str) -> str:
        tags_by_style = {
            "sections": tag,
            "classes": f'div class="{class_name}"',
            "bare": "div",
        }
        opening_tag = tags_by_style.get(style) or chance.choice(
            list(tags_by_style.values())
        )
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def render_boilerplate(templates: list[tuple[str, str, str]]) -> str:
        return "".join(
            wrap_in_tag(_render_template(content, chance), tag, class_name)
            for content, tag, class_name in templates
        )

    article_templates = ["<h1>{1-12}</h1>"]
    for _ in range(chance.choice([1, 2, 4, 7, 12])):
        article_templates += [
            chance.choice(_PARAGRAPHS),
            *chance.sample(_ARTICLE_INSERTS, chance.random() < 0.3),
        ]
    title, *body = main_content = [
        _render_template(template, chance) for template in article_templates
    ]
    body.insert(
        chance.randint(1, len(body)),
        render_boilerplate(
            chance.sample(_INLINE_BOILERPLATE_TEMPLATES, chance.randint(0, 2))
        ),
    )
    if blocks_per_div := chance.choice([0, 0, 0, 1, 3, len(body)]):
        body = [
            f"<div>{''.join(section)}</div>"
            for section in batched(body, blocks_per_div)
        ]
        body = ["<div>", *body, "</div>"] if chance.random() < 0.4 else body
    title = (
        wrap_in_tag(title, "header", "entry-header") if chance.random() < 0.3 else title
    )
    outer_tag, class_name = chance.choice(
        [("article", "post"), ("article", "story"), ("main", "content")]
    )
    content_html = wrap_in_tag(
        title + "".join(body), outer_tag, class_name
    ) + render_boilerplate(
        chance.sample(_TRAILING_BOILERPLATE_TEMPLATES, chance.randint(0, 3))
    )
    content_html = (
        wrap_in_tag(content_html, "main", "main")
        if outer_tag == "article" and chance.random() < 0.5
        else content_html
    )
    header = render_boilerplate(chance.sample(_HEADER_TEMPLATES, chance.randint(0, 4)))
    footer = render_boilerplate([_FOOTER_TEMPLATE] * (chance.random() < 0.8))
    return f"<html><body>{header}{content_html}{footer}</body></html>", [
        block.text for block in extract_text_blocks("".join(main_content))
    ]
