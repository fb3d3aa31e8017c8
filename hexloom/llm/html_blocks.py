"""Extract blocks of visible text from a web page in a single pass that tolerates malformed HTML.

All text that a browser would display is kept. Selecting the relevant blocks is left to the classifier.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Maps a tag or ARIA role to the page region it declares.
_PAGE_REGIONS = {
    **dict.fromkeys(
        "alertdialog aside complementary contentinfo dialog footer nav navigation search".split(),
        "aside",
    ),
    **dict.fromkeys(("banner", "header"), "header"),
    **{name: name for name in ("article", "form", "main")},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
          |(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
          |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class StartTag(NamedTuple):
    """A parsed start tag with its classes, its id and the page region (``part``) it declares, if any."""

    tag: str
    part: str | None = None
    classes: str = ""
    id: str = ""
    is_link: bool = False
    is_hidden: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its inherited state. It contains the blocks in the index range ``[first, stop)``."""

    opening: StartTag
    parent: "Element | None" = None
    block: "Element | None" = None
    in_link: bool = False
    is_hidden: bool = False
    first: int = 0
    stop: int = 0


class Block(NamedTuple):
    """A run of text between block-level tags, and its containing element."""

    text: str
    words: int
    link_density: float
    holder: Element


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attribute_text: str) -> StartTag:
    if tag in ("html", "body"):
        return StartTag(tag)
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    region = _PAGE_REGIONS.get(attributes.get("role")) or _PAGE_REGIONS.get(tag)
    is_link = tag == "a" and "href" in attributes
    return StartTag(
        tag,
        region,
        attributes.get("class", ""),
        attributes.get("id", ""),
        is_link,
        is_hidden,
    )


class _OpenElements:
    """The stack of open elements, plus every element seen so far in document order (parents first)."""

    def __init__(self):
        self.innermost = Element(StartTag(""))
        self.innermost.block = self.innermost
        self.all, self._open = [self.innermost], Counter()

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            while (block_tag := self.innermost.block.opening.tag) in (
                "p",
                *HEADING_TAGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(block_tag)
        elif tag == "a":
            self.end(tag)
        if (
            tag in _VOID_TAGS
            or (tag == "svg" or self._open["svg"])
            and attribute_text.endswith("/")
        ):
            return
        parent = self.innermost
        start_tag = _parse_start_tag(tag, attribute_text)
        element = Element(
            start_tag,
            parent,
            parent.block,
            parent.in_link or start_tag.is_link,
            parent.is_hidden or start_tag.is_hidden,
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        self.innermost = element
        self.all.append(element)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, self.innermost = (
                self.innermost.opening.tag,
                self.innermost.parent,
            )
            self._open[closed_tag] -= 1


def _decoded(text: str) -> str:
    """Text with its character references decoded. Python refuses numbers of thousands of digits, so they are cut."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    )


def _iter_text_runs(
    html: str, elements: _OpenElements
) -> Iterator[list[tuple[str, Element]]]:
    """Yield each block's text fragments, paired with their containing elements."""
    run, position = [], 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            run.append((_decoded(html[position : match.start()]), elements.innermost))
        position, (_, is_end_tag, tag, attribute_text) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            run.append((" ", elements.innermost))
        elif run and tag in _BLOCK_TAGS:
            yield run
            run = []
        if is_end_tag:
            elements.end(tag)
        else:
            elements.start(tag, attribute_text)
    yield [*run, (_decoded(html[position:]), elements.innermost)]


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's blocks (see :func:`extract_text_blocks`) and the elements containing them, parents first."""
    elements, blocks = _OpenElements(), []
    for run in _iter_text_runs(html.removeprefix("\N{BYTE ORDER MARK}"), elements):
        visible_fragments = [
            (text, container) for text, container in run if not container.is_hidden
        ]
        if containers := [
            container for text, container in visible_fragments if text.strip()
        ]:
            words = "".join(text for text, _ in visible_fragments).split()
            link_word_count = sum(
                len(text.split())
                for text, container in visible_fragments
                if container.in_link
            )
            container = (
                containers[0]
                if containers[0] is containers[-1]
                else containers[0].block
            )
            container.first, container.stop = (
                container.first if container.stop else len(blocks)
            ), len(blocks) + 1
            blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(1.0, link_word_count / len(words)),
                    container,
                )
            )
    for element in reversed(elements.all):
        if element.stop and (parent := element.parent):
            parent.first = (
                min(parent.first, element.first) if parent.stop else element.first
            )
            parent.stop = max(parent.stop, element.stop)
    return blocks, [element for element in elements.all if element.stop]


def extract_text_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace trimmed and collapsed."""
    return parse_page(html)[0]
