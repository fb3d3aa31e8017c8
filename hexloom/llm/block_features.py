"""Extract text block features for the tree models. Features are raw measurements with no classification rules.

The core features are the word count and link density of a block, its neighbours and its enclosing containers.
Tags, classes and IDs provide additional features, whose importance the models learn.
In feature names, *prose* is the number of words outside links, a *box* is a container element,
*twins* are siblings with the same tag and classes, and *furniture* is boilerplate.
"""

import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from hexloom.llm.html_blocks import HEADING_TAGS, Element, StartTag, parse_page

# Keywords that commonly identify page sections in classes, IDs and headings.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent cookie cookies
    copyright dialog disclaimer foot footer form gdpr header legal login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_ITEM_TAGS = frozenset("caption dd dt figcaption li summary td th".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section".split()
)
_LOOKAHEAD_BLOCKS = 4


class LocalFeatures(NamedTuple):
    """Features of a block, its neighbours and its container. ``heading`` is 6 for ``h1`` and 0 for non-headings."""

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    box_link_density: float
    box_is_form: bool
    heading: int
    paragraph: bool
    item: bool
    comment_words_in_heading: float


class PositionFeatures(NamedTuple):
    """Features of a block's position on the page. A *break* is a heading or a link-only block."""

    prose_ahead: int
    prose_up_to_break: int
    link_density_ahead: float
    prose_before_in_box: int
    prose_before_in_content: int
    box_prose_share: float
    highest_heading_before: int
    highest_heading_after: int
    page_has_content: bool


class MarkupFeatures(NamedTuple):
    """Markup features of a block's enclosing elements. Classes and IDs are scored by their fraction of keywords."""

    article: float = 0
    main: float = 0
    aside: float = 0
    header: float = 0
    form: float = 0
    furniture_class: float = 0
    furniture_id: float = 0
    comment_name: float = 0
    content_name: float = 0


class RelationFeatures(NamedTuple):
    """Features of the DOM path from the article start to a block: up to their common ancestor, then down a *branch*."""

    side: int
    prose_left: int
    leaves_article: float
    leaves_main: float
    leaves_content_name: float
    leaves_only_header: bool
    prose_before_branch: int
    boxes_entered: int
    branch_is_twin_of_left: bool
    branch_is_section: bool
    branch_first_heading: int
    bare_prose_before: bool
    bare_prose_after: bool
    box_has_twins: bool
    box_blocks: int
    box_first_words: int
    box_first_paragraph: bool
    box_last_link_density: float
    opening_in_aside: float


ARTICLE_START_FEATURES = (
    *LocalFeatures._fields,
    *PositionFeatures._fields,
    *MarkupFeatures._fields,
    *(f"box_{name}" for name in MarkupFeatures._fields),
)
BLOCK_FEATURES = (
    *LocalFeatures._fields,
    *RelationFeatures._fields,
    *(f"branch_{name}" for name in MarkupFeatures._fields),
)

_EMPTY_LOCAL_FEATURES = LocalFeatures(*[0] * len(LocalFeatures._fields))


def _max_keyword_share(names: list[str], keywords: frozenset[str]) -> float:
    """Return the highest fraction of words matching ``keywords`` in any of ``names``."""
    word_lists = filter(None, map(_NAME_WORD_PATTERN.findall, names))
    return max(
        (
            sum(word.lower() in keywords for word in words) / len(words)
            for words in word_lists
        ),
        default=0,
    )


@lru_cache(maxsize=4096)
def _merge_markup_features(outer: MarkupFeatures, opening: StartTag) -> MarkupFeatures:
    """Merge a start tag's markup features with the inherited ``outer`` features, taking the maximum of each."""
    classes = opening.classes.split()
    ids = [opening.id]
    section_flags = (
        opening.part == section
        for section in ("article", "main", "aside", "header", "form")
    )
    boilerplate_scores = _max_keyword_share(
        classes, _BOILERPLATE_WORDS
    ), _max_keyword_share(ids, _BOILERPLATE_WORDS)
    name_scores = (
        _max_keyword_share(classes + ids, keywords)
        for keywords in (_COMMENT_WORDS, _CONTENT_WORDS)
    )
    return MarkupFeatures(
        *map(max, outer, (*section_flags, *boilerplate_scores, *name_scores))
    )


def _sibling_group_key(element: Element) -> tuple:
    """Return a key that groups siblings with the same tag and classes."""
    return element.parent, element.opening.tag, element.opening.classes


class PageFeatures:
    """Feature extractor for a page's text blocks. Runs in time linear in the page size."""

    def __init__(self, html: str):
        self.blocks, self._elements = parse_page(html)
        self._words = [0, *accumulate(block.words for block in self.blocks)]
        self._linked = [
            0,
            *accumulate(
                round(block.words * block.link_density) for block in self.blocks
            ),
        ]
        tags = [block.holder.block.opening.tag for block in self.blocks]
        self._headings = [
            6 - HEADING_TAGS.index(tag) if tag in HEADING_TAGS else 0 for tag in tags
        ]

        self._twins = Counter(map(_sibling_group_key, self._elements))
        self._boxes = {}
        self._marks = {None: MarkupFeatures()}
        for element in self._elements:
            # A table cell counts as a container only if it holds multiple blocks.
            is_container = (
                element.opening.tag in _CONTAINER_TAGS
                or element.opening.tag == "td"
                and element.stop > element.first + 1
            )
            self._boxes[element] = (
                element
                if is_container or not element.parent
                else self._boxes[element.parent]
            )
            self._marks[element] = _merge_markup_features(
                self._marks[element.parent], element.opening
            )

        block_stats = [
            (0, 0.0),
            *((block.words, block.link_density) for block in self.blocks),
            (0, 0.0),
        ]
        self._own = []
        for i, (block, tag, comment_share) in enumerate(
            zip(self.blocks, tags, self._comment_headings())
        ):
            container = self._boxes[block.holder]
            container_features = (
                self._link_density(container.first, container.stop),
                container.opening.part == "form",
            )
            tag_features = self._headings[i], tag in _PARAGRAPH_TAGS, tag in _ITEM_TAGS
            self._own.append(
                LocalFeatures(
                    *block_stats[i + 1],
                    *block_stats[i],
                    *block_stats[i + 2],
                    *container_features,
                    *tag_features,
                    comment_share,
                )
            )

    def _prose(self, start: int, stop: int) -> int:
        stop = min(stop, len(self.blocks))
        return max(
            0,
            self._words[stop]
            - self._words[start]
            - self._linked[stop]
            + self._linked[start],
        )

    def _link_density(self, start: int, stop: int) -> float:
        stop = min(stop, len(self.blocks))
        return (self._linked[stop] - self._linked[start]) / (
            self._words[stop] - self._words[start] or 1
        )

    def _comment_headings(self) -> list[float]:
        """Return, for each block, the highest fraction of comment keywords among the headings in scope."""
        shares, heading_stack = [], []
        for i, block in enumerate(self.blocks):
            while heading_stack and (
                heading_stack[-1][0] <= i or heading_stack[-1][1] <= self._headings[i]
            ):
                heading_stack.pop()
            inherited_share = heading_stack[-1][2] if heading_stack else 0
            if self._headings[i]:
                container = self._boxes[block.holder]
                while (
                    container.parent
                    and container.stop == i + 1
                    and container.first == i
                ):
                    container = self._boxes[container.parent]
                heading_stack.append(
                    (
                        container.stop,
                        self._headings[i],
                        max(
                            inherited_share,
                            _max_keyword_share([block.text], _COMMENT_WORDS),
                        ),
                    )
                )
            shares.append(heading_stack[-1][2] if heading_stack else 0)
        return shares

    def opening_features(self) -> list[tuple]:
        """Return :data:`ARTICLE_START_FEATURES` for each block. *Content* is text marked up as article or main."""
        block_markup = [self._marks[block.holder] for block in self.blocks]
        headings = [
            0 if markup.aside or markup.header > markup.article else level
            for markup, level in zip(block_markup, self._headings)
        ]
        highest_before = [0, *accumulate(headings, max)]
        highest_after = [*accumulate(reversed(headings), max, initial=0)][::-1]
        content_prose = [
            (markup.article or markup.main) * self._prose(i, i + 1)
            for i, markup in enumerate(block_markup)
        ]
        content_before = [0, *accumulate(content_prose)]
        total_prose = self._prose(0, len(self.blocks)) or 1
        rows = []
        break_indices = [
            j
            for j, features in enumerate(self._own)
            if features.heading or features.link_density == 1
        ] + [len(self.blocks)]
        for i, block in enumerate(self.blocks):
            container = self._boxes[block.holder]
            lookahead = (i + 1, i + 1 + _LOOKAHEAD_BLOCKS)
            position = PositionFeatures(
                prose_ahead=self._prose(*lookahead),
                prose_up_to_break=self._prose(
                    i + 1, break_indices[bisect_right(break_indices, i)]
                ),
                link_density_ahead=self._link_density(*lookahead),
                prose_before_in_box=self._prose(container.first, i),
                prose_before_in_content=content_before[i],
                box_prose_share=self._prose(container.first, container.stop)
                / total_prose,
                highest_heading_before=highest_before[i],
                highest_heading_after=highest_after[i + 1],
                page_has_content=content_before[-1] > 0,
            )
            rows.append(
                self._own[i]
                + position
                + block_markup[i]
                + _merge_markup_features(MarkupFeatures(), container.opening)
            )
        return rows

    def block_features(self, opening: int) -> list[tuple]:
        """Return :data:`BLOCK_FEATURES` for each block, given that the article starts at block index ``opening``."""
        # Map each ancestor of the start block to the outermost container and the markup features between the two.
        exit_paths = {}
        element = self.blocks[opening].holder
        container = None
        markup = MarkupFeatures()
        while element:
            exit_paths[element] = container, markup
            container = element if self._boxes[element] is element else container
            markup = _merge_markup_features(markup, element.opening)
            element = element.parent

        # Map each element to its lowest common ancestor with the start block, plus the first container,
        # container count and markup features on the path down from that ancestor.
        entry_paths = {}
        for element in self._elements:
            if element in exit_paths:
                entry_paths[element] = element, None, 0, MarkupFeatures()
                continue
            common_ancestor, branch, depth, markup = entry_paths[element.parent]
            if self._boxes[element] is element:
                branch, depth = branch or element, depth + 1
            entry_paths[element] = (
                common_ancestor,
                branch,
                depth,
                _merge_markup_features(markup, element.opening),
            )

        # Find the first and last paragraph of each container, excluding those in nested containers.
        paragraphs = [
            (self._boxes[self.blocks[j].holder], j)
            for j, features in enumerate(self._own)
            if features.paragraph
        ]
        first_paragraphs = dict(reversed(paragraphs))
        last_paragraphs = dict(paragraphs)
        rows = []
        for i, block in enumerate(self.blocks):
            common_ancestor, branch, depth, markup = entry_paths[block.holder]
            container, common_container, (exited_container, exited_markup) = (
                self._boxes[block.holder],
                self._boxes[common_ancestor],
                exit_paths[common_ancestor],
            )
            first_features, last_features = (
                (self._own[container.first], self._own[container.stop - 1])
                if branch
                else (_EMPTY_LOCAL_FEATURES, _EMPTY_LOCAL_FEATURES)
            )
            relation = RelationFeatures(
                side=(i > opening) - (i < opening),
                prose_left=(
                    self._prose(opening + 1, exited_container.stop)
                    if exited_container
                    else -1
                ),
                leaves_article=exited_markup.article,
                leaves_main=exited_markup.main,
                leaves_content_name=exited_markup.content_name,
                leaves_only_header=bool(exited_container)
                and exited_container.opening.part == "header",
                prose_before_branch=(
                    self._prose(opening + 1, branch.first) if branch else -1
                ),
                boxes_entered=depth,
                branch_is_twin_of_left=bool(branch and exited_container)
                and _sibling_group_key(branch) == _sibling_group_key(exited_container),
                branch_is_section=bool(branch) and branch.opening.tag == "section",
                branch_first_heading=self._headings[branch.first] if branch else 0,
                bare_prose_before=first_paragraphs.get(common_container, i) < i,
                bare_prose_after=last_paragraphs.get(common_container, i) > i,
                box_has_twins=bool(branch)
                and self._twins[_sibling_group_key(container)] > 1,
                box_blocks=container.stop - container.first if branch else 0,
                box_first_words=first_features.words,
                box_first_paragraph=first_features.paragraph,
                box_last_link_density=last_features.link_density,
                opening_in_aside=self._marks[self.blocks[opening].holder].aside,
            )
            rows.append(self._own[i] + relation + markup)
        return rows
