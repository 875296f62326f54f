"""Streaming HTML parser that produces one line per text block, with tag and link character counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# Tag categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside body br center details dialog div fieldset footer form header hr html legend main menu nav "
    "section table tbody td tfoot th thead tr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Maps a start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles and class/id keywords that sites use to mark the boilerplate around an article.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes with these words describe a layout or a topic, as in "has-sidebar" and "tag-cookies".
QUALIFIERS = frozenset("category has no tag with without".split())

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
FEED_CHUNK_CHARS = 1 << 20


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its inherited state. It spans the lines from ``first`` to ``end`` (exclusive).

    ``doubts`` counts the boilerplate hints on the element and its ancestors.
    ``container`` is the nearest of those elements that groups paragraphs, and ``block`` the nearest block tag.
    ``header_of`` indicates whether the element is inside a ``page`` header or an ``article`` header.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    unseen: bool = False
    furniture: bool = False
    in_link: bool = False
    header_of: str | None = None
    doubts: int = 0
    block: str = ""
    container: "Element | None" = None
    article: "Element | None" = None
    first: int = 0
    end: int | None = None


@dataclass(slots=True)
class Line:
    """A text block, with its link character count and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    element: Element


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return the page title and visible text blocks in order, excluding those explicitly marked as boilerplate."""
    parser = _LineParser()
    for start in range(0, len(html), FEED_CHUNK_CHARS):
        parser.feed(html[start : start + FEED_CHUNK_CHARS])
    parser.close()
    parser.end_line()
    return " ".join(parser.title.split()), parser.lines


def _name_words(names: str) -> set[str]:
    word_sets = (
        {word.lower() for word in NAME_WORD.findall(name)} for name in names.split()
    )
    return set().union(*filter(QUALIFIERS.isdisjoint, word_sets))


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.container = root
        self.title = ""
        self.lines: list[Line] = []
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[tuple[str, Element]] = []
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
            if tag != "br":
                self._close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
        if (
            tag in BLOCK_TAGS
            or tag in INVISIBLE_TAGS
            or tag == "a"
            or self._is_open_in_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title += data
        elif not element.unseen and not element.furniture:
            self._texts.append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        fragments, self._texts = self._texts, []
        text_elements = [element for text, element in fragments if text.strip()]
        if text_elements:
            line_element = min(text_elements, key=lambda element: element.doubts)
            content_fragments = [
                (text, element)
                for text, element in fragments
                if element.doubts <= line_element.doubts
            ]
            link_chars = sum(
                len(" ".join(text.split()))
                for text, element in content_fragments
                if element.in_link
            )
            self.lines.append(
                Line(
                    " ".join("".join(text for text, _ in content_fragments).split()),
                    link_chars,
                    self._tags,
                    line_element,
                )
            )
            self._tags = 0

    def _is_open_in_block(self, tag: str) -> bool:
        """Return whether ``tag`` is open within the current block.

        A misplaced inline end tag must not close blocks that were opened after its start tag.
        """
        inline_elements = takewhile(
            lambda element: element.tag not in BLOCK_TAGS, reversed(self._open)
        )
        return self._open_tags[tag] > 0 and any(
            element.tag == tag for element in inline_elements
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            element = self._open.pop()
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        element = Element(
            tag,
            attributes.get("class", ""),
            parent,
            unseen=parent.unseen or tag in INVISIBLE_TAGS,
            furniture=parent.furniture or tag in BOILERPLATE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            header_of=parent.header_of,
            doubts=parent.doubts + (tag == "form"),
            block=tag if tag in BLOCK_TAGS else parent.block,
            first=len(self.lines),
        )
        element.container = (
            element
            if tag in BLOCK_TAGS and tag not in PARAGRAPH_TAGS
            else parent.container
        )
        element.article = element if tag == "article" else parent.article
        names = (
            element.classes
            if tag in HEADING_TAGS
            else f"{element.classes} {attributes.get('id', '')}"
        )
        words = (
            _name_words(names)
            if attributes and tag not in ("html", "body", "main")
            else set()
        )
        if tag == "header" or "header" in words:
            element.header_of = (
                "article" if element.article or words & ARTICLE_WORDS else "page"
            )
        if attributes:
            element.unseen |= "hidden" in attributes or bool(
                HIDDEN_STYLE.search(attributes.get("style", ""))
            )
            element.furniture |= attributes.get("role", "").lower() in BOILERPLATE_ROLES
            element.doubts += not words.isdisjoint(BOILERPLATE_WORDS)
        return element
