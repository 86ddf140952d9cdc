"""Parse an HTML page into visible text blocks and their enclosing elements, annotated with markup hints."""

import functools
import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    # An ambiguous boilerplate keyword combined with other words: related-work, share-price.
    FAINT = 1
    # A form, or any other boilerplate keyword combined with other words: content-sidebar-wrap, comments-open.
    MIXED = 2
    # Only boilerplate keywords and layout words: ad, sidebar-right, related-posts.
    NAMED = 3
    # Navigation, asides, footers and reader comments.
    CERTAIN = 4


# HTML tags, grouped by their effect on text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_GROUP_TAGS = frozenset("div section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_LEVEL_BY_TAG = {
    **dict.fromkeys(("aside", "footer", "menu", "nav"), BoilerplateLevel.CERTAIN),
    **dict.fromkeys(("dialog", "header"), BoilerplateLevel.NAMED),
    "form": BoilerplateLevel.MIXED,
}

# Keywords in a class, id or role: boilerplate keywords, ambiguous ones that are also common words, and layout
# words that only describe position or shape.
_COMMENT_WORD_PATTERN = re.compile(r"comment(?!ar|at)[a-z]*|replies")
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "dialog footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo sidebar "
    "sponsored subscribe toolbar widget".split()
)
_AMBIGUOUS_WORDS = frozenset("related share social".split())
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container icons inner item items left links list news "
    "outer panel post posts right section site slot stories text tools top unit wrap wrapper".split()
)
# Words indicating that a name describes the page's comment status rather than marking a comment element.
_STATE_WORDS = frozenset(
    "allowed and closed disabled enabled off on open with without".split()
)
# Exact names that mark the article, and prefixes of names that only describe state.
_ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody content entry entry-content main main-content post post-body "
    "post-content story".split()
)
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


class Element(NamedTuple):
    """An HTML element. The defaults represent the page root, at index 0."""

    tag: str = ""
    parent: int = 0
    classes: str = ""
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    claims_article: bool = False
    # The remaining fields are inherited from ancestors. ``group`` is the index of the innermost grouping element.
    is_unseen: bool = False
    is_link: bool = False
    heading: str = ""
    has_own_header: bool = False
    group: int = 0


class Block(NamedTuple):
    text: str
    link_density: float
    # Index of the innermost element that contains all of the block's text.
    element: int


class Page(NamedTuple):
    """Blocks in reading order, and elements in start-tag order, so parents precede their children."""

    blocks: list[Block]
    elements: list[Element]


def _classify_name(name: str) -> BoilerplateLevel:
    words = set(re.findall("[a-z]+", name))
    comment_words = set(filter(_COMMENT_WORD_PATTERN.fullmatch, words))
    boilerplate_words = comment_words | words & _BOILERPLATE_WORDS
    ambiguous_words = words & _AMBIGUOUS_WORDS
    if not boilerplate_words and not ambiguous_words:
        return BoilerplateLevel.NONE
    if comment_words and _STATE_WORDS.isdisjoint(words):
        return BoilerplateLevel.CERTAIN
    if words - boilerplate_words - ambiguous_words - _LAYOUT_WORDS:
        return BoilerplateLevel.MIXED if boilerplate_words else BoilerplateLevel.FAINT
    return BoilerplateLevel.NAMED


def _read_names(names: str) -> tuple[BoilerplateLevel, bool]:
    """Return the highest boilerplate level among the names, and whether any of them marks the article."""
    relevant_names = [
        name for name in names.lower().split() if not name.startswith(_STATE_PREFIXES)
    ]
    return max(
        map(_classify_name, relevant_names), default=BoilerplateLevel.NONE
    ), not _ARTICLE_NAMES.isdisjoint(relevant_names)


class _BlockParser(HTMLParser):
    """Splits a page at block-level elements, tolerating unclosed and unmatched tags as a browser does."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page([], [Element()])
        self._open, self._open_tags = [0], Counter()
        self._read_names = functools.cache(_read_names)
        self._start_block()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self.page.elements[self._open[-1]].tag == tag
            ):
                self._close(tag)
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        element = self.page.elements[self._open[-1]]
        if element.is_unseen:
            return
        self._parts.append(data)
        if not data.isspace():
            self._shared_depth = self._shared_depth or len(self._open)
            self._holder, self._after_break = self._open[self._shared_depth - 1], False
            self._link_length += len(data.strip()) if element.is_link else 0

    def parse_marked_section(self, start, report=1):
        return self.parse_bogus_comment(start, report)

    def close(self):
        super().close()
        self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str | None]):
        index = len(self.page.elements)
        parent = self.page.elements[self._open[-1]]
        names = (
            ()
            if tag in ("html", "body")
            else map(attributes.get, ("class", "id", "role", "itemprop"))
        )
        boilerplate_level, has_article_name = self._read_names(
            " ".join(filter(None, names))
        )
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        # A header inside an article holds its title; any other header is site boilerplate.
        if tag in _BOILERPLATE_LEVEL_BY_TAG and not (
            tag == "header" and parent.has_own_header
        ):
            boilerplate_level = max(boilerplate_level, _BOILERPLATE_LEVEL_BY_TAG[tag])
        is_article = tag in ("article", "main")
        self.page.elements.append(
            Element(
                tag,
                parent=self._open[-1],
                classes=attributes.get("class") or "",
                doubt=boilerplate_level,
                claims_article=is_article or (has_article_name and tag in _BLOCK_TAGS),
                is_unseen=parent.is_unseen or tag in _INVISIBLE_TAGS or is_hidden,
                is_link=parent.is_link or (tag == "a" and "href" in attributes),
                heading=tag if tag in _HEADING_TAGS else parent.heading,
                has_own_header=parent.has_own_header or is_article,
                group=index if tag in _GROUP_TAGS else parent.group,
            )
        )
        self._open.append(index)
        self._open_tags[tag] += 1

    def _close(self, tag: str):
        if self._open_tags[tag]:
            while (closed_tag := self.page.elements[self._open.pop()].tag) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))

    def _line_break(self):
        """Treat a single line break as whitespace and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _start_block(self):
        self._parts, self._link_length, self._after_break = [], 0, False
        # Number of elements that have stayed open since the block's first text; 0 until it has text.
        self._shared_depth, self._holder = 0, 0

    def _end_block(self):
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(text, min(self._link_length / len(text), 1), self._holder)
            )
        self._start_block()


def parse_page(html: str) -> Page:
    """Parse a page into visible blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Python refuses to parse integers with thousands of digits, and no valid code point is that long.
    parser.feed(re.sub(r"&#\d{100,};?", "�", html))
    parser.close()
    return parser.page
