"""Parse an HTML page into text blocks annotated with markup metadata."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not readable page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by another start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr header mainnav masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar sidenav signup social sponsor sponsored subnav subscribe topbar topnav "
    "widget".split()
)
# Name prefixes that describe an element's topic or state, as in "tag-social" or "has-ads".
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated name fragments, such as "3ad5", match keywords only by accident.
_GENERATED_NAME_PATTERN = re.compile(r"[0-9][A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element spanning block indices ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    is_furniture: bool = False
    is_article: bool = False

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between block-level tags."""

    text: str
    link_density: float
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return text blocks and block-level elements in document order, tolerating malformed HTML."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("�", html))
    parser.close()
    return parser.blocks, parser.elements


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    is_silent: bool = False
    is_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._open = [_OpenTag("", self.elements[0])]
        self._open_counts = Counter({"": 1})
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        is_block = tag in _BLOCK_TAGS
        if is_block and self._open_counts["p"] and not self._is_inside_silent_tag():
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].element.tag,
        ):
            self.handle_endtag(tag)
        parent = self._open[-1]
        if is_block and not parent.is_silent:
            self._end_block()
        if tag in _VOID_TAGS:
            return

        attrs = dict(attrs)
        is_ignored = parent.is_silent or tag in _IGNORED_TAGS or _is_hidden(tag, attrs)
        is_ignored = is_ignored or (not is_block and _is_inline_advert(tag, attrs))
        element = (
            self._add_element(tag, attrs)
            if is_block and not is_ignored
            else parent.element
        )
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        self._open.append(_OpenTag(tag, element, is_ignored, is_link))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS and not self._open[-1].is_silent:
            self._end_block()
        open_count = self._open_counts[tag]
        while open_count and self._open_counts[tag] == open_count:
            closed = self._open.pop()
            closed.element.end = len(self.blocks)
            self._open_counts[closed.tag] -= 1

    def handle_data(self, data):
        if not self._open[-1].is_silent:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        HTMLParser.close(self)
        self._end_block()
        self.handle_endtag("")

    def _is_inside_silent_tag(self) -> bool:
        return self._open[-1].is_silent and any(
            self._open_counts[tag] for tag in _IGNORED_TAGS
        )

    def _add_element(self, tag: str, attrs: dict) -> Element:
        has_keyword = _has_attr_keyword(attrs, _BOILERPLATE_WORDS)
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            has_keyword and tag not in ("body", "main", "h1")
        )
        start = len(self.blocks)
        element = Element(
            tag, self._open[-1].element, start, start, is_boilerplate, is_article
        )
        self.elements.append(element)
        return element

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, self._open[-1].element))
        self._parts, self._link_chars = [], 0


def _has_attr_keyword(attrs: dict, keywords: frozenset[str]) -> bool:
    """Return whether the element's class, id or role contains any of ``keywords``."""
    attr_values = filter(None, map(attrs.get, ("class", "id", "role")))
    return any(
        not keywords.isdisjoint(_extract_keywords(value)) for value in attr_values
    )


@lru_cache(maxsize=1024)
def _extract_keywords(names: str) -> frozenset[str]:
    """Split ``names`` into lowercase keywords that may indicate an element's purpose."""
    keywords = set()
    for name in names.split():
        parts = (
            part
            for part in re.split("[-_]", name)
            if not _GENERATED_NAME_PATTERN.search(part)
        )
        words = [
            word.lower() for part in parts for word in _NAME_WORD_PATTERN.findall(part)
        ]
        if _QUALIFIER_WORDS.isdisjoint(words[:1]):
            keywords.update(words)
    return frozenset(keywords)


def _is_inline_advert(tag: str, attrs: dict) -> bool:
    return (
        bool(attrs)
        and tag not in ("html", "head")
        and _has_attr_keyword(attrs, _ADVERT_WORDS)
    )


def _is_hidden(tag: str, attrs: dict) -> bool:
    if not attrs or tag in ("html", "body"):
        return False
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
