"""Parse HTML into text blocks, each with its link density and enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that delimit a text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from text extraction.
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disclaimer disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe the surrounding layout or the topic rather than the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\S*\b(?:has|with|without|no|category|tag)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False)
class Element:
    """An HTML element whose subtree spans the document-order indices ``[number, end)``."""

    tag: str
    number: int
    parent: "Element | None" = None
    box: "Element | None" = None
    end: float = float("inf")
    is_article: bool = False
    is_furniture: bool = False
    is_unread: bool = False
    is_link: bool = False

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number < self.end


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries; ``box`` is the enclosing block-level element."""

    text: str
    link_density: float
    box: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return blocks and elements in document order. Parsing of malformed HTML is best-effort."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("", 0)
        self.current.box = self.current
        self.elements, self.blocks = [self.current], []
        self._open = Counter()
        self._parts = []
        self._link_parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            while self.current.box.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self.current.box.tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS:
            return

        parent = self.current
        element = Element(tag, len(self.elements), parent)
        element.box = element if is_block else parent.box
        _classify_element(element, {name: value or "" for name, value in attrs})
        self.elements.append(element)
        self.current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        is_open = self._open[tag] > 0
        while is_open:
            closed = self.current
            if closed.box is closed:
                self.end_block()
            closed.end, self.current = len(self.elements), closed.parent
            self._open[closed.tag] -= 1
            is_open = closed.tag != tag

    def handle_data(self, data: str) -> None:
        if not self.current.is_unread:
            self._parts.append(data)
            if self.current.is_link:
                self._link_parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the stdlib parser may fail on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_text = " ".join("".join(self._link_parts).split())
            self.blocks.append(
                Block(text, len(link_text) / len(text), self.current.box)
            )
        self._parts, self._link_parts = [], []


def _classify_element(element: Element, attributes: dict[str, str]) -> None:
    tag, parent = element.tag, element.parent
    element.is_article = tag in ("article", "main")
    element.is_furniture = tag in BOILERPLATE_TAGS
    element.is_unread = parent.is_unread or tag in SKIPPED_TAGS
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    if attributes.keys() <= {"href"} or tag in ("html", "body"):
        return

    role = attributes.get("role", "").lower()
    names = _DESCRIPTIVE_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = map(str.lower, _NAME_WORDS.findall(names))
    element.is_article |= (
        role in ("article", "main") or attributes.get("itemprop") == "articleBody"
    )
    element.is_furniture |= (
        role in BOILERPLATE_ROLES or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    element.is_unread |= (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        or (element.is_furniture and element.box is not element)
    )
