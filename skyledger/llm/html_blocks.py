"""Parse an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Inline elements do not end a block, void elements have no end tag, and hidden elements have no visible text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS.union(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup related replies reply share sidebar social subscribe "
    "widget".split()
)
# Class/id keywords that distinguish an article header from the site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Classes with these keywords describe an element's state or topic rather than its role: "has-sidebar", "tag-cookies".
_MODIFIER_KEYWORDS = frozenset("category has is no tag with".split())

# Matches a comment, tag or declaration. Each may also terminate at end of input, which avoids rescanning.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_TITLE = re.compile(r"<title[^<>]*>([^<]{0,1000})", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element. ``words`` holds its class and id keywords, and ``name`` is its first class.

    After parsing, ``is_furniture`` (boilerplate), ``is_article`` and ``is_article_header`` include flags inherited
    from ancestors, and ``article`` is the outermost enclosing ``<article>``.
    """

    tag: str
    parent: "Element | None"
    is_furniture: bool = False
    is_article: bool = False
    is_unseen: bool = False
    name: str = ""
    words: frozenset[str] = frozenset()
    is_article_header: bool = False
    article: "Element | None" = None
    plain_chars: int = 0
    has_headline: bool = False


@dataclass
class Block:
    """Text between block-level tags. It has ``depth`` ancestors, ``shared_depth`` in common with the previous block."""

    text: str
    link_density: float
    element: Element
    depth: int
    shared_depth: int


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Return the page title and its blocks in order, with character references decoded and whitespace collapsed.

    Malformed markup is parsed on a best-effort basis. A single ``<br>`` becomes a space, and two in a row end a block.
    """
    parser = _BlockParser()
    for text, is_end_tag, tag, attributes in _scan(
        _OVERLONG_CHAR_REF.sub("\ufffd", html)
    ):
        if text:
            parser.add_text(unescape(text))
        if tag and not is_end_tag:
            parser.open(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(attributes)
                },
            )
        if is_end_tag or (attributes.endswith("/") and tag != "a"):
            parser.close(tag)
    parser.end_block()
    _propagate_flags(parser.elements)
    title = _TITLE.search(html)
    return " ".join(unescape(title[1]).split()) if title else "", parser.blocks


def _scan(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each run of text with the tag that follows it. Comments and declarations have an empty tag name."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        slash, name, attributes = markup.groups("")
        yield html[pos : markup.start()], bool(slash), name.lower(), attributes
        pos = markup.end()
        if (
            not slash
            and not attributes.endswith("/")
            and (end_pattern := _RAW_TEXT_END_PATTERNS.get(name.lower()))
        ):
            pos = end_pattern.search(html, pos).start()
    yield html[pos:], False, "", ""


def _propagate_flags(elements: list[Element]) -> None:
    """Propagate flags from parents to children. A wrapper around the headline and most of the text is not boilerplate."""
    root, *descendants = elements
    for element in reversed(descendants):
        if element.has_headline or not element.is_furniture:
            element.parent.plain_chars += element.plain_chars
        element.parent.has_headline |= element.has_headline
    for element in descendants:
        wraps_page = (
            element.has_headline
            and 2 * element.plain_chars > root.plain_chars
            and element.tag != "header"
        )
        parent = element.parent
        element.is_article_header = _is_article_header(element) or (
            parent.is_article_header and not element.is_furniture
        )
        element.is_furniture = parent.is_furniture or (
            element.is_furniture and not wraps_page
        )
        element.is_article = parent.is_article or (
            element.is_article and not element.is_furniture
        )
        element.article = parent.article or (
            element if element.tag == "article" and element.is_article else None
        )


def _is_article_header(element: Element) -> bool:
    if element.parent.is_furniture or (
        element.tag != "header" and "header" not in element.words
    ):
        return False
    return element.parent.is_article or bool(
        ARTICLE_KEYWORDS & (element.words | element.parent.words)
    )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_article(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str], keywords: frozenset[str]
) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    return tag not in ("html", "body", "main") and bool(BOILERPLATE_KEYWORDS & keywords)


def _extract_attribute_keywords(attributes: dict[str, str]) -> frozenset[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized_names = (
        [part.lower() for part in _NAME_PART.findall(name)] for name in names
    )
    return frozenset().union(*filter(_MODIFIER_KEYWORDS.isdisjoint, tokenized_names))


class _BlockParser:
    """Track the stack of open elements and collect text blocks. Containers are the visible block-level elements."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._shared_depth = 0
        self._after_break = False
        self._containers = self.elements[:]

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        if self._interrupts(tag):
            self.end_block()
            if self._containers[-1].tag == "p":
                self.close("p")
        if tag in VOID_TAGS:
            return
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._containers[-1].tag,
            self._open[-1].tag,
        ):
            self.close(tag)
        parent = self._open[-1]
        keywords = (
            _extract_attribute_keywords(attributes) if attributes else frozenset()
        )
        is_inline_ad = tag in INLINE_TAGS and bool(AD_KEYWORDS & keywords)
        is_hidden = parent.is_unseen or is_inline_ad or _is_hidden(tag, attributes)
        flags = (
            _is_boilerplate(tag, attributes, keywords),
            _is_article(tag, attributes),
            is_hidden,
        )
        name = attributes.get("class", "").partition(" ")[0]
        element = Element(
            tag, parent, *flags, name, keywords, has_headline=tag in ("h1", "main")
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in INLINE_TAGS and not is_hidden:
            self._containers.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            if self._open[-1] is self._containers[-1]:
                self.end_block()
                self._containers.pop()
                self._shared_depth = min(self._shared_depth, len(self._containers))
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            container = self._containers[-1]
            depth = len(self._containers)
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    container,
                    depth,
                    self._shared_depth,
                )
            )
            container.plain_chars += len(text) - self._link_chars
            self._shared_depth = depth
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _interrupts(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self._open[-1].is_unseen
        )
