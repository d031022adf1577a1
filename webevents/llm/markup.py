"""A lenient, single-pass HTML parser that produces one line of text per block element."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

# Matches a comment, a raw text element, any other tag, or a declaration. Each may be truncated at the end of the input.
_ATTRIBUTES_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/>)|(.*?)(?:</\1\b[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+){_ATTRIBUTES_PATTERN}"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Numeric character references this long are out of range, and the longest exceed Python's integer parsing limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# HTML element categories: layout containers, block elements, void elements, and elements that are implicitly closed by
# one of the listed start tags.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote body caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol "
    "option p pre summary table tbody tfoot th thead tr ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"option"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class or id keywords that distinguish an article header from a site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Class names that describe a layout or a topic, such as "has-sidebar", and are ignored when matching keywords.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*?[-_])?(?:(?:has|with|without|no|tag|category)[-_]|content-sidebar)\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block: int = 0  # stack index of the nearest block element, which may be this one
    nesting: tuple[int, ...] = (
        0,
    )  # ids of the innermost containers; siblings of the same class share an id
    article: int = 0  # 1 inside the page's main content, 2 inside an article
    furniture: int = (
        0  # id of the nearest enclosing boilerplate element, or 0 if there is none
    )
    linked: bool = False


class Line(NamedTuple):
    text: str
    linked_chars: int
    block: Element


@dataclass
class Page:
    lines: list[Line] = field(default_factory=list)
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[str] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse a page into lines and metadata in linear time. Malformed input never raises.

    Drops scripts, styles and comments, decodes character references and collapses whitespace. A single ``<br>`` becomes
    a space, and two in a row end the line.
    """
    parser, position = _PageParser(), 0
    for match in MARKUP_PATTERN.finditer(markup):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        raw_tag, _, raw_text, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title" and parser.page.title is None:
            parser.page.title = " ".join(_unescape_html(raw_text or "").split())
    parser.text(markup[position:])
    parser.end_line()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page()
        self.stack = [Element()]
        self.open_tags = Counter()
        self.pieces = []
        self.linked_chars = 0
        self.after_break = False
        self.numbers = count(1)

    def text(self, raw_text: str) -> None:
        current = self.stack[-1]
        if current.furniture == self.stack[current.block].furniture:
            text = _unescape_html(raw_text)
            self.pieces.append(text)
            self.after_break = self.after_break and not text.strip()
            if current.linked:
                self.linked_chars += len(" ".join(text.split()))

    def end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.lines.append(
                    Line(text, self.linked_chars, self.stack[self.stack[-1].block])
                )
            self.pieces, self.linked_chars, self.after_break = [], 0, False

    def open(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): _unescape_html("".join(value))
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag in BLOCK_TAGS:
            self.end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(
                (block := self.stack[self.stack[-1].block]).tag, ()
            ):
                self.close(block.tag)
        elif tag == "br":
            if self.after_break:
                self.end_line()
            self.pieces.append(" ")
            self.after_break = True
        elif tag == "meta":
            self.page.metas.append(attributes)
        elif tag == "a":
            self.close("a")
            if "href" in attributes:
                self.page.links.append(attributes["href"])
        if tag not in VOID and (tag == "a" or not raw_attributes.endswith("/")):
            self.stack.append(self._element(tag, attributes))
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self.open_tags[tag]:
            if self.stack[-1].tag in BLOCK_TAGS:
                self.end_line()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        _, block_index, nesting, article_level, boilerplate_id, in_link = self.stack[-1]
        if tag in BLOCK_TAGS:
            block_index = len(self.stack)
        is_article_header = tag == "header" and (
            article_level > 0
            or not ARTICLE_KEYWORDS.isdisjoint(_tokenize_names(attributes))
        )
        if tag in CONTAINER_TAGS and article_level < 2 and not is_article_header:
            container_key = (
                tag != "article"
                and attributes.get("class")
                and (tag, attributes["class"], attributes.get("id"))
            )
            nesting = (
                *nesting[-3:],
                (
                    hash((nesting[-1], container_key))
                    if container_key
                    else next(self.numbers)
                ),
            )
        is_user_comment = tag == "article" and article_level == 2
        is_site_header = tag == "header" and not is_article_header
        if (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or is_user_comment
            or is_site_header
        ):
            boilerplate_id = next(self.numbers)
        elif (
            attributes
            and tag not in ("html", "body", "main")
            and _has_boilerplate_attributes(attributes)
        ):
            boilerplate_id = next(self.numbers)
        if tag == "article":
            article_level = 2
        elif tag == "main" or attributes.get("role") == "main":
            article_level = max(article_level, 1)
        return Element(
            tag,
            block_index,
            nesting,
            article_level,
            boilerplate_id,
            in_link or (tag == "a" and "href" in attributes),
        )


def _tokenize_names(attributes: dict[str, str]) -> list[str]:
    names = MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return [token.lower() for token in NAME_TOKEN_PATTERN.findall(names)]


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    return bool(
        not BOILERPLATE_KEYWORDS.isdisjoint(_tokenize_names(attributes))
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _unescape_html(text: str) -> str:
    return (
        html.unescape(OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
    )
