"""Split an HTML page into text blocks annotated with features from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCKS_SCHEMA = """array<struct<text: string, tag: string, link_density: double, zone: string,
    container: int>>"""
# Block zones: inside the marked-up article, outside it, or on a page without article markup.
ARTICLE = "article"
SURROUNDINGS = "surroundings"
UNMARKED = "unmarked"

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
HIDDEN_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea
    title video""".split()
)
SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be omitted before the next element with the same tag.
IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "td", "th", "tr"}

# Zone hints come from an element's tag or role, falling back to keywords in its class or id.
ZONE_HINTS_BY_ROLE = {
    "furniture": set(
        """alert alertdialog aside complementary contentinfo dialog footer menu nav navigation
        search""".split()
    ),
    "header": {"banner", "header"},
    "likely furniture": {"form"},
    "article": {"article", "articlebody"},
    "main": {"main"},
}
ZONE_HINTS_BY_NAME = {
    "likely furniture": set(
        """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb
        breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr
        login menu modal nav navbar navigation newsletter notice pager pagination popup promo
        recommended related replies reply share sharing sidebar signup social sponsor sponsored
        subscribe toolbar widget""".split()
    ),
    "header": {"header", "masthead", "topbar"},
    "likely article": {"article", "content", "entry", "main", "post", "story"},
}
# Classes that describe the page's state or topic rather than the element.
QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
# Comment section headings in English, German, French and Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(reader )?(comments?|replies|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Python rejects character references with thousands of digits. Truncating them to eight digits
# is safe because the value is still outside the Unicode range.
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def split_blocks(html: str) -> list[tuple]:
    """Return the page's non-empty blocks in document order, matching `BLOCKS_SCHEMA`."""
    parser = _PageParser()
    parser.feed(
        NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix(BYTE_ORDER_MARK))
    )
    # Flush trailing text with an extra tag; `close` takes quadratic time on unterminated tags.
    parser.feed("<br>")
    parser.end_block()
    _assign_zones(parser.elements)
    return [
        (text, element.tag, link_density, element.zone, element.container)
        for text, link_density, element in parser.blocks
    ]


@dataclass(eq=False)
class _Element:
    tag: str
    mark: str | None
    parent: "_Element | None"
    n_blocks: int = 0
    n_plain_chars: float = 0
    has_headline: bool = False
    has_comments: bool = False
    zone: str = UNMARKED
    container: int = 0


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element("", None, None)]
        self.blocks = []
        # Stack of open tags as (tag name, enclosing block element, is visible).
        self._open = [("", self.elements[0], True)]
        self._n_open = Counter()
        self._pieces, self._n_link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and self._open[-1][1].tag == "p"
        ):
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1][0],
            self._open[-1][1].tag,
        ):
            self.handle_endtag(tag)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        _, element, is_visible = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a" and "href" not in attributes:
            return
        is_inline_text = tag in INLINE_TAGS and (
            tag not in ("ins", "span") or self._n_open["pre"]
        )
        hint = None if is_inline_text else _get_zone_hint(tag, attributes)
        if hint or tag not in INLINE_TAGS:
            if is_visible and tag not in HIDDEN_TAGS:
                self.end_block()
            self.elements.append(element := _Element(tag, hint, element))
        self._open.append(
            (tag, element, is_visible and not _is_hidden(tag, attributes))
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            closed_tag, element, is_visible = self._open[-1]
            if is_visible and element is not self._open[-2][1]:
                self.end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
        if closed_tag is None and tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._n_link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on some of these."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text, element = " ".join(words), self._open[-1][1]
            link_density = self._n_link_chars / (len(text) - len(words) + 1)
            self.blocks.append((text, link_density, element))
            element.n_blocks += 1
            element.n_plain_chars += len(text) * (1 - link_density)
            element.has_headline |= element.tag == "h1"
            if element.tag in SUBHEADINGS and COMMENTS_HEADING_PATTERN.fullmatch(text):
                element.parent.has_comments = True
        self._pieces, self._n_link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "")
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(style))
    )


def _get_zone_hint(tag: str, attributes: dict[str, str]) -> str | None:
    roles = {
        tag,
        attributes.get("role", "").lower(),
        attributes.get("itemprop", "").lower(),
    }
    by_role = next(
        (hint for hint, terms in ZONE_HINTS_BY_ROLE.items() if roles & terms), None
    )
    if not attributes or tag in ("html", "body", "main", "h1"):
        return by_role
    # Ignore heading ids: they repeat the heading text rather than describe its purpose.
    names = [
        attributes.get("class"),
        None if tag in SUBHEADINGS else attributes.get("id"),
    ]
    parts = re.findall(
        r"[A-Z]?[a-z]+|[A-Z]+", QUALIFIER_PATTERN.sub("", " ".join(filter(None, names)))
    )
    words = {part.lower() for part in parts}
    by_name = next(
        (hint for hint, terms in ZONE_HINTS_BY_NAME.items() if words & terms), None
    )
    return (
        by_name
        if (by_role, by_name) == ("article", "likely furniture")
        else by_role or by_name
    )


def _assign_zones(elements: list[_Element]) -> None:
    """Assign each element's zone and container in place.

    Parents precede their children, so a reverse pass aggregates counts bottom-up and a forward
    pass propagates zones top-down.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.n_blocks += element.n_blocks
        element.parent.n_plain_chars += element.n_plain_chars
        element.parent.has_headline |= element.has_headline
    for index, element in enumerate(descendants, start=1):
        element.container = index if element.n_blocks > 1 else element.parent.container
        element.zone = (
            SURROUNDINGS if _is_boilerplate(element, root) else element.parent.zone
        )

    boilerplate = [
        e for e in descendants if (e.parent.zone, e.zone) == (UNMARKED, SURROUNDINGS)
    ]
    min_chars = (
        root.n_plain_chars - sum(element.n_plain_chars for element in boilerplate)
    ) / 3
    candidates = [element for element in descendants if element.zone == UNMARKED]
    for hint in ("article", "main", "likely article"):
        matches = {element for element in candidates if element.mark == hint}
        if any(
            (e.has_headline and e.n_blocks > 1) or e.n_plain_chars > min_chars
            for e in matches
        ):
            _restrict_zone(elements, matches, ARTICLE)
            return
    # Without article hints, only classify the innermost element with a headline and enough text.
    with_headline = {e for e in candidates if e.has_headline and e.n_blocks > 1}
    if with_body := {
        element for element in with_headline if element.n_plain_chars > min_chars
    }:
        _restrict_zone(
            elements, with_body - {element.parent for element in with_body}, UNMARKED
        )


def _is_boilerplate(element: _Element, root: _Element) -> bool:
    """Return whether the element is boilerplate.

    A "likely furniture" hint is ignored if the element contains the headline and most of the text.
    """
    if element.mark == "likely furniture":
        return not (
            element.has_headline and 2 * element.n_plain_chars > root.n_plain_chars
        )
    is_comment_section = (
        element.has_comments and root.has_headline and not element.has_headline
    )
    return element.mark in ("furniture", "header") or (
        is_comment_section and not element.mark
    )


def _restrict_zone(
    elements: list[_Element], selected: set[_Element], zone: str
) -> None:
    """Assign `zone` to the selected elements and the headline, and `SURROUNDINGS` outside them.

    The headline may be in a header within the selected elements, or outside them if they have none.
    """
    root, *descendants = elements
    root.zone = SURROUNDINGS
    headline_scope = (
        set() if any(element.has_headline for element in selected) else {root}
    )
    for element in descendants:
        parent = element.parent
        is_unmarked = element.zone == UNMARKED
        is_zone_header = element.mark == "header" and parent.zone == zone
        if is_zone_header or (
            parent in headline_scope and (is_unmarked or not element.mark)
        ):
            headline_scope.add(element)
        if element in selected or (element.tag == "h1" and element in headline_scope):
            element.zone = zone
        elif is_unmarked:
            element.zone = parent.zone
