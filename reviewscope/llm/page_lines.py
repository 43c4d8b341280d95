"""Parse HTML into one text line per block element, skipping elements marked as hidden or boilerplate."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags and ARIA roles, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas dialog iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form menu nav".split())
_PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTAINER_TAGS = frozenset(
    "address body center details div dl fieldset figure header hr main ol section table tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | {"summary"}
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Keywords in class or id attributes that commonly identify boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsored|subscribe)(?:[-_\s]|$)"
)

PAGE, MAIN, ARTICLE = range(3)


class Line(NamedTuple):
    """A block element's text. ``vouched`` is true for a paragraph, heading, list item or cell in an ``<article>``."""

    text: str
    vouched: bool


class _Scope(NamedTuple):
    """Parser state inside an open element."""

    tag: str = ""
    block: str = ""
    zone: int = PAGE
    hidden: bool = False
    framing: bool = False
    link: bool = False


def page_lines(html: str) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed.

    Skips scripts, styles, forms and elements marked as a menu, header, footer, sidebar, notice, advert or comments,
    as well as link-only lines outside an article. If ``<article>`` (or, as a fallback, ``<main>``) contains text,
    only its lines are returned. Unclosed and unmatched tags are tolerated.
    """
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return next((lines for lines in reversed(parser.lines_by_zone) if lines), [])


class _LineParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.lines_by_zone: tuple[list[Line], ...] = ([], [], [])
        self._scopes, self._open = [_Scope()], Counter()
        self._parts, self._has_own_words = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while self._scopes[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._scopes[-1].block)
        elif tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._scopes.append(_enter_scope(self._scopes[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            if self._scopes[-1].tag in _BLOCK_TAGS:
                self.end_line()
            self._open[self._scopes.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not (scope.hidden or scope.framing):
            self._parts.append(data)
            self._has_own_words |= not scope.link and any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        scope = self._scopes[-1]
        if text and (self._has_own_words or scope.zone == ARTICLE):
            self.lines_by_zone[scope.zone].append(
                Line(text, scope.zone == ARTICLE and scope.block in _PROSE_TAGS)
            )
        self._parts, self._has_own_words = [], False


def _enter_scope(parent: _Scope, tag: str, attributes: dict[str, str | None]) -> _Scope:
    role = (attributes.get("role") or "").lower()
    is_main = "main" in (tag, role)
    zone = max(
        parent.zone, ARTICLE if "article" in (tag, role) else MAIN if is_main else PAGE
    )
    is_hidden = parent.hidden or tag in _HIDDEN_TAGS
    is_boilerplate = (
        parent.framing
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and zone == PAGE)
    )
    if attributes and tag not in ("html", "body"):
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_hidden = is_hidden or "hidden" in attributes or "display:none" in style
        class_and_id = (
            f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        )
        is_boilerplate = is_boilerplate or bool(
            _BOILERPLATE_NAME_PATTERN.search(class_and_id)
        )
    block = tag if tag in _BLOCK_TAGS else parent.block
    return _Scope(
        tag,
        block,
        zone,
        is_hidden,
        is_boilerplate and not is_main,
        parent.link or (tag == "a" and "href" in attributes),
    )
