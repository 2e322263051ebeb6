"""Parse HTML into text lines with tag counts, using the standard library's parser."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by purpose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav search "
    "section td".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond responses search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe a page or post, not boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|category|tag)[-_]|.*\bwith(?:out)?\b"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element spanning the lines from `first_line` (inclusive) to `end_line` (exclusive).

    Elements with the same `path` have the same sequence of tags and classes from the root.
    `is_furniture` is true if the markup identifies the element as boilerplate.
    """

    tag: str
    parent: "Element | None"
    path: int
    first_line: int
    end_line: int = sys.maxsize
    has_class: bool = False
    is_furniture: bool = False


@dataclass(eq=False)
class Line:
    """A line of text with its link density and the number of tags since the previous line."""

    text: str
    link_share: float
    tags: int
    element: Element


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines and block elements of a page, both in document order."""
    reader = _LineReader()
    reader.feed(html)
    reader.close()
    return reader.lines, reader.elements


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", parent=None, path=0, first_line=0)]
        # One entry per open tag: (name, own or enclosing block, whether its text is skipped).
        self._stack = [("", self.elements[0], False)]
        self._open: Counter[str] = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._texts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in ("br", "hr"):
            self._end_line()
        attributes = dict(attrs)
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attributes):
            return
        if tag == "a" == self._stack[-1][0]:
            self._close("a")
        if tag in _BLOCK_TAGS and not self._in_unread_inline():
            self._open_block(tag, attributes)
        else:
            _, block, is_skipped = self._stack[-1]
            is_skipped = is_skipped or tag in _SKIPPED_TAGS or _is_hidden(attributes)
            # Ignore ids on inline elements: they are anchors generated from heading text.
            is_boilerplate = self._is_named_furniture(attributes, ("class", "role"))
            self._stack.append((tag, block, is_skipped or is_boilerplate))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1][2]:
            self._texts.append(data)
            if self._open["a"]:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Treat "<![" as a comment, as browsers do; the base class may raise on it.
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _in_unread_inline(self) -> bool:
        return self._stack[-1][2] and any(self._open[tag] for tag in _SKIPPED_TAGS)

    def _is_named_furniture(
        self, attributes: dict, attr_names: tuple[str, ...]
    ) -> bool:
        if not attributes or self._open["pre"] or self._open["code"]:
            return False
        tokens = " ".join(attributes.get(name) or "" for name in attr_names).split()
        non_modifiers = " ".join(
            token for token in tokens if not _MODIFIER_CLASS_PATTERN.match(token)
        )
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", non_modifiers)
        return not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))

    def _open_block(self, tag: str, attributes: dict) -> None:
        self._end_line()
        while (
            parent_tag := self._stack[-1][1].tag
        ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(parent_tag)
        _, parent, is_skipped = self._stack[-1]
        classes = attributes.get("class") or ""
        attr_names = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        element = Element(
            tag,
            parent,
            path=self._paths.setdefault(
                (parent.path, tag, classes), len(self._paths) + 1
            ),
            first_line=len(self.lines),
            has_class=bool(classes),
            is_furniture=tag in _BOILERPLATE_TAGS
            or self._is_named_furniture(attributes, attr_names),
        )
        self.elements.append(element)
        self._stack.append(
            (tag, element, is_skipped or (tag != "body" and _is_hidden(attributes)))
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, block, _ = self._stack[-1]
            if block is not self._stack[-2][1]:
                self._end_line()
                block.end_line = len(self.lines)
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        if words := "".join(self._texts).split():
            link_density = self._link_chars and self._link_chars / sum(map(len, words))
            self.lines.append(
                Line(" ".join(words), link_density, self._tags, self._stack[-1][1])
            )
            self._tags = 0
        self._texts, self._link_chars = [], 0


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
