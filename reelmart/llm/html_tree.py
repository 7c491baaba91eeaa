"""Parse possibly malformed HTML into an element tree annotated with semantic flags from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from operator import add
from typing import NamedTuple

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hgroup ol p pre table ul".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = (PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    "address br caption dd details dt fieldset figcaption hr legend li summary tbody tfoot th thead tr".split()
)

# Optional end tags: start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ("table",)),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense aside discussion disqus foot gdpr header legal login masthead menu modal nav notice pager
    pagination paywall popup promo rail related replies reply share sharing side signup social toolbar topbar widget
    """.split()
)
# These also match as substrings, as in cookiebar or commentlist.
_BOILERPLATE_STEM = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disclaimer|footer|navbar|navigation|newsletter"
    "|sidebar|sponsor|subscribe(?!r)"
)
# Names like has-sidebar, content-sidebar-wrap or tag-social describe the page, and entry-header is part of the article.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:^|[-_])(?:and|has|no|with|without)[-_]|^(?:tag|category|layout)[-_]|^content.*wrap"
    r"|^(?:article|entry|post|story)[-_]*header"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HOME_PAGE_URL = re.compile(r"(?:https?://[^/]+)?/(?:index\.\w+)?|https?://[^/]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits; any value over seven digits is outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A tree node. `own_chars` is the length of its direct text, and `parent` is an index into `Page.elements`."""

    tag: str
    parent: int
    classes: str = ""
    is_furniture: bool = False
    is_header: bool = False
    in_link: bool = False
    in_home_link: bool = False
    in_prose: bool = False
    in_article: bool = False
    own_chars: int = 0


class TextFragment(NamedTuple):
    """A run of text with the index of its containing element and its block number."""

    element: int
    block: int
    text: str


@dataclass
class Page:
    """A page's visible elements, text fragments and title fragments, in document order. The body is element 0."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", parent=-1)]
    )
    pieces: list[TextFragment] = field(default_factory=list)
    title: list[str] = field(default_factory=list)

    def totals(
        self, values: Sequence[float], combine: Callable[[float, float], float] = add
    ) -> list[float]:
        """Aggregate `values` over each element's subtree, including the element itself."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            parent = self.elements[idx].parent
            totals[parent] = combine(totals[parent], totals[idx])
        return totals

    def path(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, up to and including the body."""
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path


def parse_page(html: str) -> Page:
    """Parse a page in linear time and memory, regardless of nesting depth."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return builder.page


class _TreeBuilder(HTMLParser):
    """Builds a `Page` using a stack of open elements. Non-rendered elements are pushed with an index of None."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._open: list[tuple[str, int | None]] = [("body", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            self._close_from(self._depth_of("title"))
            return
        if tag in BLOCK_TAGS:
            self._block += 1
            if tag != "br":
                self._close_from(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth_of, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        idx = self._add(tag, {name: value or "" for name, value in attrs})
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append((tag, idx))

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        self._close_from(
            max(map(self._depth_of, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth_of(tag)
        )

    def handle_data(self, data: str) -> None:
        tag, idx = self._open[-1]
        if idx is not None:
            self.page.pieces.append(TextFragment(idx, self._block, data))
            self.page.elements[idx].own_chars += len(data.strip())
        elif tag == "title":
            self.page.title.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment that the base class would emit as text."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()

    def _add(self, tag: str, attributes: dict[str, str]) -> int | None:
        parent_idx = self._open[-1][1]
        if (
            parent_idx is None
            or tag in INVISIBLE_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            return None
        parent = self.page.elements[parent_idx]
        tag = (
            attributes["role"] if attributes.get("role") in ("main", "article") else tag
        )
        markers = _get_boilerplate_markers(tag, attributes)
        element = Element(
            tag,
            parent_idx,
            attributes.get("class", ""),
            is_furniture=bool(markers - {"header"} if parent.in_article else markers),
            is_header=markers == {"header"} or tag == "hgroup",
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_home_link=parent.in_home_link
            or (
                tag == "a"
                and bool(_HOME_PAGE_URL.fullmatch(attributes.get("href", "")))
            ),
            in_prose=(parent.in_prose and tag not in ("div", "article"))
            or tag in PROSE_TAGS,
            in_article=parent.in_article or tag in ("article", "main"),
        )
        self.page.elements.append(element)
        return len(self.page.elements) - 1

    def _depth_of(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag, _ = self._open.pop()
            self._depths[tag].pop()
            self._block += tag in BLOCK_TAGS


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    markers = {tag} if tag in BOILERPLATE_TAGS or tag == "form" else set()
    if attributes and tag != "a":
        # Ignore heading ids, which are usually generated from the heading text.
        names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}".split()
        candidate_names = " ".join(
            name for name in names if not _DESCRIPTIVE_NAME.search(name.lower())
        )
        markers |= _BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD.findall(candidate_names))
        )
        markers.update(_BOILERPLATE_STEM.findall(candidate_names.lower()))
        markers |= _BOILERPLATE_ROLES.intersection(
            attributes.get("role", "").lower().split()
        )
    return markers
