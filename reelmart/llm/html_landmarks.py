"""Detect a page's headlines and boilerplate from its markup, falling back to structural and text heuristics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import attrgetter

from reelmart.llm.html_tree import BOILERPLATE_TAGS, HEADING_TAGS, Page

# Minimum number of links that counts as a menu.
MENU_LINKS = 3
# Maximum length in characters of a byline or label, and of an ad.
LABEL_CHARS = 80
ADVERT_CHARS = 300

# Ad labels, comment section headings and reply links, in English, German, French and Spanish.
_ADVERT_LABEL = re.compile(
    r"(?i)\W*(?:advertisement|sponsored(?: content| links?)?|anzeige|publicité|publicidad)\W*"
)
_COMMENTS_LABEL = re.compile(
    r"(?i)[\d\W]*(?:(?:readers?'? |user )?(?:comments?|responses?|replies)|leave a (?:comment|reply)"
    r"|kommentare?|commentaires?|comentarios?)\W*?(?:\(\d+\))?"
)
_REPLY_LABEL = re.compile(r"(?i)\W*(?:reply|antworten|répondre|responder)\W*")
_COUNT = re.compile(r"^\d+ |\(\d+\)")


class PageLandmarks:
    """The headlines and boilerplate detected in a page.

    `is_furniture` flags boilerplate elements, which are excluded from the article regardless of density. `headlines`
    maps each candidate article heading to its wrapper: the outermost element that contains little else.
    """

    def __init__(self, page: Page) -> None:
        self._page, self._elements = page, page.elements
        self._chars = page.totals([element.own_chars for element in page.elements])
        self._sizes = page.totals([1] * len(page.elements))
        self._links_before = [
            0,
            *accumulate(element.tag == "a" for element in page.elements),
        ]
        self.paragraph_holders = {
            element.parent for element in page.elements if element.tag == "p"
        }
        labels = dict(self._labels())
        self.is_furniture = self._furniture(
            {*self._adverts(labels), *self._comments(labels), *self._logos()}
        )
        self.headlines = {idx: self._box(idx) for idx in self._headlines(labels)}

    def holds_headline(self, idx: int) -> bool:
        """Return whether the element's subtree contains a headline."""
        return any(
            idx <= headline < idx + self._sizes[idx] for headline in self.headlines
        )

    def later_siblings(self, idx: int) -> Iterator[int]:
        """Yield the indices of the element's following siblings."""
        parent = self._elements[idx].parent
        while (idx := idx + self._sizes[idx]) < len(self._sizes) and self._elements[
            idx
        ].parent == parent:
            yield idx

    def headed(self) -> set[int]:
        """Return the parent and next sibling of each headline and headline wrapper, excluding the body."""
        indices = {*self.headlines, *self.headlines.values()}
        parents = {self._elements[idx].parent for idx in indices}
        return (parents | {next(self.later_siblings(idx), 0) for idx in indices}) - {0}

    def _furniture(self, inferred: set[int]) -> list[bool]:
        """Flag marked and `inferred` boilerplate and its descendants, except wrappers such as a page-wide <form>."""
        page, chars = self._page, self._chars
        main_counts, h1_counts, p_counts = (
            page.totals([el.tag == tag for el in page.elements])
            for tag in ("main", "h1", "p")
        )
        flags: list[bool] = []
        for idx, element in enumerate(page.elements):
            contains_article = (
                h1_counts[idx] and p_counts[idx] and 2 * chars[idx] > chars[0]
            )
            is_wrapper = main_counts[idx] or (
                contains_article and element.tag not in BOILERPLATE_TAGS
            )
            is_marked = element.is_furniture and not (
                h1_counts[idx] and self._is_story_header(idx)
            )
            flags.append(
                ((is_marked or idx in inferred) and not is_wrapper)
                or (idx > 0 and flags[element.parent])
            )
        return flags

    def _is_story_header(self, idx: int) -> bool:
        """Return whether the element is an article header rather than the site header.

        The site header contains the menu or is next to it, while an article header's parent starts after the menu.
        """
        element = self._elements[idx]
        is_after_menu = self._links_before[element.parent] >= MENU_LINKS
        return element.is_header and is_after_menu and self._links_in(idx) < MENU_LINKS

    def _labels(self) -> Iterator[tuple[int, str]]:
        """Yield (index, text) for each heading and short block, using the outermost element containing only that text."""
        for _, block in groupby(self._page.pieces, key=attrgetter("block")):
            fragments = list(block)
            char_count = sum(len(fragment.text.strip()) for fragment in fragments)
            idx = next(
                (fragment.element for fragment in fragments if fragment.text.strip()), 0
            )
            if not idx or (
                char_count > LABEL_CHARS and self._elements[idx].tag not in HEADING_TAGS
            ):
                continue
            while (parent := self._elements[idx].parent) and self._chars[
                parent
            ] <= char_count:
                idx = parent
            if self._chars[idx] == char_count:
                yield idx, " ".join(
                    "".join(fragment.text for fragment in fragments).split()
                )

    def _adverts(self, labels: dict[int, str]) -> Iterator[int]:
        """Yield short containers that start with an ad label, and any other ad labels outside prose."""
        for idx in (
            idx for idx, text in labels.items() if _ADVERT_LABEL.fullmatch(text)
        ):
            parent = self._elements[idx].parent
            is_short_container = (
                self._elements[parent].tag in ("div", "section")
                and self._chars[parent] <= ADVERT_CHARS
            )
            if is_short_container and parent == idx - 1:
                yield parent
            elif not self._elements[idx].in_prose:
                yield idx

    def _comments(self, labels: dict[int, str]) -> Iterator[int]:
        """Yield comment sections that start with a heading like "4 comments", and siblings that each have a reply link.

        An article section titled "Comments" is not matched, as it has no count and is followed by paragraphs.
        """
        processed_parents, with_reply_link = set(), set()
        for idx, text in labels.items():
            parent = self._elements[idx].parent
            if _REPLY_LABEL.fullmatch(text) and self._links_in(idx):
                with_reply_link.add(parent)
            elif (
                parent not in processed_parents
                and _COMMENTS_LABEL.fullmatch(text)
                and self._is_subheading(idx)
            ):
                next_sibling = next(self.later_siblings(idx), idx)
                if _COUNT.search(text) or self._elements[next_sibling].tag not in (
                    "p",
                    "pre",
                ):
                    processed_parents.add(parent)
                    yield from self._rest_of_parent(idx)
        sibling_counts = Counter(self._elements[idx].parent for idx in with_reply_link)
        yield from (
            idx
            for idx in with_reply_link
            if sibling_counts[self._elements[idx].parent] > 1
        )

    def _rest_of_parent(self, label: int) -> list[int]:
        """Return a label and its following siblings.

        If the preceding text is only long enough for a headline and byline, the article body still follows, so return
        just the label.
        """
        remaining = [label, *self.later_siblings(label)]
        chars_before = self._chars[self._elements[label].parent] - sum(
            self._chars[idx] for idx in remaining
        )
        return remaining[:1] if 0 < chars_before <= 2 * LABEL_CHARS else remaining

    def _logos(self) -> list[int]:
        """Return the <h1> elements that have no text outside links to the home page."""
        other_chars = self._page.totals(
            [
                element.own_chars * (not element.in_home_link)
                for element in self._elements
            ]
        )
        return [
            idx
            for idx, element in enumerate(self._elements)
            if element.tag == "h1" and not other_chars[idx]
        ]

    def _headlines(self, labels: dict[int, str]) -> list[int]:
        """Return the non-boilerplate <h1> elements, falling back to subheadings that are a prefix of the page title."""
        h1s = [
            idx
            for idx, el in enumerate(self._elements)
            if el.tag == "h1" and not self.is_furniture[idx]
        ]
        title = " ".join("".join(self._page.title).split())
        title_matches = (
            idx
            for idx, text in labels.items()
            if title.startswith(text) and not self.is_furniture[idx]
        )
        return h1s or list(filter(self._is_subheading, title_matches))

    def _box(self, headline: int) -> int:
        wrapper = headline
        while (parent := self._elements[wrapper].parent) and not self._elements[
            wrapper
        ].is_header:
            element = self._elements[parent]
            extra_chars = self._chars[parent] - self._chars[headline]
            is_wrapper_div = (
                element.tag == "div"
                and parent not in self.paragraph_holders
                and extra_chars <= LABEL_CHARS
            )
            if not (element.is_header or is_wrapper_div):
                break
            wrapper = parent
        return wrapper

    def _is_subheading(self, label: int) -> bool:
        return any(
            el.tag in HEADING_TAGS and el.tag != "h1"
            for el in self._elements[label : label + self._sizes[label]]
        )

    def _links_in(self, idx: int) -> int:
        return self._links_before[idx + self._sizes[idx]] - self._links_before[idx]
