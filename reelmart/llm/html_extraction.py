"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and few links; menus and teasers have the opposite. Each element gets a density
score that combines both signals, and the element with the highest sum of child densities is taken as the article.
Pages are independent, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column

from reelmart.llm.html_landmarks import PageLandmarks
from reelmart.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Page,
    parse_page,
)
from reelmart.llm.texts import map_texts

# Density sum multiplier, applied inside <article> or <main> and again for a headline's parent or next sibling.
DECLARED_WEIGHT = 4
# A classless sibling container of paragraphs continues the article if its density sum reaches this fraction of the best.
CONTINUATION_SHARE = 0.5
# A block is boilerplate (menu, ad, comments), even inside the article, if this fraction is link or comment-like text.
INSERT_SHARE = 0.75


def main_text(html: Column) -> Column:
    """Extract each page's article text, one block per line in document order, with whitespace collapsed.

    Null, empty and boilerplate-only pages return an empty string. Pages are never truncated, and malformed markup is
    repaired. Ties between subtrees go to the first in document order. Duplicate rows produce the same text, and no
    other column is read or modified.
    """
    return map_texts(
        lambda pages: pa.array(map(extract_main_text, pages.to_pylist()), pa.string()),
        "string",
        html,
    )


def extract_main_text(html: str) -> str:
    """Extract the article text of a single page. See `main_text`."""
    page = parse_page(html)
    is_content = _ContentSelection(page).content()
    blocks = groupby(
        (fragment for fragment in page.pieces if is_content[fragment.element]),
        key=attrgetter("block"),
    )
    lines = (
        " ".join("".join(fragment.text for fragment in fragments).split())
        for _, fragments in blocks
    )
    return "\n".join(filter(None, lines))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, boosted when few characters and tags are links, especially on pages with few links."""
    if chars == link_chars:
        return 0.0
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / (chars - link_chars) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / clamped_link_chars * tags / max(link_tags, 1), base)
    )


def compute_densities(
    page: Page, is_noise: list[bool]
) -> tuple[list[float], list[float]]:
    """Return each element's density and the sum of its children's densities, treating noise elements as links.

    An element's direct text counts as an additional child.
    """
    own_chars = [element.own_chars for element in page.elements]
    noise_chars = [chars * noisy for chars, noisy in zip(own_chars, is_noise)]
    totals = [
        page.totals(values)
        for values in (own_chars, [1] * len(own_chars), noise_chars, is_noise)
    ]
    noise_ratio = sum(noise_chars) / max(sum(own_chars), 1)
    densities = [composite_density(*counts, noise_ratio) for counts in zip(*totals)]
    density_sums = [
        composite_density(chars, 1, noise, 0, noise_ratio)
        for chars, noise in zip(own_chars, noise_chars)
    ]
    for idx, element in enumerate(page.elements[1:], 1):
        density_sums[element.parent] += densities[idx]
    return densities, density_sums


class _ContentSelection:
    """Selects the subtree with the highest density sum, plus related content along its ancestor path."""

    def __init__(self, page: Page) -> None:
        self._page, self._elements = page, page.elements
        self._landmarks = PageLandmarks(page)
        self._is_furniture = self._landmarks.is_furniture
        is_noise = [
            element.in_link or flagged
            for element, flagged in zip(page.elements, self._is_furniture)
        ]
        self._density, density_sums = compute_densities(page, is_noise)
        near_headline = self._landmarks.headed()
        is_listed = _flag_listed_articles(page, self._landmarks)
        in_article = (
            element.in_article and not listed
            for element, listed in zip(page.elements, is_listed)
        )
        boost_counts = [
            article_boost + (idx in near_headline)
            for idx, article_boost in enumerate(in_article)
        ]
        self._sums = [
            total * DECLARED_WEIGHT**count
            for total, count in zip(density_sums, boost_counts)
        ]

        densest = max(range(len(density_sums)), key=self._sums.__getitem__)
        self._path = page.path(densest)
        # A long list or quote is only part of an article, so expand to the enclosing <article> or nearest container.
        articles = [idx for idx in self._path if page.elements[idx].tag == "article"]
        self._best = (
            articles
            or [idx for idx in self._path if page.elements[idx].tag in CONTAINER_TAGS]
        )[0]
        self._is_insert = _flag_boilerplate_blocks(page, set(self._path), is_listed)

    def content(self) -> list[bool]:
        """Return whether each element's direct text belongs to the article."""
        roots = (
            self._with_headline()
            if self._elements[self._best].tag == "article"
            else self._roots()
        )
        selected: list[bool] = []
        for idx, element in enumerate(self._elements):
            is_candidate = idx in roots or (idx > 0 and selected[element.parent])
            selected.append(
                is_candidate
                and not self._is_furniture[idx]
                and not self._is_insert[idx]
            )
        return selected

    def _with_headline(self) -> set[int]:
        """Return the <article> and, unless it starts with a heading, any headline directly before it or its wrapper."""
        path = set(self._path)
        headline_run = self._from_headline(path)
        first_tag = next(
            (
                el.tag
                for el in self._elements[self._best :]
                if el.own_chars or el.tag in HEADING_TAGS
            ),
            None,
        )
        return (
            {self._best, headline_run[0]}
            if path.intersection(headline_run[1:2]) and first_tag not in HEADING_TAGS
            else {self._best}
        )

    def _roots(self) -> set[int]:
        """Return the roots of the best subtree, its continuations that meet the density threshold, and their headline.

        The threshold is the minimum density on the path from the body to the best subtree, so the traversal reaches
        that subtree and prunes anything less dense. Short sections between the headline and the last root are also kept.
        """
        path = set(self._path)
        boilerplate_counts = self._page.totals(self._is_insert)
        threshold = min(self._density[idx] for idx in path)
        headline_run = self._from_headline(path)
        under_headline = {
            idx
            for idx in headline_run
            if not boilerplate_counts[idx] and self._elements[idx].parent
        }
        roots, visited = {self._best}, {0}
        for idx, element in enumerate(self._elements):
            if (
                element.parent in visited
                and element.parent not in roots
                and self._density[idx] >= threshold
            ):
                visited.add(idx)
                if idx not in path and (idx in under_headline or self._continues(idx)):
                    roots.add(idx)
        last_root = max(roots)
        return (
            roots
            | set(headline_run[:1])
            | {idx for idx in under_headline - path if idx < last_root}
        )

    def _from_headline(self, path: set[int]) -> list[int]:
        """Return the last headline wrapper branching off `path` before the best subtree, and its following siblings.

        The result is empty if there is no such wrapper or the best subtree already contains a headline.
        """
        wrappers = (
            idx
            for idx in self._landmarks.headlines.values()
            if idx < self._best and idx not in path
        )
        last_wrapper = max(
            (idx for idx in wrappers if self._elements[idx].parent in path),
            default=None,
        )
        if last_wrapper is None or self._landmarks.holds_headline(self._best):
            return []
        return [last_wrapper, *self._landmarks.later_siblings(last_wrapper)]

    def _continues(self, idx: int) -> bool:
        element = self._elements[idx]
        best = self._elements[self._best]
        is_sibling = element.parent == best.parent
        if element.tag in PROSE_TAGS:
            return is_sibling and element.parent != 0
        if (element.tag, element.classes, element.in_article) != (
            best.tag,
            best.classes,
            best.in_article,
        ):
            return False
        if element.classes or (is_sibling and element.tag == "section"):
            return True
        is_dense_enough = self._sums[idx] >= CONTINUATION_SHARE * self._sums[self._best]
        return (
            is_sibling and is_dense_enough and idx in self._landmarks.paragraph_holders
        )


def _flag_listed_articles(page: Page, landmarks: PageLandmarks) -> list[bool]:
    """Flag elements in an <article> that has <article> siblings and lacks the headline, such as comments and teasers."""
    headline_counts = page.totals(
        [idx in landmarks.headlines for idx in range(len(page.elements))]
    )
    article_counts = Counter(
        element.parent for element in page.elements if element.tag == "article"
    )
    is_listed = [False]
    for idx, element in enumerate(page.elements[1:], 1):
        is_entry = (
            element.tag == "article"
            and article_counts[element.parent] > 1
            and headline_counts[idx] == 0 < headline_counts[0]
        )
        is_listed.append(is_entry or is_listed[element.parent])
    return is_listed


def _flag_boilerplate_blocks(
    page: Page, path: set[int], is_listed: list[bool]
) -> list[bool]:
    """Flag blocks outside `path` that consist mostly of links or comment-like content.

    Comment-like content means listed articles, containers that start with a link (as in an author byline), and sibling
    containers that start with dates.
    """
    first_block, unlinked_blocks, dated_blocks = (
        [math.inf] * len(page.elements),
        set(),
        set(),
    )
    for fragment in (
        fragment for fragment in page.pieces if not fragment.text.isspace()
    ):
        first_block[fragment.element], element = (
            min(first_block[fragment.element], fragment.block),
            page.elements[fragment.element],
        )
        if element.tag == "time" and not element.in_prose:
            dated_blocks.add(fragment.block)
        if not element.in_link or element.in_prose:
            unlinked_blocks.add(fragment.block)
    first_block = page.totals(first_block, min)

    containers = {
        idx
        for idx, el in enumerate(page.elements)
        if el.tag in CONTAINER_TAGS and el.tag != "td"
    }
    dated_containers = {
        idx for idx in containers - path if first_block[idx] in dated_blocks
    }
    dated_child_counts = Counter(page.elements[idx].parent for idx in dated_containers)
    is_comment_like: list[bool] = []
    for idx, element in enumerate(page.elements):
        is_dated = idx in dated_containers and dated_child_counts[element.parent] > 1
        has_byline = is_dated or (
            idx in containers and first_block[idx] not in unlinked_blocks
        )
        is_entry = element.tag == "article" and is_listed[idx]
        is_comment_like.append(
            idx not in path
            and (has_byline or is_entry or is_comment_like[element.parent])
        )
    chars = page.totals([element.own_chars for element in page.elements])
    noise_chars = page.totals(
        [
            el.own_chars * (el.in_link or flag)
            for el, flag in zip(page.elements, is_comment_like)
        ]
    )
    # A single link, as in a list item, is not enough. A comment-like container counts in addition to its leading link.
    signal_counts = page.totals(
        [el.tag == "a" or flag for el, flag in zip(page.elements, is_comment_like)]
    )
    candidate_tags = BLOCK_TAGS - HEADING_TAGS - {"p"}
    return [
        idx not in path
        and element.tag in candidate_tags
        and count > 1
        and noise >= INSERT_SHARE * total
        for idx, (element, count, noise, total) in enumerate(
            zip(page.elements, signal_counts, noise_chars, chars)
        )
    ]
