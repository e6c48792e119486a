"""Main-content extraction from HTML pages by scoring DOM elements.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decreasing weight. An element's score is then discounted by its link density. The top-scoring
element is selected, along with siblings that score well or appear to be part of the same article.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from spokehouse.llm.html_tree import BLOCK_TAGS, HEADINGS, Element, Page, TextRun

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_SECONDARY_CONTENT_NAMES = frozenset(
    "comment commentlist comments discussion disqus recommended related replies reply"
    " responses".split()
)
_BOILERPLATE_NAMES = _SECONDARY_CONTENT_NAMES | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs"
    " consent cookie cookies copyright footer gdpr login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
# Paragraph-level tags, and layout tags that only group the paragraphs within an article.
_PARAGRAPH_TAGS = HEADINGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
    "address",
}
_LAYOUT_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody thead tr ul".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_COMMAS = ",،、，"
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 5
_SIBLING_SHARE = 0.2
_LONG_PARAGRAPH = 80


def _name_words(element: Element) -> set[str]:
    names = " ".join(
        element.attributes.get(key, "") for key in ("class", "id", "itemprop")
    )
    return (
        {word.lower() for word in _NAME_WORD.findall(names)}
        if element.attributes
        else set()
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _find_elements_and_ancestors(page: Page, tag: str) -> set[Element]:
    """Return the elements with the given tag, and their ancestors."""
    found = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in found:
            found |= {element, element.parent}
    return found


def _clutter(page: Page) -> set[Element]:
    """Return boilerplate elements (menus, ads, forms, comments, etc.) and their descendants."""
    # A form, or a class like "with-sidebar" or "comments-open", may also wrap the article itself.
    contains_main, contains_article, contains_title = (
        _find_elements_and_ancestors(page, tag) for tag in ("main", "article", "h1")
    )
    offsets = [0, *accumulate(len(run.text.strip()) for run in page.runs)]

    def wraps_article(element: Element, words: set[str]) -> bool:
        is_majority = 2 * (offsets[element.last] - offsets[element.first]) > offsets[-1]
        if element in contains_title:
            return is_majority or element in contains_article
        return (
            is_majority
            and element in contains_article
            and not words & _SECONDARY_CONTENT_NAMES
        )

    boilerplate = set()
    in_article = set()
    in_code = set()
    for element in page.elements[1:]:
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if element.tag in ("code", "pre") or element.parent in in_code:
            in_code.add(element)
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or _is_hidden(element)
        ):
            boilerplate.add(element)
        elif element not in in_code and element not in contains_main:
            words = _name_words(element)
            is_header = "header" in {element.tag, *words} and element not in in_article
            is_likely_boilerplate = (
                words & _BOILERPLATE_NAMES or element.tag == "form" or is_header
            )
            if is_likely_boilerplate and not wraps_article(element, words):
                boilerplate.add(element)
    return boilerplate


def _iter_text_blocks(runs: Iterable[TextRun]) -> Iterable[tuple[str, Element]]:
    """Yield each non-empty block's whitespace-normalized text and the element it starts in."""
    for _, group in groupby(runs, lambda run: run.block):
        block_runs = list(group)
        if text := " ".join("".join(run.text for run in block_runs).split()):
            yield text, block_runs[0].element


class _ScoredPage:
    """A page with a content score for each candidate container, excluding boilerplate."""

    def __init__(self, page: Page):
        self._page = page
        self._clutter = _clutter(page)
        sizes = [
            0 if run.element in self._clutter else len(run.text.strip())
            for run in page.runs
        ]
        self._characters = [0, *accumulate(sizes)]
        self._linked = [
            0,
            *accumulate(size * run.in_link for size, run in zip(sizes, page.runs)),
        ]

        # Map each element to its nearest candidate article container (itself or an ancestor).
        containers = {page.elements[0]: page.elements[0], None: None}
        for element in page.elements[1:]:
            is_container = element.tag in BLOCK_TAGS and not self._is_part_of_a_text(
                element
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )

        raw_scores: dict[Element, float] = defaultdict(float)
        for text, element in _iter_text_blocks(
            run for run in page.runs if run.element not in self._clutter
        ):
            length_score = min(len(text) / 25, 1) + min(len(text) / 100, 3)
            block_score = length_score + sum(map(text.count, _COMMAS))
            ancestor = containers[element]
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                if ancestor:
                    raw_scores[ancestor] += block_score * weight
                    ancestor = containers[ancestor.parent]
        self._scores = {
            element: (raw_score + self._bonus(element))
            * (1 - self._link_density(element))
            for element, raw_score in raw_scores.items()
        }

    def article(self) -> str:
        """Return the text of the best container and its related siblings, excluding link lists."""
        if not self._scores:
            return ""
        best = max(self._scores, key=self._scores.get)
        container = self._widened(best)
        selected = set()
        for element in self._page.elements:
            if element is container:
                is_content = True
            elif element.parent is container.parent:
                is_content = container.tag != "main" and self._belongs(
                    element, container, best
                )
            else:
                is_content = element.parent in selected
            if (
                is_content
                and element not in self._clutter
                and not self._is_link_list(element)
            ):
                selected.add(element)
        runs = (run for run in self._page.runs if run.element in selected)
        return "\n".join(text for text, _ in _iter_text_blocks(runs))

    def _widened(self, best: Element) -> Element:
        """Return the enclosing ``<article>``, or else the outermost wrapper that adds no text."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.tag != "main"
            and best.parent
            and self._size(best.parent) == self._size(best)
        ):
            best = best.parent
        return best

    def _belongs(self, sibling: Element, container: Element, best: Element) -> bool:
        score = self._scores.get(sibling, 0)
        threshold = _SIBLING_SHARE * self._scores[best]
        if sibling.tag == "h1":
            return sibling.first < container.first
        if container.tag == "article":
            return sibling.tag == "article" and score - _ARTICLE_BONUS >= threshold
        selectors = [
            (elem.tag, elem.attributes.get("class")) for elem in (sibling, container)
        ]
        if sibling.tag == "p" and container.parent.tag == "body":
            return (
                self._size(sibling) >= _LONG_PARAGRAPH
                and self._link_density(sibling) < 0.25
            )
        if self._is_part_of_a_text(sibling) or sibling.tag == "header":
            return self._link_density(sibling) < 0.5
        if selectors[0] == selectors[1] and selectors[0] not in (
            ("div", None),
            ("td", None),
        ):
            return self._link_density(sibling) < 0.5
        return (
            score >= max(threshold, _ARTICLE_BONUS)
            and self._link_density(sibling) < 0.25
        )

    def _is_link_list(self, element: Element) -> bool:
        return element.tag in ("div", "ol", "section", "table", "ul") and (
            self._link_density(element) > 0.75
        )

    @staticmethod
    def _is_part_of_a_text(element: Element) -> bool:
        return element.tag in _PARAGRAPH_TAGS or element.tag in _LAYOUT_TAGS

    @staticmethod
    def _bonus(element: Element) -> int:
        is_article = (
            element.tag in ("article", "main") or _name_words(element) & _ARTICLE_NAMES
        )
        return _ARTICLE_BONUS if is_article else 0

    def _size(self, element: Element) -> int:
        return self._characters[element.last] - self._characters[element.first]

    def _link_density(self, element: Element) -> float:
        link_chars = self._linked[element.last] - self._linked[element.first]
        return link_chars / max(self._size(element), 1)


def extract_main_text(html: str | None) -> str:
    """Return a page's article text, one block per line in document order, or "" if there is none.

    Character references are decoded, whitespace within a block collapses to one space, and ``<br>``
    ends a block. Null is treated as an empty page. Unclosed elements end with their parent.
    """
    return _ScoredPage(Page(html or "")).article()


def main_text(html: Column | str) -> Column:
    """Apply :func:`extract_main_text` to each row on the executors, without a shuffle."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (extract_main_text(page.as_py()) for page in pages)
        return pa.array(texts, pa.string(), size=len(pages))

    return extract(html)
