"""A lenient HTML parser that builds an element tree and groups its text into blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FRAME_TAGS = frozenset("html head body".split())
# The content of these elements is not parsed as markup and is excluded from the page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Rules for optional end tags: (open elements to close implicitly, scope boundary elements).
_CELL_RULE = ({"td", "th"}, {"tr", "table"})
_TERM_RULE = ({"dd", "dt"}, {"dl"})
_IMPLIED_END_TAG_RULES = {
    "a": ({"a"}, {"td", "th"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "td": _CELL_RULE,
    "th": _CELL_RULE,
    "dd": _TERM_RULE,
    "dt": _TERM_RULE,
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+(\d{8})\d*+")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text runs from ``first`` to ``last`` (exclusive)."""

    tag: str
    parent: "Element | None"
    attributes: dict[str, str] = field(default_factory=dict)
    first: int = 0
    last: int = 0


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same ``block`` have no block boundary between them."""

    text: str
    element: Element
    block: int
    in_link: bool


class Page:
    """A parsed HTML page: its elements in document order (root first) and its text runs."""

    def __init__(self, source: str):
        self.elements = [Element("body", None)]
        self.runs: list[TextRun] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._block = 0

        pos = 0
        while markup := _MARKUP.search(source, pos):
            self._add_text(source[pos : markup.start()])
            pos = markup.end()
            closing, name, attributes = markup.groups()
            tag = (name or "").lower()
            if not tag or tag in _FRAME_TAGS:
                continue
            self._block += tag in BLOCK_TAGS or tag in ("br", "hr")
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, pos)
                pos = end_match.end() if end_match else len(source)
            elif tag not in _VOID_TAGS:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        while self._current:
            self._pop()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub(r"&#\1", text))
        if text:
            self.runs.append(
                TextRun(text, self._current, self._block, self._open["a"] > 0)
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
        elif attributes.endswith("/") and tag != "a":
            return
        tags_to_close, boundary_tags = _IMPLIED_END_TAG_RULES.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            ancestor = self._current
            while (
                ancestor.tag not in tags_to_close and ancestor.tag not in boundary_tags
            ):
                ancestor = ancestor.parent
            if ancestor.tag in tags_to_close:
                self._end(ancestor.tag)
        parsed = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self._current = Element(tag, self._current, parsed, len(self.runs))
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element, self._current = self._current, self._current.parent
        element.last = len(self.runs)
        self._open[element.tag] -= 1
        self._block += element.tag in BLOCK_TAGS
        return element.tag
