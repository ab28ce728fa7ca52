"""Parse an HTML page into elements and text blocks.

The parser tolerates malformed markup, uses no recursion, and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section td".split())
_OTHER_BLOCKS = """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header
    hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul"""
_BLOCKS = HEADINGS | CONTAINERS | frozenset(_OTHER_BLOCKS.split())
_FORMATTING = frozenset("b big code em font i s small span strong sub sup u".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NEVER_OPENED_TAGS = _VOID | {"html", "head", "body"}
_NON_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"

# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    rf"""<(?: ({_NON_TEXT_TAGS})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
            | !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TITLE = re.compile(r"<title[^<>]*+>([^<]*)", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``n_chars`` counts direct text only; ``hidden`` and ``path`` are set during classification."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    n_chars: int = 0
    hidden: bool = False
    path: int = 0


class ParsedHtml:
    """A parsed page: ``elements`` in document order from the body, and ``blocks`` of ``(raw text, element)`` runs."""

    def __init__(self, html: str):
        self._current = Element("body", {}, None)
        self._open_blocks = [self._current]
        self._n_open = Counter()
        self.elements = [self._current]
        self.blocks: list[list[tuple[str, Element]]] = [[]]
        self.title = (
            plain_text([title_match[1]]) if (title_match := _TITLE.search(html)) else ""
        )

        parts = iter([None, None, None, None, *_MARKUP.split(html)])
        for _, is_end_tag, tag, attributes, text in zip(
            parts, parts, parts, parts, parts
        ):
            tag = tag and tag.lower()
            if tag in _BLOCKS and self.blocks[-1]:
                self.blocks.append([])
            if is_end_tag:
                self._end(tag)
            elif tag and tag not in _NEVER_OPENED_TAGS:
                self._start(tag, attributes)
            if text:
                self.blocks[-1].append((text, self._current))
                self._current.n_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close((innermost,))
        elif attributes.endswith("/") and tag != "a":
            return
        values = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            if attributes
            else {}
        )
        self._current = Element(tag, values, self._current)
        self.elements.append(self._current)
        self._n_open[tag] += 1
        if tag in _BLOCKS:
            self._open_blocks.append(self._current)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Heading tags close any heading level; formatting tags only close the current element."""
        if tag in HEADINGS and self._open_blocks[-1].tag in HEADINGS:
            self._close(HEADINGS)
        elif self._n_open[tag] and (tag not in _FORMATTING or tag == self._current.tag):
            self._close((tag,))

    def _close(self, tags: Container[str]) -> None:
        """Close elements up to and including the innermost one whose tag is in ``tags``."""
        while True:
            closed, self._current = self._current, self._current.parent
            self._n_open[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self._open_blocks.pop()
            if closed.tag in tags:
                return


def plain_text(runs: list[str]) -> str:
    """Join raw text runs, decoding character references and collapsing and trimming whitespace."""
    decoded = [
        unescape(_LONG_REFERENCE.sub(r"&#\1", run)) if "&" in run else run
        for run in runs
    ]
    return " ".join("".join(decoded).split())
