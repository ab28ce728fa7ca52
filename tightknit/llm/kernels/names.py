"""Boilerplate and content heuristics based on an element's class, id and role attributes."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tightknit.llm.kernels.markup import HEADINGS, Element

# Unambiguous boilerplate keywords in English, German, French and Spanish.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments contentinfo footer gdpr masthead nav
    navbar newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar topbar
    anzeige kommentar kommentare seitenleiste werbung commentaire commentaires publicite
    anuncio comentario comentarios publicidad""".split()
)

# Boilerplate keywords that can also name a topic, as in market-share.
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner complementary consent cookie cookies copyright dialog discussion login menu modal
    navigation notice recommended related replies reply respond share sharing social sponsor widget""".split()
)

# Main-content keywords, and layout keywords that only describe position or presentation.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container form icons inner item items left links list media
    page panel posts primary right secondary section site slot stories text thread top unit wrap wrapper""".split()
)

# Words marking a name that describes a state or topic, like has-sidebar, rather than the element itself.
_QUALIFIERS = frozenset(
    "category closed disabled enabled has is no open tag with without".split()
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+\d*(?![a-z\d])|[A-Z]+(?![a-z\d])|[A-Za-z\d]+")


@dataclass(slots=True)
class NameHints:
    """Flags derived from an element's class, id and role names.

    ``furniture`` marks a name that only describes boilerplate, like cookie-bar. ``suspect`` marks one that contains
    an unambiguous boilerplate keyword, even among other words, like ad-free.
    """

    furniture: bool = False
    suspect: bool = False
    header: bool = False
    article: bool = False


def classify_names(element: Element) -> NameHints:
    """Classify an element's names by keyword. Heading and section ids often come from titles, so are less reliable."""
    hints = NameHints()
    for attribute in element.attributes.keys() & ("class", "id", "role"):
        if attribute == "id" and element.tag in HEADINGS:
            continue
        for name in element.attributes[attribute].split():
            words = (
                {
                    part.lower().rstrip("0123456789")
                    for part in _NAME_PARTS.findall(name)
                }
                - _LAYOUT_WORDS
                - {""}
            )
            if not words.isdisjoint(_QUALIFIERS):
                continue
            non_article_words = words - _ARTICLE_WORDS
            has_boilerplate_word = not words.isdisjoint(_BOILERPLATE_WORDS)
            may_be_title = (
                attribute == "id"
                and element.tag == "section"
                and not has_boilerplate_word
            )
            hints.furniture |= (
                bool(non_article_words)
                and not non_article_words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS
                and not may_be_title
            )
            hints.suspect |= has_boilerplate_word and attribute != "id"
            hints.header |= "header" in words
            hints.article |= non_article_words != words
    return hints


def get_path_segment(element: Element) -> str:
    """Return the element's tag joined with its sorted classes, falling back to its id if it has no classes."""
    names = (
        element.attributes.get("class", "").split()
        or element.attributes.get("id", "").split()
    )
    return ".".join([element.tag, *sorted(names)])
