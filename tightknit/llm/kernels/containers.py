"""Find the main content container of an HTML page and identify the boilerplate inside it."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from tightknit.llm.kernels.markup import (
    CONTAINERS,
    HEADINGS,
    Element,
    ParsedHtml,
    plain_text,
)
from tightknit.llm.kernels.names import NameHints, classify_names, get_path_segment

# Tags that never contain an article, and tags treated as menus when their content is mostly links.
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_MENU_CANDIDATE_TAGS = CONTAINERS | {"ul", "ol", "p"}

# Tags that a site template may insert into every article. Those with an identifying name are called boxes.
_BOX_CANDIDATE_TAGS = (_MENU_CANDIDATE_TAGS - {"td"}) | {"figure", "table"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
_LETTER = re.compile(r"[^\W\d_]")
_EMPTY_NAME_HINTS = NameHints()

# Fraction of a container's score propagated to its parent. A parent outscores two children of equal score.
_INHERITANCE_FACTOR = 0.7

# Weight applied to text inside suspected boilerplate.
_SUSPECT_FACTOR = 0.1

Block = list[tuple[str, Element]]


class ScoredPage:
    """A page with scored containers. Containers with the same normalised tag-class path share an ID; 0 is the body.

    Only elements that cannot be the article are hidden immediately. Suspected boilerplate is down-weighted instead,
    and removed only if the article is found elsewhere.
    """

    def __init__(self, html: str | None):
        self._markup = ParsedHtml(html or "")
        self._body, *self._elements = self._markup.elements
        in_code = self._inside(lambda element: element.tag in ("pre", "code"))
        self._names = {
            el: classify_names(el)
            for el in self._elements
            if el.attributes and el not in in_code
        }
        self._in_links = self._links_outside_sentences()
        self._doubted: set[Element] = set()
        self._numbers: dict[tuple[int, str], int] = {}
        self._judge_elements()
        self._number_paths()
        self._core, self._best = self._best_containers()

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if the page has no text outside links."""
        if (path_id := self._best) is None:
            return None
        segments, edges = [], [None, *self._numbers]
        while path_id:
            path_id, segment = edges[path_id]
            segments.append(segment)
        return " ".join(reversed(segments))

    def boxes(self) -> tuple[str, dict[str, str]]:
        """Return an article key and the text per box path in the article, excluding boxes around its longest block.

        The key is the first heading, falling back to the longest block, and is used to deduplicate articles. Text is
        assigned to its innermost box; headings are excluded.
        """
        box_by_element: dict[Element, Element] = {}
        subtree = self._paths_under(self._best)
        for element in self._elements:
            if element.parent.path in subtree and _box_path(element):
                box_by_element[element] = element
            elif element.parent in box_by_element:
                box_by_element[element] = box_by_element[element.parent]
        if not box_by_element or not (blocks := self._blocks(self._best)):
            return "", {}
        longest = max(blocks, key=lambda block: sum(len(run) for run, _ in block))
        box_texts = defaultdict(list)
        for block in blocks:
            if (box := box_by_element.get(block[0][1])) and not _get_heading(block):
                box_texts[_box_path(box)].append(_get_block_text(block))
        for ancestor in self._around([longest[0][1]]):
            box_texts.pop(_box_path(ancestor), None)
        article_key = _get_block_text(next(filter(_get_heading, blocks), longest))
        return article_key, {
            path: text
            for path, texts in box_texts.items()
            if (text := " ".join(filter(None, texts)))
        }

    def text(
        self, paths: Sequence[str] = (), boilerplate_paths: Collection[str] = ()
    ) -> str:
        """Return the text under the first of ``paths`` that has any, falling back to the page's best container.

        ``boilerplate_paths`` lists the ``boxes`` whose own text is excluded.
        """
        for path_id in dict.fromkeys([*map(self._find, paths), self._best]):
            if text := "\n".join(
                filter(
                    None, map(_get_block_text, self._blocks(path_id, boilerplate_paths))
                )
            ):
                return text
        return ""

    def _blocks(
        self, path_id: int | None, boilerplate_paths: Collection[str] = ()
    ) -> list[Block]:
        """Return a container's blocks without boilerplate. Suspect elements that enclose it or the core are kept."""
        subtree = self._paths_under(path_id)
        excluded = set()
        if subtree and self._doubted:
            exempt = self._around(
                el
                for el in self._elements
                if el.tag in CONTAINERS and el.path in (path_id, self._core)
            )
            excluded = self._inside((self._doubted - exempt).__contains__)
        boilerplate = set()
        for element in self._elements if boilerplate_paths else ():
            box_path = _box_path(element) if element.parent.path in subtree else None
            if (
                box_path in boilerplate_paths
                if box_path
                else element.parent in boilerplate
            ):
                boilerplate.add(element)
        content = (
            {element for element in self._markup.elements if element.path in subtree}
            - excluded
            - boilerplate
        )
        return [
            runs
            for block in self._markup.blocks
            if (runs := [(run, el) for run, el in block if el in content])
        ]

    def _judge_elements(self) -> None:
        """Mark elements hidden or suspect by tag, name and link density. Wrappers such as a page-wide form are kept."""
        n_chars = Counter()
        n_link_chars = Counter()
        n_links = Counter()
        for element in self._elements:
            element.hidden = (
                element.parent.hidden
                or element.tag in _NON_CONTENT_TAGS
                or _is_invisible(element)
            )
        for element in reversed(self._elements):
            n_chars[element] += 0 if element.hidden else element.n_chars
            n_chars[element.parent] += n_chars[element]
            if element.tag == "a" and element in self._in_links:
                n_links[element], n_link_chars[element] = 1, n_chars[element]
            if element in n_links and not element.hidden:
                n_links[element.parent] += n_links[element]
                n_link_chars[element.parent] += n_link_chars[element]

        half_page = (n_chars[self._body] + self._body.n_chars) / 2
        in_articles = self._inside(lambda element: element.tag in ("article", "main"))
        headline, first_heading = self._headings()
        articles = [
            el
            for el in self._elements
            if el.tag in ("article", "main") and not el.hidden
        ]
        articles = [
            el
            for el in articles
            if el.tag == "main" or not self._names.get(el, _EMPTY_NAME_HINTS).furniture
        ]
        article_ancestors = self._around([headline, *articles[:1]])
        heading_ancestors = self._around([first_heading])
        for element in self._elements:
            hints = self._names.get(element, _EMPTY_NAME_HINTS)
            is_header = (
                element.tag == "header" or (hints.header and not hints.article)
            ) and element not in in_articles
            is_menu = (
                n_links.get(element, 0) >= 3
                and n_link_chars[element] >= 0.75 * n_chars[element]
            )
            if element.hidden or element.parent.hidden:
                element.hidden = True
            elif (
                element in article_ancestors
                and n_chars[element] > half_page
                and not (is_header and articles)
            ):
                continue
            elif is_header or (
                is_menu
                and element.tag in _MENU_CANDIDATE_TAGS
                and element not in article_ancestors
            ):
                element.hidden = True
            elif hints.furniture or hints.suspect or element.tag == "form":
                could_be_article = element in article_ancestors or (
                    hints.article and element in heading_ancestors
                )
                if element.tag == "form":
                    could_be_article |= element in heading_ancestors or n_chars[
                        element
                    ] > max(half_page, 200)
                element.hidden = (
                    hints.furniture or element.tag == "form"
                ) and not could_be_article
                self._doubted.add(element)

    def _number_paths(self) -> None:
        """Assign path IDs. Digits in class names vary across pages, so they are kept only to distinguish siblings."""
        segments = {
            element: get_path_segment(element)
            for element in self._elements
            if element.tag in CONTAINERS
        }
        variants = defaultdict(set)
        for element, segment in segments.items():
            variants[element.parent, _DIGITS.sub("", segment)].add(segment)
        for element in self._elements:
            element.path = -1 if element.hidden else element.parent.path
            if element in segments and not element.hidden:
                normalised = _DIGITS.sub("", segments[element])
                segment = (
                    normalised
                    if len(variants[element.parent, normalised]) == 1
                    else segments[element]
                )
                element.path = self._numbers.setdefault(
                    (element.path, segment), len(self._numbers) + 1
                )

    def _best_containers(self) -> tuple[int | None, int | None]:
        """Return the path IDs of the core (top score by non-link text) and its expansion to the article or headline.

        The score of a repeated path, such as user comments, is divided by the square root of its occurrence count.
        """
        parents = [0, *(parent for parent, _ in self._numbers)]
        scores, prose_chars, occurrences = ([0] * len(parents) for _ in range(3))
        hinted = set()
        articles = set()
        text_weights = {None: 1}
        for element in self._markup.elements:
            text_weights[element] = text_weights[element.parent] * (
                _SUSPECT_FACTOR if element in self._doubted else 1
            )
            if not (element.hidden or element in self._in_links):
                scores[element.path] += text_weights[element] * element.n_chars
                prose_chars[element.path] += (
                    0
                    if element.tag in HEADINGS
                    else text_weights[element] * element.n_chars
                )
                if element.tag in CONTAINERS:
                    occurrences[element.path] += 1
                    if element.tag == "article":
                        articles.add(element.path)
                    elif (
                        element.tag == "main"
                        or self._names.get(element, _EMPTY_NAME_HINTS).article
                    ):
                        hinted.add(element.path)
        scores = [score / math.sqrt(max(n, 1)) for score, n in zip(scores, occurrences)]
        for path in range(len(parents) - 1, 0, -1):
            scores[parents[path]] += _INHERITANCE_FACTOR * scores[path]
            prose_chars[parents[path]] += prose_chars[path]
        if not any(scores):
            return None, None

        headline = self._headings()[0].path
        headline_paths = {headline, parents[headline]} - {0}
        weights = [
            1 + (path in hinted) + (path in headline_paths) + 3 * (path in articles)
            for path in range(len(parents))
        ]
        weights[headline] += 2 * (headline > 0 and prose_chars[headline] > 0)
        ancestors = [
            core := max(
                range(len(parents)), key=lambda path: scores[path] * weights[path]
            )
        ]
        while ancestors[-1]:
            ancestors.append(parents[ancestors[-1]])
        candidates = [path for path in ancestors if path in articles]
        candidates += [
            path
            for path in ancestors
            if path in headline_paths and prose_chars[path] <= 1.1 * prose_chars[core]
        ]
        return core, candidates[0] if candidates else core

    def _headings(self) -> tuple[Element, Element]:
        """Return the headline and the first heading, ignoring hidden elements. Each defaults to the body if missing.

        The headline is the longest heading that appears in the page title, falling back to the last ``h1``.
        """
        headline = self._body
        longest_match = 0
        first = None
        for block in self._markup.blocks:
            if (heading := _get_heading(block)) and not heading.hidden:
                text = _get_block_text(block)
                first = first or heading
                match_length = len(text) if text in self._markup.title else 0
                if match_length >= longest_match and (
                    match_length or heading.tag == "h1"
                ):
                    headline, longest_match = heading, match_length
        return headline, first or self._body

    def _links_outside_sentences(self) -> set[Element]:
        """Return elements in links, except in multi-link blocks with words between links or end punctuation after."""
        in_links = self._inside(lambda element: element.tag == "a")
        in_sentences = []
        for block in self._markup.blocks:
            if (
                len(block) > 2
                and len(
                    indices := [i for i, (_, el) in enumerate(block) if el in in_links]
                )
                > 1
            ):
                between = [
                    (run, el)
                    for run, el in block[indices[0] : indices[-1]]
                    if el not in in_links
                ]
                if _LETTER.search(_get_block_text(between)) or _get_block_text(
                    block[indices[-1] + 1 :]
                ).endswith((".", "!", "?")):
                    in_sentences += [el for _, el in block]
        return in_links - self._around(in_sentences)

    def _inside(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate`` and all their descendants."""
        found = set()
        for element in self._elements:
            if element.parent in found or predicate(element):
                found.add(element)
        return found

    @staticmethod
    def _around(elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        found = set()
        for element in elements:
            while element and element not in found:
                found.add(element)
                element = element.parent
        return found

    def _paths_under(self, path_id: int | None) -> set[int]:
        subtree = {path_id} - {None}
        for (parent_id, _), child_id in self._numbers.items():
            if parent_id in subtree:
                subtree.add(child_id)
        return subtree

    def _find(self, path: str) -> int | None:
        path_id = 0
        for segment in path.split():
            path_id = self._numbers.get((path_id, segment))
        return path_id


def _box_path(element: Element) -> str | None:
    """Return the last two segments of a box's normalised path, or None if the element is not a box."""
    if (
        element.attributes
        and element.tag in _BOX_CANDIDATE_TAGS
        and (segment := get_path_segment(element)) != element.tag
    ):
        return _DIGITS.sub("", f"{element.parent.tag} {segment}")
    return None


def _get_heading(block: Block) -> Element | None:
    element = block[0][1] if block else None
    heading = element and (element if element.tag in HEADINGS else element.parent)
    return heading if heading and heading.tag in HEADINGS else None


def _get_block_text(block: Block) -> str:
    return plain_text([run for run, _ in block])


def _is_invisible(element: Element) -> bool:
    attributes = element.attributes
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
