"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, less the further out they are. An element's points are
discounted by the share of its text that is link text. The element with the
most points holds the article; it is kept together with the headings and
sections beside it and around it, however short they are. Articles that stand
side by side are all kept. A header inside an article is left out like the
page's own, as it tells who wrote what and when.

Elements are listed in page order, parents before what is in them, so sums over
the tree take one pass over the list, however deep a page nests.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>?",
    re.S | re.I,
)
#: Elements that never hold article text.
_NEVER = frozenset("nav header footer aside button input label menu dialog head".split())
#: Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6 figcaption".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
#: Words in a class, id or role that mark what surrounds an article, or an element that has such a part.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|header|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|share|sharing|sidebar|social|"
    r"sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Words that mark texts by others; these may be longer than the article.
_BY_OTHERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies|respond)(?=$|[\s_-])", re.I)
#: What is left of the score of an element with such a mark that holds the article nevertheless.
_MARKED = 0.6
#: Elements that may lack a closing tag, and the open ones that their start closes; a paragraph ends at any block.
_CLOSES = {
    "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "tbody", "thead"}, "tfoot": {"td", "th", "tr", "tbody", "thead"},
}
#: Lists and tables, inside which such a start closes nothing further out.
_ENCLOSING = frozenset("table ul ol menu dl body html".split())


@dataclass
class Element:
    """An element with its place in the tree, its points and how much of its text is link text."""

    tag: str
    parent: Element | None
    dropped: bool
    around: bool = False
    by_others: bool = False
    points: float = 0.0
    length: int = 0
    linked: int = 0
    prose: bool = False

    def beside_article(self, least: float) -> bool:
        """Whether an element next to a part of the article belongs to it too; one without paragraphs needs a score of ``least``."""
        if not self.length or self.around or self.by_others:
            return False
        if self.tag in _HEADINGS:
            return True
        return (self.prose or self.score() >= least) and self.linked <= (0.5 if self.tag in _PARAGRAPHS else 0.25) * self.length

    def score(self) -> float:
        weight = _MARKED if self.around or self.by_others else 1.0
        return weight * self.points * (1 - self.linked / self.length) if self.length else 0.0

def _points(element: Element, text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3) if element.tag in _PARAGRAPHS else len(text) / 1000


def _holds(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> dict[str, Counter]:
    """For every element: the points inside it, and how many main parts, articles and page titles."""
    title = next((e for e in elements if e.tag == "h1" and not e.dropped), None)
    held = {kind: Counter() for kind in ("points", "main", "article", "title")}
    for element, text, _ in blocks:
        if not element.dropped:
            held["points"][id(element)] += _points(element, text)
    for e in reversed(elements):
        if e.tag in ("main", "article") and not e.dropped:
            held[e.tag][id(e)] += 1
        held["title"][id(e)] += e is title
        if e.parent:
            for counts in held.values():
                counts[id(e.parent)] += counts[id(e)]
    return held


def _drop_surroundings(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Drop marked elements, unless the article is inside.

    Texts by others hold it if the main part is inside, or all text, or if no
    article is outside and the page's first title or an article inside. Any other marked element holds
    it if the main part, all articles or most of the points are inside.
    """
    root = id(elements[0])
    for mark in ("by_others", "around"):
        if not any(getattr(e, mark) for e in elements):
            continue
        held = _holds(elements, blocks)
        for e in elements:
            points, articles = held["points"][id(e)], held["article"][id(e)]
            all_articles = articles == held["article"][root]
            if mark == "by_others":
                inside = (held["title"][id(e)] or e.tag == "article") and all_articles or points >= 0.999 * held["points"][root]
            else:
                inside = articles and all_articles or points > 0.5 * held["points"][root]
            e.dropped = e.dropped or bool(e.parent and e.parent.dropped) or getattr(e, mark) and not (inside or held["main"][id(e)])


def _elements(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All block elements, and the text of each block with the element it stands in."""
    root = Element("html", None, False)
    elements, found_blocks = [root], []
    open_element, pieces, linked, in_link, at = root, [], 0, 0, 0
    still_open: Counter = Counter()

    def flush() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text and not open_element.dropped:
            found_blocks.append((open_element, text, linked))
        pieces, linked = [], 0

    def close(last: Element) -> None:
        nonlocal open_element
        while open_element is not last.parent:
            still_open[open_element.tag] -= 1
            open_element = open_element.parent

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text) if "&" in text else text
        pieces.append(text)
        if in_link:
            linked += len(text)

    for found in _TOKEN.finditer(html):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if tag == "a":
            in_link = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        if tag not in _BLOCKS and tag not in _NEVER:
            continue
        flush()
        if closing:
            if still_open[tag]:
                node = open_element
                while node.tag != tag:
                    node = node.parent
                close(node)
        elif tag not in _VOID and tag not in ("html", "head"):
            if open_element.tag == "p":
                close(open_element)
            closes = _CLOSES.get(tag, ())
            if any(still_open[t] for t in closes):
                node, last = open_element, None
                while node.tag not in _ENCLOSING:
                    node, last = node.parent, node if node.tag in closes else last
                if last:
                    close(last)
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(found[4])) if found[4] else ""
            named = bool(names) and tag not in ("body", "main", "h1")
            around = tag in ("form", "fieldset") or named and tag != "article" and bool(_AROUND.search(names))
            open_element = Element(tag, open_element, open_element.dropped or tag in _NEVER, around, named and bool(_BY_OTHERS.search(names)))
            elements.append(open_element)
            still_open[tag] += 1
    add(html[at:])
    flush()
    _drop_surroundings(elements, found_blocks)
    blocks = []
    for element, text, linked in found_blocks:
        if element.dropped:
            continue
        element.length, element.linked = element.length + len(text), element.linked + linked
        earns = element.parent if element.tag in _PARAGRAPHS and element.parent else element
        earns.points += _points(element, text)
        element.prose = element.prose or element.tag in _PARAGRAPHS and element.tag not in _HEADINGS or len(text) >= 100
        blocks.append((element, text))
    for e in reversed(elements[1:]):
        above = e.parent
        above.points, above.length, above.linked, above.prose = above.points + e.points / 2, above.length + e.length, above.linked + e.linked, above.prose or e.prose
    return elements, blocks


def main_text(html: str | None) -> str:
    """Blocks of the article, one to a line; empty if the page has no text outside its surroundings.

    White space inside a block becomes one space and character references are
    decoded. An element that is marked as an article or the main part is
    taken whole in preference to an element inside it.
    """
    elements, blocks = _elements(html or "")
    if not blocks:
        return ""
    best = max((e for e in elements if not e.dropped and e.tag not in _PARAGRAPHS), key=Element.score)
    node = best
    while node:
        if node.tag in ("article", "main"):
            best = node
        node = node.parent
    kept, parents, node = {id(best)}, set(), best
    while node.parent and node.tag not in ("article", "main", "body") and (node is best or node.parent.tag not in ("body", "html")):
        node = node.parent
        parents.add(id(node))
    for e in elements[1:]:
        beside = id(e.parent) in parents and id(e) not in parents or e.parent is best.parent and e.tag == best.tag == "article"
        if id(e.parent) in kept or beside and e.beside_article(0.2 * best.score()):
            kept.add(id(e))
    return "\n".join(text for element, text in blocks if id(element) in kept)


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text`` for every page; null html gives an empty text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=[id_col, url_col, "text"])

    pages = pages.select(id_col, url_col, html_col)
    return pages.mapInArrow(scan, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, `{url_col}` string, text string")
