"""The article of a web page, by the distribution of text over its line blocks.

Markup is stripped so that every block element gives a line.  Sums of text length over a
window of lines surge where the article begins and dive where it ends; the lines between
are kept.  Article elements that hold most of them give the exact bounds.  Elements that are
furniture by their name, role or class count as an empty line.  A class that only mentions
furniture is weak evidence: it never removes an element that holds most of the page's text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines in a window, and the characters that a window of article text has at least.
WINDOW, SURGE = 3, 86

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|annotation|annotation-xml|iframe|object|select|textarea|button|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)

#: Names such as has-sidebar or comments-open tell what stands beside an element or how it is set.
_LAYOUT = re.compile(r"(?<![a-z_-])(?:has|with|no|without)[-_][a-z_-]+|[a-z_-]+[-_](?:open|closed|enabled|disabled|allowed|on|off)(?![a-z_-])")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements of formulas, whose text runs on in its line.
INLINE |= set("math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}

#: Elements whose end tag may be left out: the start tags that end them, and the elements that such a start tag does not reach beyond.
_CELLS, _ROWS, _TABLE = {"td", "th"}, {"tr"}, {"table"}
_LISTS = {"ul", "ol", "menu", "dl", "table", "td", "th", "section", "article", "aside", "main", "nav", "blockquote"}
ENDS = {
    "li": ({"li"}, _LISTS),
    "dt": ({"dt", "dd"}, _LISTS),
    "dd": ({"dt", "dd"}, _LISTS),
    "td": (_CELLS, _TABLE | _ROWS),
    "th": (_CELLS, _TABLE | _ROWS),
    "tr": (_ROWS, _TABLE),
    "option": ({"option"}, {"datalist"}),
}
ENDS_PARAGRAPH = set(
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre "
    "section table ul".split()
)
OPTIONAL_END = {"p", *ENDS}
FURNITURE = set("nav aside footer form dialog menu".split())
FURNITURE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that leave a name such as comment-list or site-footer as telling as comment or footer.
PARTS = set("area bar block body bottom box buttons container content global inner item left link links list main page primary right secondary section site slot thread top wrap wrapper".split())
WEAK, STRONG = 1, 2


@dataclass
class _Element:
    """A start tag: where it stands, where its element ends, and what it is."""

    name: str
    attributes: str
    first: int
    last: int | None = None


def _furniture(element: _Element, in_article: bool) -> int:
    """How surely name, role, class, identifier or hiding mark the element as something beside the article: 0, WEAK or STRONG."""
    if element.name in ("html", "body"):
        return 0
    if element.name in FURNITURE or element.name == "header" and not in_article:
        return STRONG
    if not element.attributes:
        return 0
    values = {k.lower(): (a or b or c).lower() for k, a, b, c in _ATTRIBUTE.findall(element.attributes)}
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    hidden = any(values.get(k, "false") != "false" for k in ("hidden", "aria-hidden")) or "hidden" in names
    if hidden or _NO_DISPLAY.search(values.get("style", "")) or values.get("role") in FURNITURE_ROLES:
        return STRONG
    found = 0
    for name in _LAYOUT.sub(" ", " ".join(names)).split():
        words = set(re.findall("[a-z]+", name))
        telling = words & FURNITURE_WORDS or (set() if in_article else words & {"header"})
        if telling:
            found = max(found, STRONG if words <= telling | PARTS else WEAK)
    return found


def _parse(page: str) -> tuple[list[tuple[str, object]], list[_Element]]:
    """Text pieces and tags in page order, and the elements with their ends."""
    parts: list[tuple[str, object]] = []
    elements, unclosed, at = [], [], 0
    places: dict[str, list[int]] = {}  # where each name stands in unclosed

    def last(names: set[str]) -> int:
        return max((places[n][-1] for n in names if places.get(n)), default=-1)

    def close(down_to: int) -> None:
        while len(unclosed) > down_to:
            element = unclosed.pop()
            places[element.name].pop()
            if element.last is None and element.name in OPTIONAL_END:
                element.last = len(parts) - 1

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(("text", page[at : m.start()]))
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if not m["close"]:
            if name in ENDS_PARAGRAPH and (p := last({"p"})) > last({"table", "td", "th", "caption"}):
                close(p)
            if name in ENDS and (k := last(ENDS[name][0])) > last(ENDS[name][1] - ENDS[name][0]):
                close(k)
            element = _Element(name, m["attributes"].strip(" /\t\r\n"), len(parts))
            parts.append(("open", element))
            if name not in VOID:
                elements.append(element)
                places.setdefault(name, []).append(len(unclosed))
                unclosed.append(element)
        else:
            match = last({name})
            if match >= 0:
                unclosed[match].last = len(parts)
                close(match)
            parts.append(("close", name))
    if at < len(page):
        parts.append(("text", page[at:]))
    close(0)
    return parts, elements


def _lines(parts: list[tuple[str, object]], elements: list[_Element]) -> list[tuple[str, int]]:
    """Each block's text and the number of the outermost article element around it, or 0; furniture gives an empty line."""
    before = list(accumulate((len(value.strip()) if kind == "text" else 0 for kind, value in parts), initial=0))
    length = lambda e: before[len(parts) if e.last is None else e.last] - before[e.first]
    total, reached = before[-1], -1
    for e in elements:
        if e.first > reached and e.last is not None and _furniture(e, True) == STRONG:
            total, reached = total - length(e), e.last

    def skipped(e: _Element, in_article: bool) -> bool:
        mark = _furniture(e, in_article)
        return mark == STRONG or mark == WEAK and 2 * length(e) <= total

    holders = [e.first for e in elements if e.name in ARTICLE and not skipped(e, True)]
    holds_article = lambda e: (k := bisect_right(holders, e.first)) < len(holders) and holders[k] < e.last
    starts = set(holders)
    lines, line, ends, k, article = [], [], [], 0, 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            lines.append((text, article if ends else 0))
        line.clear()

    while k < len(parts):
        kind, value = parts[k]
        if kind == "text":
            line.append(value)
        elif kind == "close":
            if value not in INLINE:
                end_line()
            while ends and ends[-1] <= k:
                ends.pop()
        elif value.last is not None and skipped(value, bool(ends)) and not holds_article(value):
            end_line()
            lines.append(("", article if ends else 0))
            k = value.last
        elif value.name == "br":
            line.append(" ")
        elif value.name not in INLINE:
            end_line()
            if value.first in starts:
                article += not ends
                ends.append(len(parts) if value.last is None else value.last)
        k += 1
    end_line()
    return lines


def main_text(page: str) -> str:
    """The article's blocks, one to a line; empty for a page without text.

    These are the lines between the first surge and the last dive, with those that adjoin.
    If most of their text stands in article elements, it is these elements' lines instead.
    """
    lines = _lines(*_parse(page))
    sums = [sum(len(text) for text, _ in lines[i : i + WINDOW]) for i in range(len(lines))]
    if not any(sums):
        return ""
    least = min(SURGE, max(sums))
    dense = [i for i, s in enumerate(sums) if s >= least]
    start, end = dense[0], min(dense[-1] + WINDOW, len(lines))
    while start and lines[start - 1][0]:
        start -= 1
    while end < len(lines) and lines[end - 1][0] and lines[end][0]:
        end += 1
    chosen = lines[start:end]
    articles = {article for text, article in chosen if text and article}
    if 2 * sum(len(text) for text, article in chosen if article) > sum(len(text) for text, _ in chosen):
        chosen = [x for x in lines if x[1] in articles]
    return "\n".join(text for text, _ in chosen if text)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())


def extract(page: Column) -> Column:
    """The main text of a column of html; empty for null and for pages without text."""
    return F.arrow_udf(_main_texts, "string").asNondeterministic()(page)
