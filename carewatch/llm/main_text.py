"""Main text of web pages by the distribution of text over lines.

Markup is stripped first: every block element becomes a line, and an element that cannot belong to the
article (menus, footers, adverts, ...) leaves a gap. Summed over a sliding window, the text length
surges where running text begins and dives to nothing where it ends or a gap follows. What lies between
a surge and its dive is kept whole. Article and main elements only help to find the bounds.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3   # lines summed
SURGE = 86   # characters within a window that mark running text

_TAG_START = re.compile(r"<(?=[A-Za-z/!?])")
# A quote opens only right after "=". It must close before a space or the tag's end, or else before any ">";
# otherwise its end is missing and the value ends like an unquoted one.
_VALUE = r"""=\s*(?:"[^">]*"|'[^'>]*'|"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|[^\s>]+)"""
_TAG = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![A-Za-z]))[^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:{_VALUE}|[^>])*+)>", re.S)
_ATTRIBUTE = re.compile(rf"([^\s/=]+)\s*({_VALUE})?", re.S)
_HREF = re.compile(r"(?:^|[\s\"'/])href\s*=", re.I)
_LINK_EDGE = re.compile(r"<(/?)a(?=[\s/>])", re.I)
_SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/$")  # a slash that ends an unquoted value closes nothing
_WORD = re.compile(r"[a-z0-9]+")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "button"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
          "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_BOX = {"article", "aside", "body", "center", "div", "main", "section", "td"}
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th"}
_ENDS_PARAGRAPH = _BLOCK - {"body", "html"}
_OUTSIDE = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
_OUTSIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
# Words in class or id that name something other than the article.
_OUTSIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# A notice speaks of cookies and asks to agree, in any of these languages (English, German, French, Spanish).
_COOKIES = re.compile(r"\bcookies?\b", re.I)
_AGREEING = re.compile(r"accept|agree|consent|privacy|akzeptier|zustimm|datenschutz|acceptez|confidentialité|acept|privacidad", re.I)
_BARE = _OUTSIDE_WORDS | {"header", "hidden", "<form>"}


class Line(NamedTuple):
    text: str               # '' where an element with marks of its own ends
    plain: int              # characters outside links
    marks: tuple[str, ...]  # what speaks for its lying outside the article
    top: int                # outermost article or main element around it, or -1
    near: tuple[int, ...]   # its block element and that one's parent
    box: int                # innermost element around it that can hold several paragraphs


class Element(NamedTuple):
    name: str
    marks: tuple[str, ...]
    top: int
    near: tuple[int, ...]
    box: int


_PAGE = Element("", (), -1, (0,), 0)


def _marks(name: str, attributes: str, in_article: bool) -> tuple[str, ...]:
    """What speaks for an element lying outside the article: '<name>', or words of its attributes.

    A listed word within a longer name counts with what stands before it: ``has-sidebar`` is not ``sidebar``.
    """
    found = [f"<{name}>"] if name in _OUTSIDE or (name == "header" and not in_article) else []
    if name in ("html", "body", "main") or not attributes:
        return tuple(found)
    for key, value in _ATTRIBUTE.findall(attributes):
        value, key = value[1:].strip().strip("\"'").lower(), key.lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            found.append("hidden")
        elif key == "role" and value in _OUTSIDE_ROLES:
            found.append(f"role {value}")
        elif key in ("class", "id"):
            for token in value.split():
                for word in _WORD.finditer(token):
                    if word[0] in _OUTSIDE_WORDS or (not in_article and word[0] == "header"):
                        found.append(token[:word.end()].lstrip("-_"))
    return tuple(found)


def page_lines(page: str) -> tuple[list[Line], list[tuple[tuple[str, ...], tuple[str, ...]]]]:
    """Lines of a page, and for each outermost article or main element the marks around it and its own."""
    lines: list[Line] = []
    tops: list[tuple[tuple[str, ...], tuple[str, ...]]] = []
    stack = [_PAGE]
    depth = Counter()            # open elements of each name
    endless: set[str] = set()    # elements whose end tag does not occur any more
    parts: list[str] = []
    plain = at = number = 0
    link = loose = False         # within a link; within one that is never closed

    def flush() -> None:
        nonlocal parts, plain
        text = " ".join("".join(parts).split())
        if text:
            _, marks, top, near, box = stack[-1]
            lines.append(Line(text, plain, marks, top, near, box))
        parts, plain = [], 0

    def close(name: str) -> None:
        if not depth[name]:
            return
        marks = stack[-1].marks
        i = next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name)
        if marks != stack[i - 1].marks:
            flush()
            lines.append(Line("", 0, marks, -1, (), 0))
        depth.subtract(element.name for element in stack[i:])
        del stack[i:]

    def say(text: str) -> None:
        nonlocal plain
        if text:
            text = html.unescape(text)
            parts.append(text)
            if not link:
                plain += len(text.strip())

    while start := _TAG_START.search(page, at):
        tag = _TAG.match(page, start.start())
        if not tag:  # the page breaks off within a tag
            break
        say(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, ending = tag[2].lower(), bool(tag[1])
        if name == "a" or (loose and name in _BLOCK):
            close("a")
            link = loose = False
        if name in _BLOCK:
            flush()
        elif name == "br":
            say(" ")
        if ending:
            close(name)
            continue
        closed = bool(_SELF_CLOSED.search(tag[3]))
        if name in _RAW and not closed:
            end = None if name in endless else re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif name in ("script", "style"):
                at = len(page)
            else:
                endless.add(name)
            continue
        if name in _VOID or closed:
            continue
        if name == "a":
            edge = _LINK_EDGE.search(page, at)
            link = bool(_HREF.search(tag[3]))
            loose = not edge or not edge[1]
        if name == "body":
            del stack[1:]
            depth.clear()
        if name in _ENDS_PARAGRAPH and depth["p"]:
            close("p")
        elif name in _CLOSES_ITSELF and stack[-1].name == name:
            close(name)
        _, above, top, near, box = stack[-1]
        own = _marks(name, tag[3], top >= 0)
        if own:
            flush()
        if top < 0 and name in ("article", "main"):
            top = len(tops)
            tops.append((above, own))
        number += 1
        depth[name] += 1
        stack.append(Element(name, above + tuple(mark for mark in own if mark not in above), top,
                             (*near, number)[-2:] if name in _BLOCK else near, number if name in _BOX else box))
    say(page[at:start.start()] if start else page[at:])
    flush()
    return lines, tops


def _mark_notices(lines: list[Line]) -> list[Line]:
    """Mark cookie notices before the first and after the last running text outside article elements.

    A box in between may be a paragraph about cookies, so it stays.
    """
    marked = list(lines)
    boxes = [list(run) for _, run in groupby((i for i, line in enumerate(lines) if line.text), lambda i: (lines[i].top, lines[i].box))]
    for order in (boxes, boxes[::-1]):
        for box in order:
            text = " ".join(lines[i].text for i in box)
            if lines[box[0]].top >= 0:
                break
            if _COOKIES.search(text) and _AGREEING.search(text):
                for i in box:
                    marked[i] = lines[i]._replace(marks=(*lines[i].marks, "notice"))
            elif not lines[box[0]].marks and sum(lines[i].plain for i in box) >= SURGE:
                break
    return marked


def _wrapping(lines: list[Line], tops: list[tuple[tuple[str, ...], tuple[str, ...]]]) -> set[str]:
    """Marks that say nothing on this page, since what they cover is its article or most of its text.

    Names of elements yield only to an article within. Bare words (``comments``) also yield if there is
    no other running text and no article elsewhere, longer names (``has-sidebar``) if they cover most text.
    """
    held, within = Counter(), Counter()
    for line in lines:
        for mark in set(line.marks):
            held[mark] += line.plain
        for mark in set(tops[line.top][0]) if line.top >= 0 else ():
            within[mark] += line.plain
    ignored: set[str] = set()
    clear = sum(line.plain for line in lines if not line.marks)
    for mark, size in sorted(held.items(), key=lambda x: (-x[1], x[0])):
        most = size >= SURGE and size > clear and (mark[0] != "<" or mark == "<form>")
        if mark in _BARE or mark.startswith("role "):
            most = most and clear < SURGE and all(mark in above + own for above, own in tops)
        if within[mark] > clear or most:
            ignored.add(mark)
            clear = sum(line.plain for line in lines if ignored.issuperset(line.marks))
    return ignored


def _stretches(lines: list[Line], ignored: set[str]) -> list[tuple[int, list[Line]]]:
    """Runs of lines between dives, each with its highest window sum; no window reaches over a gap or an article's edge."""
    parts: list[list[Line]] = [[]]
    for line in lines:
        outside = not ignored.issuperset(line.marks)
        if outside or (line.text and parts[-1] and parts[-1][-1].top != line.top):
            parts.append([])
        if line.text and not outside:
            parts[-1].append(line)
    found = []
    for part in parts:
        sums = [sum(line.plain for line in part[i:i + WINDOW]) for i in range(len(part))]
        for _, run in groupby(range(len(part)), lambda i: sums[i] > 0):
            run = list(run)
            found.append((max(sums[i] for i in run), [part[i] for i in run]))
    return found


def main_text(page: str | None) -> str:
    """Text between surges and dives, lines joined by an empty line; '' if the page has none.

    A stretch counts if a window of it reaches ``SURGE`` characters. An article or main element that
    holds such a stretch, or is the page's only one, sets the bounds: all its lines count, however short.
    If nothing surges, the text is what these elements hold, or else the longest stretch.
    A short stretch also counts beside one that does, if both lie in the same parent element.
    """
    lines, tops = page_lines(page or "")
    lines = _mark_notices(lines)
    found = _stretches(lines, _wrapping(lines, tops))
    marked = {run[0].top for _, run in found} - {-1}
    surging = {run[0].top for peak, run in found if peak >= SURGE}
    whole = marked if len(marked) == 1 or not surging else marked & surging
    enough = SURGE if surging or marked else max([1, *(peak for peak, _ in found)])
    kept = [peak >= enough or run[0].top in whole for peak, run in found]
    near = [{n for line in run for n in line.near} for _, run in found]
    for step, order in ((-1, range(1, len(found))), (1, range(len(found) - 2, -1, -1))):
        for i in order:
            if kept[i + step] and found[i][0] > 0 and found[i][1][0].top == found[i + step][1][0].top and near[i] & near[i + step]:
                kept[i] = True
    return "\n\n".join(line.text for (_, run), keep in zip(found, kept) if keep for line in run)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row; null and empty pages give ''."""

    @F.pandas_udf("string")
    def extracted(series: pd.Series) -> pd.Series:
        return pd.Series([main_text(p if isinstance(p, str) else "") for p in series], dtype=object)

    return pages.withColumn("text", extracted("html"))
