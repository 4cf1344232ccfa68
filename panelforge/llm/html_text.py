"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block of the page.  What can't be article text by its element
or its class (menus, headers, footers, sidebars, notices, adverts, forms, scripts, reader comments)
is left out.  An article inside an element with such a class is read all the same, since page wrappers
are often named after what stands beside the article.  The borders of article and main elements become
blank lines.  Text lengths are then summed over sliding windows of lines; outside an article element,
text inside links counts as nothing.  The densest window belongs to the article.  The text surges where
the sums last rise from nothing before that window, and dives where they first fall back to nothing
after it.  Without an article element a list of links can part the text; paragraphs beyond it belong to
it as well if they stand in the same element.  Of several articles on a page the densest is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3

# A line of at least this many characters is a paragraph, not a label or a copyright line.
PARAGRAPH = 80

_NOT_TEXT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "math",
             "nav", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
_NEVER_CLOSED = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr"}
# What ends an open paragraph, and where the search for an open paragraph stops.
_BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
           "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
           "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
_SCOPES = {"html", "table", "caption", "td", "th", "button", "object", "template"}
_HEAD_PARTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold a piece of text; the element around them holds the article.
_PIECES = _INLINE | _HEADINGS | {"p", "pre", "blockquote", "figure", "header"}
# What an item ends, if it is still open in the same list.
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# Names of classes, ids and roles, between any signs, that mark what isn't article text.
_SIDE_NAMES = re.compile(
    r"(?:^|[\W_])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|notices?|"
    r"alert|popup|modal|newsletter|subscribe|sidebar|side|widget|nav|navbar|navigation|menu|breadcrumbs?|"
    r"header|masthead|footer|copyright|comments?|replies|disqus|related|recommended|share|sharing|social|"
    r"login|signup|search|pagination|pager|toolbar|contentinfo|complementary)(?:$|[\W_])", re.I)
# Names such as has-sidebar tell what a page's layout has, not what the element is.
_LAYOUT_NAMES = re.compile(r"(?<![^\W_])(?:has|with|without|no)[-_]\S*", re.I)
_REMARK_NAMES = re.compile(r"(?:^|[\W_])(?:comments?|reply|replies|disqus)(?:$|[\W_])", re.I)
# An article's own header holds its title.
_TITLE_NAMES = re.compile(r"(?<![^\W_])(?:post|entry|article|story|content|title)[-_]?header(?![^\W_])", re.I)
_HEADER_NAMES = re.compile(r"(?<![^\W_])(?:header|masthead)(?![^\W_])", re.I)


class _Context(NamedTuple):
    """What an element sets for its content: ``hidden`` for good, or ``beside`` the article, which an article
    inside it ends; the element that ``holds`` the text; and where a paragraph is open, if one is."""

    hidden: bool = False
    beside: bool = False
    holds: int = 0
    paragraph: int = -1


class _Line(NamedTuple):
    text: str = ""
    length: int = 0          # what counts towards the window sums
    inside: bool = False     # an article or main element is around the line
    holds: int = -1


class _Lines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.counted = self.elements = 0
        # Open elements, each with the context around it, and how many there are of each name.
        self.open: list[tuple[str, _Context]] = []
        self.names: Counter = Counter()
        self.now = _Context()
        # An h1 right above an article is its title, unless the article has one.
        self.heading: _Line | None = None
        self.title: tuple[int, _Line] | None = None

    @property
    def articles(self) -> int:
        return self.names["article"] + self.names["main"]

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.counted, self.articles > 0, self.now.holds))
            self.heading = self.lines[-1] if self.names["h1"] else None
            if self.heading and self.articles:
                self.title = None
        self.parts, self.counted = [], 0

    def border(self) -> None:
        self.lines += [_Line()] * WINDOW

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.flush()
        if self.names["head"] and tag not in _HEAD_PARTS:
            self.handle_endtag("head")
        self.end_open(tag)
        if tag in _NEVER_CLOSED:
            return
        if tag in ("article", "main") and not self.articles:
            self.border()
            self.title = (len(self.lines), self.heading._replace(inside=True)) if self.heading else None
        around = self.now
        self.open.append((tag, around))
        self.elements += 1
        self.now = self.context(tag, attrs)._replace(
            holds=around.holds if tag in _PIECES else self.elements,
            paragraph=len(self.open) - 1 if tag == "p" else -1 if tag in _SCOPES else around.paragraph)
        self.names[tag] += 1

    def context(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Context:
        now = self.now
        names = _LAYOUT_NAMES.sub("", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        titled = _TITLE_NAMES.search(names)
        names = _TITLE_NAMES.sub("", names)
        if self.articles or tag in _HEADINGS:
            names = _HEADER_NAMES.sub("", names)
        if tag in _NOT_TEXT or (tag == "header" and not self.articles and not titled):
            return now._replace(hidden=True)
        if tag in ("article", "main"):
            return now._replace(beside=now.beside and bool(_REMARK_NAMES.search(names)))
        if tag in ("html", "body") or self.names["pre"] or self.names["code"]:
            return now
        if any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs):
            return now._replace(hidden=True)
        # Of a paragraph or heading the whole name counts: share-price is no share button.
        if tag == "p" or tag in _HEADINGS:
            side = any(_SIDE_NAMES.fullmatch(name) for name in names.split())
        else:
            side = bool(_SIDE_NAMES.search(names))
        if side and tag not in ("div", "section") and _REMARK_NAMES.search(names):
            return now._replace(hidden=True)
        return now._replace(beside=now.beside or side or tag == "form")

    def end_open(self, tag: str) -> None:
        """Closes the item and the paragraph that the start of ``tag`` ends."""
        if tag in _ITEMS and any(self.names[name] for name in _ITEMS[tag]):
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name in _ITEMS[tag]:
                    self.close_from(i)
                    break
                if name not in _INLINE and name not in ("address", "div", "p"):
                    break
        if tag in _BLOCKS and self.now.paragraph >= 0:
            # A link goes on in the next block.
            links = sum(name == "a" for name, _ in self.open[self.now.paragraph :])
            self.close_from(self.now.paragraph)
            self.open += [("a", self.now)] * links
            self.names["a"] += links

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.flush()

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        if not self.names[tag]:
            return
        # An inline element doesn't close the blocks that were opened inside it.
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break
            if tag in _INLINE and self.open[i][0] not in _INLINE:
                break

    def close_from(self, depth: int) -> None:
        was_inside = self.articles
        self.now = self.open[depth][1]
        self.names.subtract(name for name, _ in self.open[depth:])
        del self.open[depth:]
        if was_inside and not self.articles:
            if self.title:
                self.lines.insert(*self.title)
                self.title = None
            self.border()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.now.hidden and not self.now.beside:
            self.parts.append(data)
            if self.articles or not self.names["a"]:
                self.counted += len(data.strip())


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by single spaces; empty if there is no text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    lines = parser.lines
    lengths = np.array([line.length for line in lines], np.int64)
    if not lengths.any():
        return ""
    windows = np.ones(WINDOW, np.int64)
    sums = np.convolve(lengths, windows)[WINDOW - 1 :]
    inside = lengths * np.array([line.inside for line in lines])
    peak = int(np.convolve(inside if inside.any() else lengths, windows)[WINDOW - 1 :].argmax())
    empty = np.flatnonzero(sums == 0)
    surge = max((int(i) + WINDOW for i in empty[empty < peak]), default=0)
    dive = min((int(i) for i in empty[empty > peak]), default=len(lines))
    if not inside.any():
        holders = {line.holds for line in lines[surge:dive] if line.length >= PARAGRAPH}
        more = [i for i, line in enumerate(lines) if line.length >= PARAGRAPH and line.holds in holders]
        surge, dive = min([surge, *more]), max([dive, *[i + 1 for i in more]])
    return " ".join(line.text for line in lines[surge:dive] if line.text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(page id, url, text, n_chars)`` for every page, from its whole html.

    ``text`` has the article's blocks in page order with white space made single; ``n_chars``
    counts its code points.  Missing, empty and text-free pages give an empty text.  Repeated rows
    are read alike; an empty table gives an empty result; other columns are not read.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                       F.col(html_col).cast("string").alias("html"))
    return own.mapInArrow(extracted, "id long, url string, text string, n_chars long").withColumnRenamed("id", id_col)
