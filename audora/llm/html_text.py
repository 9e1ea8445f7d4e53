"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events into lines, one for each block
of text. Each line's ratio of text to tags is smoothed with a Gaussian along the page,
and lines above a threshold are content. The element that holds nearly all content,
or the articles if the page marks any, is then taken whole, short lines included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audora.llm.common import bound_batches

# Elements whose text is code or never shown.
HIDDEN = {"script", "style", "template", "noscript", "svg", "math", "head", "iframe", "object", "canvas", "audio", "video"}
# Elements that hold navigation, notices and controls.
APART = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "textarea", "fieldset"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3",
    "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | APART | HIDDEN
# Words that tell the same as APART when an element's class, id or role begins or ends
# with them. After "has", "no" or "with" they describe a layout.
_APART_NAMES = re.compile(
    r"(?:(?<!\S)|(?<![\s_-]has)(?<![\s_-]no)(?<![\s_-]with)[_-](?=[^\s_-]+(?!\S)))(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Inside an article, only what is clearly no part of it is set apart: these classes and ids,
# and classes that name a control. A section may well be about search, cookies or sharing.
_PART = r"(?:[_-](?:area|bar|block|box|buttons?|container|form|link|links|list|section|slot|thread|unit|widget|wrapper|\d+))*"
_INSIDE = re.compile(
    rf"(?<!\S)(?:ads?|advert|advertisement|advertising|comments?|commentlist|consent|disqus|newsletter|popup|promo|promotion|replies|sidebar|sponsor|sponsored|subscribe|"
    rf"(?:cookies?|privacy|site|page)[_-](?:banner|consent|notice)){_PART}(?!\S)",
    re.IGNORECASE,
)
_CONTROL = re.compile(rf"(?<!\S)(?:banner|breadcrumbs?|menu|modal|nav|navbar|navigation|notice|related|search|share|sharing|social|toolbar|widget){_PART}(?!\S)", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# These are closed by the next of their kind.
_CLOSED_BY = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# An element that holds more than this share of a page's text is its layout, whatever its name.
LAYOUT = 0.8
_SPACE = re.compile(r"\s+")

#: From so many characters a tag on, a line is running text; longer paragraphs don't make shorter ones less so.
PROSE = 40


def _named_apart(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether names tell that an element, perhaps inside an article, is no content. A heading's or paragraph's id is only a link's target."""
    names = [(k, v) for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag != "p" and tag not in HEADINGS)]
    if not inside:
        return any(_APART_NAMES.search(f" {v}") for _, v in names)
    return any(_INSIDE.search(v) or k != "id" and _CONTROL.search(v) for k, v in names)


@dataclass
class Line:
    """One block of text: what holds it (outermost first), and the tags in and right before it."""

    text: str
    holders: tuple[int, ...]
    article: int
    tags: int


class _Lines(HTMLParser):
    """Collects a page's lines outside of hidden elements and of those set apart, save the elements numbered in ``layout``."""

    def __init__(self, layout: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self._layout = layout
        self._named: dict[int, bool] = {}  # set apart by name or as a form: whether inside an article
        self._held, self._articles = Counter(), Counter()  # characters by such an element, and by those around an article
        self._all = 0
        self.lines: list[Line] = []
        self._open: list[tuple[str, int, bool]] = []  # name, number, set apart
        self._apart = self._count = self._tags = 0
        self._text: list[str] = []

    def _end_line(self) -> None:
        if self._text and (text := _SPACE.sub(" ", "".join(self._text)).strip()):
            article = next((n for name, n, _ in self._open if name in ("article", "main")), -1)
            self.lines.append(Line(text, tuple(n for name, n, _ in self._open if name in BLOCKS and name != "p"), article, self._tags))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self._open and tag in _CLOSED_BY.get(self._open[-1][0], ()):
            self._close(len(self._open) - 1)
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        if tag not in VOID:
            apart, named = tag in HIDDEN or tag in APART, False
            if tag == "header":  # an article's own header holds its title
                apart = all(name != "article" for name, _, _ in self._open)
            if attrs and not apart and tag not in ("html", "body", "article", "main"):
                apart = _named_apart(tag, attrs, any(name in ("article", "main") for name, _, _ in self._open))
                named = apart
            self._count += 1
            if named or tag == "form":
                apart = self._count not in self._layout
                self._named[self._count] = any(name in ("article", "main") for name, _, _ in self._open)
            self._apart += apart
            self._open.append((tag, self._count, apart))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                return self._close(at)
            if self._open[at][0] in ("article", "main", "body", "td", *APART) and tag not in BLOCKS:
                return None
        return self._end_line() if tag in BLOCKS else None

    def _close(self, at: int) -> None:
        if any(name in BLOCKS for name, _, _ in self._open[at:]):
            self._end_line()
        self._apart -= sum(apart for _, _, apart in self._open[at:])
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        if not self._apart:
            self._text.append(data)
        if not self._open or self._open[-1][0] != "a":  # links are no content
            self._measure(len(data.strip()))

    def _measure(self, n: int) -> None:
        """Count ``n`` characters for the open elements that are set apart by name."""
        if self._apart:
            around = [(name, number) for name, number, apart in self._open if apart or name in ("article", "main")]
            named = [number for _, number in around if number in self._named]
            if len(named) < sum(name not in ("article", "main") for name, _ in around):
                return  # hidden, or set apart for sure
            self._held.update(dict.fromkeys(named, n))
            article = next((number for name, number in around if name in ("article", "main")), 0)
            if outside := tuple(number for number in named if number < article):
                self._articles[outside] += n
        self._all += n

    def layout(self) -> frozenset[int]:
        """Elements set apart by name that hold the page's only article, or nearly all its text."""
        marked = any(line.article >= 0 for line in self.lines)
        found = {number for number, n in self._held.items() if n > LAYOUT * self._all and (self._named[number] or not marked)}
        if self._articles and not marked:
            found.update(max(self._articles, key=self._articles.get))
        return frozenset(found)

    def close(self) -> None:
        super().close()
        self._end_line()


def lines(html: str) -> list[Line]:
    """A page's lines of text, in page order."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    if layout := parser.layout():
        parser = _Lines(layout)
        parser.feed(html)
        parser.close()
    return parser.lines


def content(found: list[Line], sigma: float = 1.5) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line's smoothed text-to-tag ratio, and its own, reach the threshold between two clusters."""
    ratios = np.log1p([min(PROSE, len(line.text) / max(1, line.tags)) for line in found])
    reach = min(int(3 * sigma) + 1, len(ratios))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, "edge"), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    # Lines that are all alike differ by rounding only.
    least = (low + high) / 2 - 1e-9
    return smooth >= least, ratios >= least


def main_text(html: str | None, share: float = 0.5, nearly_all: float = 0.9) -> str:
    """The article of a page, its blocks parted by an empty line; '' if there is none.

    The content lines tell where the article is: in the elements marked as articles
    if these hold ``share`` of the content's characters, else in the innermost element
    that holds ``nearly_all`` of them. Its lines are all taken, short ones included.
    """
    found = lines(html or "")
    if not found:
        return ""
    near, own = content(found)
    marked, total, held = 0, 0, Counter()
    for line, chosen in zip(found, near, strict=True):
        if chosen:
            total += len(line.text)
            marked += len(line.text) * (line.article >= 0)
            held.update(dict.fromkeys(line.holders, len(line.text)))
    if marked and marked >= share * total:
        return "\n\n".join(line.text for line in found if line.article >= 0)
    region = max((holder for holder, n in held.items() if n >= nearly_all * total), default=None)
    if region is not None:
        region = _widened(found, own, region)
    return "\n\n".join(line.text for line in found if region is None or region in line.holders)


def _widened(found: list[Line], own: np.ndarray, region: int) -> int:
    """The outermost element around ``region`` that adds more content than other text, so that short sections beside it stay."""
    around = next(line.holders for line in found if region in line.holders)
    prose, whole = Counter(), Counter()
    for line, chosen in zip(found, own, strict=True):
        whole.update(dict.fromkeys(line.holders, len(line.text)))
        prose.update(dict.fromkeys(line.holders, len(line.text) * int(chosen)))
    for outer in reversed(around[: around.index(region)]):
        if 2 * (prose[outer] - prose[region]) > whole[outer] - whole[region]:
            region = outer
    return region


def extract(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``out``; '' for a null or empty page.

    A column named ``out`` is replaced; all others are kept.
    """
    bound_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for documents in batches:
            yield documents.map(main_text).astype(object)

    return pages.withColumn(out, text_of(F.col(html)))
