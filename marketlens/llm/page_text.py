"""The main text of web pages, without menus, adverts, forms and whatever else surrounds an article.

The standard library's parser streams a page's tags and text, which are gathered into lines as a browser
would break them. Lines of an article hold much text and few tags, so the ratio of the two, smoothed over
neighbouring lines and cut at its standard deviation, tells where the article is. The article is then the
element that holds those lines; short paragraphs in it stay, parts marked as something else go.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that start and end a line.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary"
    " table tbody tfoot thead tr ul".split()
)
_CELLS = {"td", "th"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of what a reader sees as text.
_SILENT = set("script style head title noscript template iframe object svg canvas button select textarea datalist audio video".split())
_BESIDE = set("nav footer aside form menu dialog search".split())
_ARTICLES = {"article", "main"}
#: Elements that can hold a whole article, where no element says that it is one.
_HOLDERS = {"page", "html", "body", "div", "section", "center", "form", "td"}
#: What an element ends that its author left open.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": _CELLS, "th": _CELLS,
    "option": {"option"}, "body": {"head"},
}
#: Words in an element's class, id or role that mark it as something other than the article.
_MARKS = set(
    "ad ads advert adverts advertisement advertising advertorial anuncio anzeige banner promo promotion publicidad publicite"
    " sponsor sponsored werbung nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager sidebar aside"
    " complementary related recommended recommendations trending widget widgets footer contentinfo copyright colophon cookie"
    " cookies consent gdpr notice notices alert popup modal overlay disclaimer newsletter subscribe subscription signup login"
    " share sharing social search form comment comments kommentar kommentare commentaire commentaires comentario comentarios"
    " disqus replies respond discussion".split()
)
#: These mark the head of a page, but within an article its headline.
_HEAD_MARKS = {"header", "masthead", "topbar"}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
_MOST = 0.8  # the article's element holds this share of the text selected by its ratio


class _Lines(HTMLParser):
    """Gathers a page's lines and elements; element i holds the elements i to ``last[i]``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.beside, self.last = ["page"], [0], [False], [0]
        self.texts: list[str] = []
        self.ratios: list[float] = []
        self.places: list[int] = []
        self._open, self._silent, self._links, self._articles = [0], 0, 0, 0
        self._unclosed: Counter[str] = Counter(page=1)
        self._parts: list[str] = []
        self._line_tags = self._linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.texts.append(text)
            self.ratios.append(max(0, len(text) - self._linked) / max(1, self._line_tags))
            self.places.append(self._open[-1])
        self._parts, self._line_tags, self._linked = [], 0, 0

    def _is_beside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether the element says of itself that it is not part of an article."""
        if tag in ("html", "body", "main"):
            return False
        if not attrs:
            return tag in _BESIDE or (tag == "header" and not self._articles)
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", ""):
            return True
        names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        if tag == "article":  # its classes often tell what else the page has, such as "has-sidebar"
            return not _MARKS.isdisjoint(names.lower().split())
        marks = {part.lower() for part in _NAME_PARTS.findall(names)}
        at_head = not self._articles and (tag == "header" or not marks.isdisjoint(_HEAD_MARKS))
        return tag in _BESIDE or at_head or not marks.isdisjoint(_MARKS)

    def _says_nothing(self, element: int) -> bool:
        """Whether an element's text is left out of its line: it is never shown, or is an advert within the line."""
        tag = self.tags[element]
        return tag in _SILENT or (self.beside[element] and tag not in _BLOCKS and tag not in _CELLS)

    def _close(self, depth: int) -> None:
        for element in self._open[depth:]:
            tag = self.tags[element]
            self.last[element] = len(self.tags) - 1
            self._unclosed[tag] -= 1
            self._silent -= self._says_nothing(element)
            self._links -= tag == "a"
            self._articles -= tag in _ARTICLES
        del self._open[depth:]

    def _end_left_open(self, tag: str) -> None:
        ends = _ENDS.get(tag, set()) | ({"p"} if tag in _BLOCKS else set())
        depth = None
        for at in range(len(self._open) - 1, 0, -1):
            above = self.tags[self._open[at]]
            if above in ends:
                depth = at
            elif above in _BLOCKS or above in _CELLS:
                break
        if depth:
            self._close(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
        if tag in _BLOCKS or tag in _CELLS:
            self._end_left_open(tag)
        if tag == "br" or tag in _CELLS:
            self._parts.append(" ")
        self._line_tags += 1
        if tag in _VOID:
            return
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.beside.append(self._is_beside(tag, dict(attrs)))
        self._unclosed[tag] += 1
        self.last.append(0)
        self._open.append(len(self.tags) - 1)
        self._silent += self._says_nothing(self._open[-1])
        self._links += tag == "a"
        self._articles += tag in _ARTICLES

    handle_startendtag = handle_starttag  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        block = tag in _BLOCKS
        if block:
            self.end_line()
        self._line_tags += 1
        if tag in ("html", "body") or not self._unclosed[tag]:
            return
        for at in range(len(self._open) - 1, 0, -1):
            above = self.tags[self._open[at]]
            if above == tag:
                self._close(at)
                break
            if not block and tag not in _CELLS and above in _BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._parts.append(data)
            if self._links:
                self._linked += len(data.strip())

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read "<![" as the start of a comment."""
        return self.parse_bogus_comment(i)

    def finish(self) -> None:
        """The page ends here; a tag or comment that it breaks off is no text."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self.end_line()
        self._close(0)


def _outside_articles(page: _Lines) -> np.ndarray:
    """Per element whether it, or an element around it, is marked as something other than the article."""
    beside = list(page.beside)
    found = next((e for e, tag in enumerate(page.tags) if tag in _ARTICLES and not beside[e]), 0)
    while found:  # nothing around the first article is beside it, whatever its names say
        beside[found] = False
        found = page.parents[found]
    if not any(tag in _ARTICLES for tag in page.tags) and "h1" in page.tags:
        around = page.tags.index("h1")
        while around:  # some pages are one large form
            beside[around] = beside[around] and page.tags[around] != "form"
            around = page.parents[around]
    for e in range(1, len(beside)):
        beside[e] = beside[e] or beside[page.parents[e]]
    return np.array(beside)


def main_text(html: str | None) -> str:
    """The article of a page: its lines in order with an empty line between them; "" if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.finish()
    if not page.texts:
        return ""
    places, last = np.array(page.places), np.array(page.last)
    outside = _outside_articles(page)[places]
    ratios = np.where(outside, 0.0, page.ratios)
    smooth = np.convolve(ratios, _SMOOTHING / _SMOOTHING.sum())[2:-2]
    chosen = (smooth >= smooth.std()) & ~outside

    def held(amounts: np.ndarray) -> np.ndarray:
        """Per element the sum over its lines."""
        sums = np.append(0, np.cumsum(np.bincount(places, amounts, minlength=len(last))))
        return sums[last + 1] - sums[:-1]

    weights = held(np.where(chosen, [len(text) for text in page.texts], 0))
    articles = np.array([tag in _ARTICLES for tag in page.tags]) & (weights > 0)
    if articles.any():
        able = articles & (weights >= _MOST * weights[articles].max())
    else:  # a single long paragraph is not the article, what holds it is
        holders = np.array([tag in _HOLDERS for tag in page.tags]) & (held(np.ones(len(places))) > 1)
        able = holders & (weights >= _MOST * weights[0])
    region = int(np.flatnonzero(able)[-1]) if able.any() else 0
    kept = (places >= region) & (places <= last[region]) & ~outside
    if not articles.any():
        headlines = np.flatnonzero([page.tags[p] == "h1" for p in page.places] & ~outside)
        first = int(np.argmax(kept))
        if len(headlines) and headlines[0] < first:
            kept[headlines[headlines < first][-1]] = True
    return "\n\n".join(text for text, keep in zip(page.texts, kept.tolist()) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with the column ``html``) with ``text``, the article of each page.

    NULL and empty pages, and pages without an article, give the empty text. A ``text`` column that is there
    already is replaced. Character references are decoded and white space within a line becomes one space.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pages_html.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
