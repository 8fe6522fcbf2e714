"""The main text of web pages by tag-path ratios.

Text of one kind tends to sit under one path of tags from the root.  For each
path the operator adds up the length of its texts and their punctuation, as
ratios to the number of nodes, and multiplies the two after smoothing them over
neighbouring paths (Wu et al., 2013).  Menus and notices have many short texts
without punctuation, articles few long ones with it.  Paths above the page's
threshold are content.  The article is the smallest element that holds all of
them and the headings and paragraphs beside them.  All text blocks in it are
returned, but for the parts that are marked as something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
              " sup svg time tt u var".split())
#: Formulas stand in the line, too.
_INLINE |= set("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle"
               " msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_HIDDEN = set("script style noscript template head title textarea svg annotation annotation-xml iframe object canvas"
              " audio video select option".split())
#: Only in drawings and formulas does a slash at the end of a tag close the element.
_FOREIGN = {"svg", "math"}
_ASIDE = set("nav header footer aside form button dialog menu".split())
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|menu|nav\w*|breadcrumbs?|sidebar|footer|header|masthead|toolbar|comments?|replies|disqus|related|share|social"
    r"|login|signup|search)(?:$|[\s_-])", re.IGNORECASE)
#: An element stays in the text in spite of its class or id if it holds more than this share of the content:
#: one that is named as such a part, and one whose name only mentions it, such as ``has-sidebar``.
_WRAPS = {True: 0.9, False: 0.5}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
#: An opening tag ends these open elements, as HTML leaves out their closing tags.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table"}
#: An element that directly holds one of these beside the content belongs to the article.
_OWN = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre"}
_PARTS = {"body", "div", "dl", "li", "ol", "table", "ul"}
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")


class _Blocks(HTMLParser):
    """Collects text blocks: ``path`` of (tag, number) pairs, ``text``, and the numbers of marked elements around it.

    Texts in elements that are never part of an article are left out.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple, str, set]] = []
        #: For each element marked by class or id, whether it is named as a part of the layout.
        self.marked: dict[int, bool] = {}
        self._open: list[tuple[str, int, bool, bool]] = []
        self._text: list[str] = []
        self._number = 0

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text and not any(apart for _, _, apart, _ in self._open):
            path = tuple((tag, number) for tag, number, _, _ in self._open if tag not in _INLINE)
            self.blocks.append((path, text, {number for _, number, *_ in self._open if number in self.marked}))

    def _close(self, at: int) -> None:
        # What a drawing holds doesn't interrupt the text around it.
        outside = list(takewhile(lambda tag: tag != "svg", (tag for tag, *_ in self._open)))
        if any(tag not in _INLINE for tag in outside[at:]):
            self._flush()
        del self._open[at:]

    def handle_starttag(self, tag, attrs):
        names = [name for name, *_ in self._open]
        if "svg" in names:
            if tag not in _OWN and tag not in _PARTS or "foreignobject" in names:
                if tag not in _VOID:
                    self._number += 1
                    self._open.append((tag, self._number, False, True))
                return
            # A block of text ends a drawing that was left open.
            self._close(names.index("svg"))
        if tag not in _INLINE and tag != "br" and tag != "wbr":
            self._flush()
            for at in range(len(self._open) - 1, -1, -1):
                name = self._open[at][0]
                # A paragraph ends where the next block begins.
                if name == "p" or name in _ENDS.get(tag, ()):
                    self._close(at)
                    break
                if name in _SCOPES or name not in _INLINE and name not in _ENDS:
                    break
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        names = dict(attrs)
        marks = f"{names.get('class') or ''} {names.get('id') or ''}"
        apart = tag in _ASIDE or (names.get("role") or "").lower() in _ROLES or "hidden" in names
        self._number += 1
        if tag not in ("html", "body", "article", "main") and _MARKED.search(marks):
            self.marked[self._number] = any(
                all(_MARKED.search(part) for part in re.split("[-_]+", name)) for name in marks.split())
        self._open.append((tag, self._number, apart, tag in _HIDDEN))

    def handle_startendtag(self, tag, attrs):
        if tag not in _FOREIGN and not any(name in _FOREIGN for name, *_ in self._open):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data):
        if not any(hidden for *_, hidden in self._open):
            self._text.append(data)

    def close(self):
        super().close()
        self._flush()


def _content_paths(blocks: list[tuple[tuple, str, set]]) -> set[tuple]:
    """The tag paths whose fused ratio reaches the page's threshold."""
    paths: dict[tuple, list[float]] = {}
    for path, text, _ in blocks:
        sums = paths.setdefault(tuple(tag for tag, _ in path), [0.0, 0.0, 0.0])
        sums[0] += len(text)
        sums[1] += len(_PUNCTUATION.findall(text))
        sums[2] += 1
    length, marks, nodes = np.array(list(paths.values())).T

    def smooth(x: np.ndarray) -> np.ndarray:
        wide = np.concatenate([x[:1], x, x[-1:]])
        return 0.25 * wide[:-2] + 0.5 * wide[1:-1] + 0.25 * wide[2:]

    fused = smooth(length / nodes) * smooth((marks + 0.1) / nodes) * np.log1p(length)
    return {path for path, ratio in zip(paths, fused) if ratio >= min(fused.std(), fused.max())}


def _article(blocks: list[tuple[tuple, str, set]]) -> tuple:
    """The path of the element that holds the whole article."""
    content = _content_paths(blocks)
    found = [(path, text) for path, text, _ in blocks if tuple(tag for tag, _ in path) in content]
    # A menu can share the path of the article's lists; its texts have no punctuation.
    paths = [path for path, text in found if _PUNCTUATION.search(text)] or [path for path, _ in found]
    first, last = min(paths), max(paths)
    depth = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    around = first[:depth]
    for name in ("article", "main"):
        for at in range(depth, 0, -1):
            if around[at - 1][0] == name:
                return around[:at]
    beside = [len(path) - 1 for path, _, _ in blocks
              if path and path[-1][0] in _OWN and len(path) <= depth + 1 and path[:-1] == around[:len(path) - 1]]
    return around[:min(beside, default=depth)]


def _apart(blocks: list[tuple[tuple, str, set]], marked: dict[int, bool]) -> set[int]:
    """The marked elements that do not wrap the page's content."""
    content = _content_paths(blocks)
    held, total = dict.fromkeys(marked, 0), 0
    for path, text, marks in blocks:
        if tuple(tag for tag, _ in path) in content:
            total += len(text)
            for number in marks:
                held[number] += len(text)
    return {number for number, named in marked.items() if held[number] <= _WRAPS[named] * total}


def main_text(html: str | None) -> str:
    """The article's text blocks in page order, joined by one space; a null or empty page has none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    if blocks and parser.marked:
        apart = _apart(blocks, parser.marked)
        blocks = [block for block in blocks if not block[2] & apart]
    if not blocks:
        return ""
    article = _article(blocks)
    return " ".join(text for path, text, _ in blocks if path[:len(article)] == article)


def extracted(html: Column) -> Column:
    """The main text of each page, a string."""
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page its main text and the text's length in characters; repeated rows are each returned."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
