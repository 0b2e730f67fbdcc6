"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of text blocks. Each is described by its word count and
link density, those of the blocks before and after, and the kind of page
region around it. A decision tree, trained on the small table below, tells
main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farebox.llm.tables import importable_on_workers, read_table

#: Elements whose contents are no text of the page. The head isn't one, as pages may leave out its end tag; all it can hold is here.
SKIPPED = set("title script style template noscript svg math iframe object canvas select datalist textarea button audio video".split())

#: Elements that begin and end a block.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that make up a region of the page, and elements and words in class, id or role that mark its side matter.
REGIONS = set("article aside details dialog div footer form header main menu nav section ul ol table p span figure".split())
SIDE_ELEMENTS = set("nav aside footer menu dialog".split())
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"sidebar|side|aside|widget|menu|nav\w*|breadcrumbs?|pagination|footer|masthead|search|share|sharing|social|related|recommended|"
    r"comments?|commentlist|replies|disqus|respond|copyright|complementary|contentinfo|search|alert)(?:$|[\s_-])"
)

#: Kinds of region: side matter, none of its own, article.
SIDE, PLAIN, ARTICLE = -1, 0, 1

#: Made-up blocks as examples: region, then words and link percentage of the block, of the one before and of the
#: one after, and whether the block is main text (1) or not (0).
EXAMPLES = """
-1 1 100 0 0 1 100 0
-1 2 100 1 100 2 100 0
-1 9 0 2 100 12 0 0
-1 45 0 3 100 60 0 0
-1 120 0 80 0 90 0 0
-1 14 7 70 0 0 0 0
-1 30 20 60 0 0 0 0
-1 6 0 30 0 40 0 0
-1 25 0 25 0 25 0 0
-1 300 2 10 0 5 0 0
-1 8 0 40 0 2 100 0
-1 60 0 0 0 0 0 0
-1 7 100 0 0 60 0 0
-1 9 100 1 100 45 0 0
-1 6 100 1 100 35 0 0
-1 8 100 0 0 50 0 0
-1 12 100 2 100 80 0 0
-1 10 100 3 100 40 0 0
0 1 100 0 0 2 100 0
0 1 100 0 0 6 0 0
0 1 100 1 100 50 0 0
0 2 100 0 0 45 0 0
0 2 100 1 100 60 0 0
0 3 100 2 100 3 100 0
0 2 100 60 0 3 100 0
0 1 100 40 0 0 0 0
0 2 100 8 0 0 0 0
0 12 90 40 0 12 95 0
0 9 100 7 100 45 0 0
0 6 60 4 100 5 80 0
0 8 70 7 50 6 60 0
0 7 100 0 0 60 0 1
0 4 100 0 0 70 0 1
0 3 100 0 0 55 0 1
0 9 100 1 100 45 0 1
0 4 0 3 100 2 100 0
0 3 0 2 100 1 100 0
0 3 0 2 100 0 0 0
0 5 0 1 100 0 0 0
0 4 0 1 100 0 0 0
0 3 0 1 100 1 100 0
0 7 0 90 0 0 0 1
0 3 0 60 0 1 100 1
0 6 0 45 0 2 100 1
0 4 0 1 0 1 100 1
0 3 0 2 0 2 100 1
0 3 0 2 0 0 0 1
0 4 0 1 0 0 0 1
0 8 0 3 100 70 0 1
0 2 0 1 100 40 0 1
0 3 0 1 100 38 0 1
0 4 0 2 100 55 0 1
0 5 0 1 100 14 0 1
0 2 0 1 100 10 0 1
0 12 0 2 100 9 0 1
0 15 0 2 100 0 0 1
0 18 0 1 100 1 100 1
0 5 0 0 0 45 0 1
0 20 0 5 0 60 0 1
0 35 5 40 0 50 0 1
0 60 10 4 100 80 3 1
0 150 0 90 0 20 0 1
0 80 0 60 0 3 100 1
0 50 0 3 100 2 100 1
0 70 0 1 100 0 0 1
0 15 0 40 0 35 0 1
0 25 15 30 5 45 0 1
0 14 40 40 0 35 0 1
1 1 0 50 0 60 0 1
1 3 0 1 100 40 0 1
1 7 0 6 100 90 0 1
1 12 100 50 0 50 0 0
1 2 100 30 0 3 100 0
1 1 100 0 0 40 0 0
1 2 100 1 100 60 0 0
1 8 100 40 0 4 100 0
1 4 100 8 100 1 100 0
1 1 100 4 100 14 20 0
1 7 100 9 100 60 0 0
1 6 90 5 100 0 0 0
1 8 100 0 0 50 0 1
1 4 100 0 0 60 0 1
1 3 100 0 0 50 0 1
1 6 100 1 100 35 0 1
1 40 0 7 0 80 0 1
1 90 8 40 0 9 0 1
1 14 40 1 100 50 0 1
1 10 45 40 0 50 0 1
1 200 0 90 0 12 0 1
1 2 0 80 0 8 0 1
1 3 0 50 0 2 100 1
1 4 0 2 100 1 100 1
1 5 0 6 100 0 0 1
1 500 0 0 0 0 0 1
"""


class _Blocks(HTMLParser):
    """Collects ``found``: region, text, and words within links of every block.

    Forms and names in class, id or role don't settle the region, as wrappers of a whole page may be
    such elements too. ``marks`` has those around each block, ``articles`` the place of
    each outermost <main> or <article> in ``found`` and the marked elements around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, str, int]] = []
        self.marks: list[tuple[int, ...]] = []
        self.articles: list[tuple[bool, int, tuple[int, ...]]] = []
        self.regions: list[tuple[str, int, tuple[int, ...]]] = []
        self.n_marks = 0
        self.skipped: str | None = None
        self.depth = 0
        self.in_link = False
        self.parts: list[str] = []
        self.linked: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, region, marks = self.regions[-1] if self.regions else ("", PLAIN, ())
            self.found.append((region, text, len("".join(self.linked).split())))
            self.marks.append(marks)
        self.parts, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag == "body" and not self.found:
            self.regions = []
        if tag in BLOCKS:
            self.end_block()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in SKIPPED:
            self.skipped, self.depth = tag, 1
        elif tag == "a":
            self.in_link = True
        elif tag in REGIONS:
            _, outer, marks = self.regions[-1] if self.regions else ("", PLAIN, ())
            names = dict(attrs)
            if tag == "form" or tag != "main" and SIDE_WORDS.search(" ".join(names.get(name) or "" for name in ("class", "id", "role")).lower()):
                self.n_marks += 1
                marks = (*marks, self.n_marks)
            region = self._region(tag, names, outer)
            if region == ARTICLE and (tag == "main" or outer != ARTICLE):
                self.articles.append((tag == "main", len(self.found), marks))
            self.regions.append((tag, region, marks))

    def _region(self, tag: str, attrs: dict[str, str | None], outer: int) -> int:
        if outer == SIDE or tag in SIDE_ELEMENTS or "hidden" in attrs or tag == "header" and outer != ARTICLE:
            return SIDE
        return ARTICLE if tag in ("article", "main") else outer

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth or tag == "html":
                self.skipped = None
            return
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.in_link = False
        for i in reversed(range(len(self.regions))) if tag in REGIONS else ():
            if self.regions[i][0] == tag:
                del self.regions[i:]
                break
            if tag in ("p", "span") and self.regions[i][0] not in ("p", "span"):
                break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.in_link:
                self.linked.append(data)


def _wrappers(page: _Blocks) -> set[int]:
    """The marked elements that hold the page's main text, and so are no side matter.

    An element around <main> is one. Others are if little text comes before them and they hold
    the longest <article>, or most of the page's text where no article stands elsewhere.
    """
    words = [0 if region == SIDE else max(0, len(text.split()) - linked) for region, text, linked in page.found]
    sums = [0, *accumulate(words)]
    spans: dict[int, tuple[int, int]] = {}
    for i, marks in enumerate(page.marks):
        for mark in marks:
            spans[mark] = (spans.get(mark, (i, i))[0], i + 1)
    ends = [first for _, first, _ in page.articles[1:]] + [len(words)]
    article = max(((main, sums[end] - sums[first], marks) for (main, first, marks), end in zip(page.articles, ends)), default=None)
    found = set()
    for mark, (first, last) in spans.items():
        held, before = sums[last] - sums[first], sums[first]
        if article and mark in article[2]:
            wraps = article[0] or 4 * before < held
        else:
            wraps = 4 * before < held and 2 * held > sums[-1] and (not article or page.found[first][0] == ARTICLE)
        if wraps:
            found.add(mark)
    return found


def text_blocks(html: str) -> list[tuple[int, str, int]]:
    """Region, text and number of linked words of every block of a page, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if not parser.n_marks:
        return parser.found
    wrappers = _wrappers(parser)
    return [(region if wrappers.issuperset(marks) else SIDE, text, linked) for (region, text, linked), marks in zip(parser.found, parser.marks)]


def features(blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """A row per block: region, then words and link percentage of the block, the one before and the one after."""
    own = np.array([[len(text.split()), 0] for _, text, _ in blocks], float)
    own[:, 1] = 100 * np.minimum(1, [linked / n for (_, _, linked), n in zip(blocks, own[:, 0])])
    none = np.zeros((1, 2))
    return np.hstack([[[region] for region, _, _ in blocks], own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow_tree(rows: np.ndarray, labels: np.ndarray, leaf_rows: int = 2) -> tuple | float:
    """A tree of (feature, threshold, at most the threshold, above it) that splits to lower Gini impurity; leaves are shares of label 1."""
    best = (_impurity(labels) - 1e-9, None)
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, k] <= threshold
            if min(low.sum(), (~low).sum()) >= leaf_rows:
                best = min(best, (_impurity(labels[low]) + _impurity(labels[~low]), (k, threshold)), key=lambda b: b[0])
    if best[1] is None:
        return float(labels.mean())
    k, threshold = best[1]
    low = rows[:, k] <= threshold
    return k, threshold, grow_tree(rows[low], labels[low], leaf_rows), grow_tree(rows[~low], labels[~low], leaf_rows)


@cache
def block_tree() -> tuple | float:
    table = np.array([line.split() for line in EXAMPLES.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def classify(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree >= 0.5)
    k, threshold, low, high = tree
    return np.where(rows[:, k] <= threshold, classify(low, rows), classify(high, rows))


def main_text(html: str) -> str:
    """The page's main text, its blocks joined by an empty line; '' if it has none."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    return "\n\n".join(text for (_, text, _), main in zip(blocks, classify(block_tree(), features(blocks))) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html); null html has an empty text."""
    importable_on_workers(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as bigint) page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each of the folder's ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
