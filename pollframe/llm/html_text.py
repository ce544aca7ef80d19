"""Main text of web pages from flat text blocks.

A page becomes a flat list of blocks. Each block has its number of words and the share of them
inside links, those of its neighbours, and whether the elements around it are named as an article
or as page furniture. A decision tree, trained on a small labelled table, keeps the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollframe.sources.tables import read_table

# Elements whose content is never text of the page, that break blocks, or that frame a page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "title", "select", "textarea", "button", "iframe", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FURNITURE = {"nav", "footer", "aside", "dialog", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end an open element of the second set, unless one of the third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# A button that lacks its end tag ends before one of these.
AFTER_BUTTONS = HEADINGS | {"button", "p", "article", "main", "section", "nav", "ul", "ol", "dl", "table", "blockquote", "pre"}
# Words in class, id and role names of page furniture.
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner sponsor sponsored promo menu nav navigation navbar sidebar breadcrumb breadcrumbs footer cookie cookies "
    "consent notice popup modal newsletter subscribe signup login share social related recommended comment comments respond disqus pagination "
    "pager widget toolbar copyright complementary contentinfo search".split()
)
# Those whose articles are other articles or reader comments.
OTHER_ARTICLES = {"related", "recommended", "sponsored", "promo", "comment", "comments", "respond", "disqus"}
# Words that go with these names without changing what they say.
NEUTRAL_WORDS = set("article articles area bar block body box button buttons container content form group inner item items link links list outer page post posts section site stories story text wrap wrapper".split())
# Names that begin so describe the layout of what they hold.
LAYOUT_WORDS = {"has", "no", "with", "without", "content"}


def furniture_words(attrs: list, article: bool) -> set[str]:
    """The words that name an element as page furniture; inside an article, only those of names that say nothing else."""
    found = set()
    for name in (n for k, v in attrs if k in ("class", "id", "role") for n in (v or "").lower().split()):
        parts = [w for w in re.split("[^a-z]+", name) if w]
        named = FURNITURE_NAMES.intersection(parts)
        if named and parts[0] not in LAYOUT_WORDS and not (article and set(parts) - FURNITURE_NAMES - NEUTRAL_WORDS):
            found |= named
    return found


# Labelled blocks: words and link share of the block, the one before and the one after; inside
# furniture; inside an article; and whether it is main text.
LABELLED = np.array([[float(x) for x in row.split()] for row in """
1 1.0 0 0.0 1 1.0 1 0 0
1 1.0 1 1.0 1 1.0 1 0 0
3 1.0 1 1.0 12 0.0 1 0 0
9 0.0 1 1.0 14 0.0 1 0 0
14 0.0 9 0.0 80 0.0 0 1 1
80 0.0 14 0.0 55 0.0 0 1 1
55 0.1 80 0.0 2 0.0 0 1 1
2 0.0 55 0.1 30 0.0 0 1 1
1 0.0 2 0.0 9 0.0 0 1 1
30 0.0 2 0.0 12 0.1 0 1 1
5 0.0 30 0.0 11 0.0 0 1 1
6 1.0 40 0.0 35 0.0 0 1 1
1 0.0 20 0.1 1 0.0 0 1 1
1 0.0 1 0.0 1 0.0 0 1 1
1 0.0 1 0.0 6 0.0 0 1 1
2 0.0 4 0.0 8 0.4 0 1 1
3 0.0 0 0.0 2 0.0 0 1 1
3 0.0 6 0.0 0 0.0 0 1 1
4 0.0 2 1.0 3 1.0 0 1 1
2 1.0 2 1.0 2 1.0 0 1 1
1 1.0 1 1.0 1 1.0 0 1 1
12 0.6 5 0.9 16 0.8 0 1 1
5 0.0 4 0.0 3 0.0 0 1 1
7 0.9 3 0.0 4 0.0 0 1 1
12 0.1 30 0.0 0 0.0 1 0 0
40 0.0 12 0.1 0 0.0 1 0 0
90 0.0 6 1.0 20 0.0 1 0 0
25 0.0 90 0.0 18 0.0 1 1 0
8 0.4 60 0.0 7 0.6 1 1 0
70 0.0 45 0.0 33 0.0 1 1 0
1 1.0 0 0.0 1 1.0 0 0 0
2 1.0 2 1.0 2 1.0 0 0 0
4 0.8 3 1.0 60 0.0 0 0 0
9 1.0 8 1.0 10 1.0 0 0 0
7 0.0 2 1.0 75 0.0 0 0 1
60 0.0 4 0.8 45 0.1 0 0 1
45 0.1 60 0.0 3 0.0 0 0 1
3 0.0 45 0.1 50 0.0 0 0 1
50 0.2 3 0.0 38 0.0 0 0 1
28 0.0 50 0.2 5 1.0 0 0 1
22 0.0 2 1.0 3 1.0 0 0 1
18 0.7 5 0.9 16 0.8 0 0 0
25 0.9 3 1.0 5 1.0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0
5 0.0 4 0.0 3 0.0 0 0 0
6 0.0 3 1.0 2 0.0 0 0 0
3 0.0 6 0.0 0 0.0 0 0 0
120 0.0 0 0.0 0 0.0 0 0 1
""".strip().splitlines()])


def grow_tree(rows: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a label, or (feature, limit, tree up to the limit, tree above)."""
    labels = rows[:, -1]
    if not depth or (labels == labels[0]).all():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            mixed = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or mixed < best[0] - 1e-9:
                best = mixed, feature, limit, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)


@cache
def trained_tree():
    return grow_tree(LABELLED)


class Element(NamedTuple):
    tag: str
    furniture: bool
    # Whether an article inside is furniture too.
    firm: bool
    article: bool


class Blocks(HTMLParser):
    """Flat blocks of a page: text, words, words in links, inside furniture, inside an article.

    Paragraphs, list items and table cells may lack their end tags. An article inside a wrapper that
    is named like furniture is still an article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.text, self.linked = [], [], 0
        self.open = [Element("", False, False, False)]
        # Open hidden elements, with the number of elements around them.
        self.hidden: list[tuple[str, int]] = []
        self.links = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            words = len(text.split())
            self.found.append((text, words, min(1.0, self.linked / words), self.open[-1].furniture, self.open[-1].article))
        self.text, self.linked = [], 0

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                while self.hidden and self.hidden[-1][1] > k:
                    self.hidden.pop()
                return
            if self.open[k].tag in within:
                return

    def _element(self, tag: str, attrs: list) -> Element:
        _, furniture, firm, article = self.open[-1]
        named = set() if tag in HEADINGS or tag in ("html", "body") else furniture_words(attrs, article)
        if tag in ("article", "main"):
            firm |= tag == "article" and bool(named & OTHER_ARTICLES)
            return Element(tag, firm, firm, True)
        firm |= tag in FURNITURE or bool(named & OTHER_ARTICLES)
        return Element(tag, furniture or firm or bool(named) or tag == "form" or tag == "header" and not article, firm, article)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and self.hidden[-1][0] == "button" and tag in AFTER_BUTTONS:
            self.hidden.pop()
        if tag in HIDDEN:
            self.hidden.append((tag, len(self.open)))
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
        else:
            self._flush()
            self.links = 0
            if self.open[-1].tag == "p":
                self._close({"p"})
            if tag in ENDS:
                self._close(*ENDS[tag])
            if tag not in VOID:
                self.open.append(self._element(tag, attrs))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            for k in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[k][0] == tag:
                    del self.hidden[k:]
                    break
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        else:
            self._flush()
            self.links = 0
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data.split()) if self.links else 0


def main_text(html: str | None) -> str:
    """The blocks of main text, separated by blank lines."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser._flush()
    blocks = parser.found
    kept = []
    for k, (text, words, linked, furniture, article) in enumerate(blocks):
        before, after = blocks[k - 1] if k else ("", 0, 0.0), blocks[k + 1] if k + 1 < len(blocks) else ("", 0, 0.0)
        row, tree = (words, linked, before[1], before[2], after[1], after[2], furniture, article), trained_tree()
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        if tree:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out. White space inside a block counts as one space. Null, empty or text-free pages give
    an empty text. Repeated rows are read one by one, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    found = pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, folder, "pages"))
