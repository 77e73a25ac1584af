"""The main text of web pages, by classifying flat text blocks with a small decision tree.

Markup is read once, without building a document tree: a block is the text between two block-level
tags. The decision tree sees each block's word count and link density, those of its neighbours,
whether it stands in the page's article or beside it, and how surely its names mark it as page furniture. No name
decides alone. The tree is trained on block_examples.csv.
"""

from __future__ import annotations

import csv
import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

EXAMPLES = Path(__file__).with_name("block_examples.csv")

#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template svg math canvas iframe object select textarea button head title audio video datalist".split())
#: Elements that stay inside a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLUTTER_TAGS = frozenset("nav aside footer form dialog menu".split())
#: Words of class, id and role that mark page furniture and reader comments.
CLUTTER = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer masthead "
    "cookie cookies consent gdpr notice notification popup modal overlay newsletter subscribe subscription signup login paywall share sharing social related recommended trending "
    "comment comments respond replies disqus widget toolbar pagination pager contentinfo complementary search".split()
)
#: Those of them that never mark a wrapper of the page's own text.
APART = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored cookie cookies consent gdpr notice notification popup newsletter related recommended trending comment comments respond replies disqus".split())
APART_TAGS = frozenset("nav aside footer dialog menu".split())
#: Names that tell how a page is laid out, such as has-sidebar and content-sidebar-wrap.
_LAYOUT = re.compile(r"(?:has|with|without|no)-.*|.*sidebar-(?:wrap|wrapper|layout)|.*-(?:has|with|no)-sidebar")
ARTICLE = frozenset("article articlebody main maincontent content entry post story".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"<]*\"|'[^'<]*'|[^>\"'])*(?:>|\Z)|[^>]*(?:>|\Z))", re.S)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=>]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def _marks(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether an element is an article, and how it is marked as page furniture: "hidden", "apart", "perhaps" or not at all.

    Perhaps: the mark may as well stand at a wrapper of the whole page.
    """
    values = [re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-") for value in _NAMES.findall(attributes) for name in value.strip("\"'").split()] if "=" in attributes else []
    names = {w for value in values if not _LAYOUT.fullmatch(value) for w in re.split(r"[^a-z]+", value)}
    article = tag in ("article", "main") or not ARTICLE.isdisjoint(names)
    if attributes and _HIDDEN.search(attributes) and tag not in ("article", "body", "html"):
        return article, "hidden"
    if tag in ("article", "main", "body", "html"):
        return article, "apart" if tag == "main" and not APART.isdisjoint(names) else ""
    if tag in APART_TAGS or (tag == "form" and in_article) or not APART.isdisjoint(names):
        return article, "apart"
    return article, "perhaps" if tag in CLUTTER_TAGS or (tag == "header" and not in_article) or not CLUTTER.isdisjoint(names) else ""


def text_blocks(page: str) -> list[tuple[str, int, int, int, float]]:
    """Text, words, linked words, place, mark: of every block with text, in page order.

    The place is 1 in an article, and otherwise -1 if articles hold most words of the page, or 0. The mark is 1 in page
    furniture, 0.5 in what may be some, and 0 elsewhere.

    Unclosed and misnested tags are taken as browsers would in the simple cases: an end tag closes
    everything opened since its start tag, and is ignored without one. An article or main element inside
    furniture is the page's text, unless that is hidden or set apart from the text, as comments are. Nor is an
    element furniture that holds most words of the page, with the same exceptions.
    """
    blocks, pieces = [], []
    # tag, in an article, marks of the furniture around it: how and a number
    open_elements: list[tuple[str, bool, tuple[tuple[str, int], ...]]] = []
    linked, at, unseen = False, 0, ""

    def close() -> None:
        whole = " ".join(html.unescape("".join(t for t, _ in pieces)).split())
        if whole:
            _, article, clutter = open_elements[-1] if open_elements else ("", False, ())
            links = sum(len(html.unescape(t).split()) for t, link in pieces if link)
            blocks.append((whole, whole.count(" ") + 1, links, article, clutter))
        pieces.clear()

    for found in _MARKUP.finditer(page):
        if found.start() < at:
            continue
        if not unseen and found.start() > at:
            pieces.append((page[at : found.start()], linked))
        at = found.end()
        if found[2] is None:
            continue
        tag, ending = found[2].lower(), found[1] == "/"
        if tag in UNSEEN:
            if not ending and not found[3].endswith("/>"):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag not in ("head", "title", "button"):
                    at = len(page)
            if tag not in ("button", "select", "textarea"):
                close()
        elif tag == "a":
            linked = not ending
        elif tag == "br":
            pieces.append((" ", linked))
        elif tag not in INLINE:
            close()
            linked = False
            if ending:
                names = [e[0] for e in open_elements]
                if tag in names:
                    del open_elements[len(names) - 1 - names[::-1].index(tag) :]
            elif tag not in EMPTY:
                if open_elements and tag in ("p", "li", "td", "tr", "dt", "dd", "option") and open_elements[-1][0] == tag:
                    open_elements.pop()
                _, article, clutter = open_elements[-1] if open_elements else ("", False, ())
                here, bad = _marks(tag, found[3], article)
                if tag in ("article", "main"):
                    clutter = tuple(mark for mark in clutter if mark[0] != "perhaps")
                open_elements.append((tag, article or here, (*clutter, (bad, at)) if bad else clutter))
    if at < len(page):
        pieces.append((page[at:], linked))
    close()
    held = Counter()
    for _, words, links, _, clutter in blocks:
        held.update({mark: words - links for mark in clutter})
    most = sum(words - links for _, words, links, _, _ in blocks) / 2
    beside = -1 if sum(words - links for _, words, links, article, _ in blocks if article) > most else 0

    def mark(clutter: tuple[tuple[str, int], ...]) -> float:
        return max((1.0 if kind != "perhaps" else 0.5 if held[kind, at] <= most else 0.0 for kind, at in clutter), default=0.0)

    return [(text, words, links, 1 if article else beside, mark(clutter)) for text, words, links, article, clutter in blocks]


def block_measures(blocks: list[tuple[str, int, int, int, float]]) -> np.ndarray:
    """Word counts and link densities of the block before, the block and the one after; then its place and mark."""
    words = np.array([0, *(b[1] for b in blocks), 0], float)
    links = np.array([0, *(b[2] for b in blocks), 0], float) / np.maximum(words, 1)
    return np.column_stack([words[:-2], words[1:-1], words[2:], links[:-2], links[1:-1], links[2:], [b[3] for b in blocks], [b[4] for b in blocks]])


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 7) -> tuple | bool:
    """A decision tree by least Gini impurity: (column, limit, tree up to the limit, tree above it) or a verdict."""
    if depth == 0 or main.all() or not main.any():
        return bool(main.mean() >= 0.5)
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, column] <= limit
            cost = sum(len(part) * part.mean() * (1 - part.mean()) for part in (main[left], main[~left]))
            if best is None or cost < best[0] - 1e-12:
                best = cost, column, limit, left
    if best is None:
        return bool(main.mean() >= 0.5)
    _, column, limit, left = best
    return column, limit, grow_tree(rows[left], main[left], depth - 1), grow_tree(rows[~left], main[~left], depth - 1)


def is_main(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, low, high = tree
    return np.where(rows[:, column] <= limit, is_main(low, rows), is_main(high, rows))


def trained_tree(examples: Path = EXAMPLES) -> tuple | bool:
    """The tree for a labelled table of blocks whose last column tells main text (1) from the rest (0)."""
    with examples.open(encoding="utf-8") as file:
        table = np.array([[float(x) for x in row] for row in list(csv.reader(file))[1:]])
    return grow_tree(table[:, :-1], table[:, -1])


def _extract(tree: tuple | bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def text(page: str | None) -> str:
        blocks = text_blocks(page) if page else []
        return "\n".join(b[0] for b, keep in zip(blocks, is_main(tree, block_measures(blocks)), strict=True) if keep) if blocks else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([text(p.as_py()) for p in batch.column(2)], pa.string())], ["page_id", "url", "text"])

    return run


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the article of each page, a line for each block, in page order.

    Character references are decoded and white space inside a block becomes one space. A page without
    markup is one block. Null, empty and textless pages give an empty text, and every input row gives
    one row. Reads page_id, url and html only.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(_extract(trained_tree()), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
