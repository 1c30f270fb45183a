"""Main text of web pages from flat text blocks.

A page is cut into text blocks at its block-level tags. Each block is described by
its word count and link density, those of the blocks before and after it, and the
zone it stands in (article, page furniture, or neither). A decision tree, grown on
a small labelled table of blocks, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.llm.html_examples import PAGES
from lexrec.sources.tables import table_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Tags that end a text block.
_BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Tags that another tag of the same name closes.
_SELF_CLOSING = frozenset("p li dt dd tr td th".split())
# Tags of page furniture. An article element inside one of the first is a teaser or a remark, not the page's article;
# forms and headers may hold the whole page.
_ASIDE = frozenset("aside dialog footer menu nav".split())
_FURNITURE = frozenset("button form header".split())
# Words in a class, id or role that mark page furniture.
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright disclaimer footer header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that mark what follows an article; an article element inside is no main text either.
_AFTER_WORDS = frozenset("comment comments discussion disqus recommended related replies reply respond".split())

# A class that starts with one of these words tells what the element has around or inside it, not what it is.
_LAYOUT_WORDS = frozenset("has have hide no not with without".split())

_OTHER, _ARTICLE, _MARKED, _AFTER = range(4)


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    zone: int


def _zone_of(tag: str, attributes: str, around: int) -> int:
    words: set[str] = set()
    for names in _NAMES.findall(attributes) if attributes else ():
        for name in names.lower().split():
            parts = re.findall("[a-z]+", name)
            if parts and parts[0] not in _LAYOUT_WORDS:
                words.update(parts)
    if around == _AFTER or tag in _ASIDE or words & _AFTER_WORDS and tag not in ("html", "body", "main"):
        return _AFTER
    if tag in ("article", "main"):
        return _ARTICLE
    if tag == "header" and around == _ARTICLE and not words & _FURNITURE_WORDS - {"header"}:
        # The header of an article holds its title.
        return _ARTICLE
    if tag in _FURNITURE or words & _FURNITURE_WORDS and tag not in ("html", "body"):
        return _MARKED
    return around


def text_blocks(page: str | None) -> list[Block]:
    """The page's non-empty text blocks in order, character references decoded, white space as one space."""
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    depth: dict[str, int] = {}
    text: list[str] = []
    linked: list[str] = []
    in_link = False

    def flush() -> None:
        if text:
            words = html.unescape("".join(text)).split()
            if words:
                links = len(html.unescape(" ".join(linked)).split())
                blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), open_tags[-1][1] if open_tags else _OTHER))
            text.clear()
            linked.clear()

    def close() -> None:
        depth[open_tags.pop()[0]] -= 1

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            if in_link:
                linked.append(text[-1])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCK:
            flush()
            in_link = False
            if token["end"]:
                if depth.get(tag):
                    while open_tags[-1][0] != tag:
                        close()
                    close()
                continue
            if open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag and tag in _SELF_CLOSING):
                close()
            if tag != "hr":
                open_tags.append((tag, _zone_of(tag, token["attributes"], open_tags[-1][1] if open_tags else _OTHER)))
                depth[tag] = depth.get(tag, 0) + 1
    text.append(page[at:])
    flush()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row per block: zone, then words and link density of it, the one before and the one after.

    The zone is 3 inside an article, 2 anywhere on a page without an article, 1
    outside the article of a page, 0 in page furniture.
    """
    has_article = any(b.zone == _ARTICLE for b in blocks)
    zone = [3 if b.zone == _ARTICLE else 0 if b.zone in (_MARKED, _AFTER) else 1 if has_article else 2 for b in blocks]
    own = np.array([(0, 0), *((b.words, b.link_density) for b in blocks), (0, 0)], float)
    return np.column_stack([zone, own[1:-1], own[:-2], own[2:]]) if blocks else np.empty((0, 7))


def grow(rows: np.ndarray, labels: np.ndarray, least: int = 2):
    """A decision tree by Gini impurity: True, False, or (feature, threshold, below, above)."""
    share = labels.mean()
    if share in (0, 1) or len(labels) < 2 * least:
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(labels), None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < threshold
            sides = (labels[below], labels[~below])
            if min(map(len, sides)) >= least:
                impurity = sum(s.mean() * (1 - s.mean()) * len(s) for s in sides)
                if impurity < best[0] - 1e-9:
                    best = (impurity, feature, threshold)
    _, feature, threshold = best
    if feature is None:
        return bool(share >= 0.5)
    below = rows[:, feature] < threshold
    sides = grow(rows[below], labels[below], least), grow(rows[~below], labels[~below], least)
    return sides[0] if isinstance(sides[0], bool) and sides[0] == sides[1] else (feature, threshold, *sides)


def is_main(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, below, above = tree
        tree = below if row[feature] < threshold else above
    return tree


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The labelled table: features of the blocks of the example pages, and whether each is main text."""
    rows, labels = [], []
    for page in PAGES:
        # The marks are no part of the text, so features are taken without them.
        rows.append(features(text_blocks(page.replace("+ ", ""))))
        labels += [b.text.startswith("+ ") for b in text_blocks(page)]
    return np.concatenate(rows), np.array(labels)


@cache
def _tree():
    return grow(*labelled_blocks())


def main_text(page: str | None) -> str:
    """The page's main blocks joined by one space; empty for a null, empty or textless page."""
    blocks = text_blocks(page)
    tree = _tree()
    return " ".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extracted(page: Column) -> Column:
    """Main text of each whole page."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(page)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    texts = pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
