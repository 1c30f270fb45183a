"""Benchmark items found inside documents: MinHash containment search by size.

A short item has next to no similarity to a long document as a whole. Items are
therefore put in size classes, and for each class documents are cut into
overlapping windows of twice its largest item. Every passage of an item's length
lies whole in one window, where the item is a fair share of the n-grams, so that
their MinHash values soon agree. Each agreement is checked exactly: the share of
the item's n-grams that the whole document has. An item of fewer words than an n-gram
is looked up as a run of just its words.

The items are a stated query set. They are read in blocks of bounded size, each
broadcast on its own, and documents never move.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.llm.grams import gram_hashes
from lexrec.sources.tables import table_path

#: N-grams of items in one broadcast block (8 bytes each, and as much again for sketches).
BLOCK_GRAMS = 500_000
#: MinHash values. An item that fills a fifth of a window is missed by all of them once in a million.
_HASHES = 64
#: Windows are made for this many n-grams at a time.
_GROUP = 1 << 16
_LEAST_STRIDE = 8


class ItemIndex:
    """A block of benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[str, bytes]], size: int, share: float):
        self.size, self.share = size, share
        self.factors = np.random.default_rng(7).integers(0, 2**63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
        self.ids, self.grams, by_stride, repetitive = [], [], {}, []
        short: dict[int, list[tuple[int, str]]] = {}
        for item_id, raw in items:
            grams = gram_hashes(raw, size)
            if not len(grams):
                continue
            if (words := len(raw.split())) < size:
                short.setdefault(words, []).append((int(grams[0]), item_id))
                continue
            stride = max(_LEAST_STRIDE, 1 << (len(grams) - 1).bit_length())
            distinct = np.unique(grams)
            regular = len(distinct) >= 0.45 * stride
            (by_stride.setdefault(stride, []) if regular else repetitive).append(len(self.ids))
            self.ids.append(item_id)
            self.grams.append(distinct)
        self.classes = []
        for stride, members in by_stride.items():
            values = np.array([[(self.grams[i] * f).min() for i in members] for f in self.factors], np.uint64)
            order = np.argsort(values, axis=1)
            self.classes.append((stride, np.array(members)[order], np.take_along_axis(values, order, 1)))
        # Items too small for their window, or of few repeated n-grams, are looked up by every n-gram.
        owners = np.repeat(repetitive, [len(self.grams[i]) for i in repetitive]).astype(np.int64)
        values = np.concatenate([self.grams[i] for i in repetitive]) if repetitive else np.empty(0, np.uint64)
        order = np.argsort(values)
        self.rest = (owners[order][None], values[order][None])
        self.short = [(words, np.array([g for g, _ in found], np.uint64), [i for _, i in found]) for words, found in short.items()]

    @staticmethod
    def _agreeing(found: set, documents: np.ndarray, values: np.ndarray, members: np.ndarray, known: np.ndarray) -> None:
        """Add (document, item) for every value that an item has too; ``known`` is sorted."""
        low = np.zeros(1 << 16, bool)
        low[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
        hits = np.flatnonzero(low[(values & np.uint64(0xFFFF)).astype(np.int64)])
        first, last = (np.searchsorted(known, values[hits], side) for side in ("left", "right"))
        for k in np.flatnonzero(first < last):
            found.update((int(documents[hits[k]]), int(i)) for i in members[first[k] : last[k]])

    def _candidates(self, grams: list[np.ndarray]) -> set[tuple[int, int]]:
        found: set[tuple[int, int]] = set()
        lengths = np.array([len(g) for g in grams])
        offsets = np.cumsum(lengths) - lengths
        values = np.concatenate(grams)
        if not len(values):
            return found
        for stride, members, known in self.classes:
            blocks = -(-lengths // stride)
            document = np.repeat(np.arange(len(grams)), blocks)
            within = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            starts = offsets[document] + within * stride
            same = document[1:] == document[:-1]
            for k, factor in enumerate(self.factors):
                least = np.minimum.reduceat(values * factor, starts)
                least[:-1] = np.where(same, np.minimum(least[:-1], least[1:]), least[:-1])
                self._agreeing(found, document, least, members[k], known[k])
        if self.rest[1].size:
            self._agreeing(found, np.repeat(np.arange(len(grams)), lengths), values, self.rest[0][0], self.rest[1][0])
        return found

    def leaks(self, texts: list[bytes | None]) -> list[list[dict]]:
        """For each text, the items of which it has the share of n-grams asked for."""
        out: list[list[dict]] = [[] for _ in texts]
        group: list[np.ndarray] = []
        first = total = 0
        for at, raw in enumerate(texts):
            group.append(gram_hashes(raw, self.size))
            total += len(group[-1])
            if total < _GROUP and at + 1 < len(texts):
                continue
            sets: dict[int, np.ndarray] = {}
            for document, item in sorted(self._candidates(group)):
                if document not in sets:
                    sets = {document: np.unique(group[document])}
                shared = int(np.isin(self.grams[item], sets[document], assume_unique=True).sum())
                if shared >= self.share * len(self.grams[item]):
                    out[first + document].append(
                        {"item_id": self.ids[item], "shared": shared, "containment": shared / len(self.grams[item])}
                    )
            group, first, total = [], at + 1, 0
        for words, grams, ids in self.short:
            for found, raw in zip(out, texts):
                present = np.flatnonzero(np.isin(grams, gram_hashes(raw, words)))
                found.extend({"item_id": ids[i], "shared": 1, "containment": 1.0} for i in present)
        return out


def leaked_items(
    text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = 5, share: float = 0.8
) -> Column:
    """The items that a text contains: an array of ``item_id, shared, containment``.

    An item is contained if the text has at least ``share`` of its distinct
    n-grams of ``size`` words. An item of fewer words is contained if its words follow
    one another anywhere in the text, so a common word as an item is in many texts; one
    without words is never found. Null and empty texts contain nothing, and without
    items no text does. Items that share an id are looked up one by one, and repeated
    texts give the same result each time.
    """
    id_type = items.schema[id_col].dataType.simpleString()
    kept = items.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("raw")
    )
    # A word and its space take two bytes at least.
    grams = kept.agg(F.sum(F.length("raw") / 2)).first()[0] or 0
    blocks = int(grams // BLOCK_GRAMS) + 1
    found = []
    for block in range(blocks):
        rows = kept.where(F.pmod(F.xxhash64("raw"), F.lit(blocks)) == block).collect()
        index = items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], size, share))
        found.append(_lookup(index)(text.cast("binary")))
    return reduce(F.concat, found).cast(f"array<struct<item_id:{id_type},shared:bigint,containment:double>>")


def _lookup(index: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("shared", pa.int64()), ("containment", pa.float64())]))

    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array(index.value.leaks(texts.to_pylist()), kind)

    return F.arrow_udf(leaks, "array<struct<item_id:string,shared:long,containment:double>>")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, shared, containment`` for every benchmark item found in a document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return docs.select("doc_id", F.explode(leaked_items(F.col("text"), items)).alias("leak")).select("doc_id", "leak.*")
