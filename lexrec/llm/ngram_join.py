"""Groups of near-equal documents: an exact Jaccard join on word n-grams.

The n-gram hashes are put in one global order, and that order is cut into
fragments, so that a document becomes a row of segments (vertical partitioning).

1. *Candidates.* Two sets of similarity t differ in at most d n-grams, d being a
   fixed share of their sizes. With d + 1 fragments one of them holds no
   difference, so both documents have an equal segment there. Documents that
   share a (fragment, segment) key are compared; no link can be missed. Unrelated
   documents can share an empty segment. So there are some more fragments, the spare
   ones: at least as many equal segments and one more are then sure. A document with no
   more empty segments than that has an equal one that isn't empty, and needs no keys
   for the empty ones.
2. *Overlaps.* For the pairs left, the overlap is counted in each part of the
   order on its own and then summed per pair.

Documents with equal sets are one node. In each block of candidates all members
are first compared with the most central one only. What is linked then counts as
one group, and only pairs from different groups are compared after that, so that
thousands of near copies do not give all their pairs. The differing bits of two
parity sketches never outnumber the differing n-grams. Sketches of 256 bits drop
unrelated pairs within a block; sketches that grow with the text drop nearly all
others, such as variants of one text that are just too different, before such pairs
are listed and before any set is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexrec.llm.components import connected_components
from lexrec.llm.grams import gram_hashes, mix, stored
from lexrec.sources.tables import table_path

#: Sizes are put in classes that grow by this ratio; each has its own number of fragments.
_CLASS_RATIO = 1.3
#: Parts of the order in which the overlap of a pair is counted.
_PARTS = 8
#: Values of the hash by which texts are picked for a second reading; bounds what is broadcast.
_SPOTS = 1 << 20


def _largest_difference(a, b, percent: int):
    """N-grams by which sets of ``a`` and ``b`` members can differ at that similarity."""
    return (a + b) * (100 - percent) // (100 + percent)


@cache
def _class_start(c: int) -> int:
    return int(_CLASS_RATIO**c) + c


def _class_of(size: int) -> int:
    c = 0
    while _class_start(c + 1) <= size:
        c += 1
    return c


def _spare_fragments(smallest: int, fragments: int) -> int:
    """Somewhat more than the fragments that a set of ``smallest`` n-grams leaves empty on average."""
    return int(1.5 * fragments * np.exp(-smallest / fragments)) + 2


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the segments of a sorted set, for each size class in which it can have partners."""
    n = len(grams)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    keys = []
    for c in range(_class_of(-(-n * percent // 100)), _class_of(n) + 1):
        largest = _class_start(c + 1) - 1
        fragments = _largest_difference(largest, largest * 100 // percent, percent) + 1
        if fragments == 1:
            continue  # such sets are linked only if equal
        spare = _spare_fragments(_class_start(c), fragments)
        fragments += spare
        cuts = (np.arange(1, fragments, dtype=np.float64) * (2.0**64 / fragments)).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(grams, cuts), [n]])
        segment = sums[ends[1:]] - sums[ends[:-1]]
        place = np.arange(fragments, dtype=np.uint64) + np.uint64(c << 40)
        found = mix(segment + mix(place + np.uint64(1)))
        filled = ends[1:] > ends[:-1]
        keys.append(found if fragments - np.count_nonzero(filled) > spare else found[filled])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _parity(grams: np.ndarray, bits: int) -> np.ndarray:
    """For each value of the lower bits of an n-gram, whether an odd number has it."""
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _sketch(grams: np.ndarray) -> np.ndarray:
    """The parity of a set in one to two bits for each n-gram, 256 at least."""
    return _parity(grams, 1 << max(8, len(grams).bit_length())).view(np.int64)


def _digest(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def _summaries(size: int):
    schema = pa.schema([("digest", pa.binary()), ("n", pa.int64()), ("parity", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, parities, sketches = [], [], [], []
            for raw in batch.column(1).to_pylist():
                grams = np.unique(gram_hashes(raw, size))
                digests.append(_digest(grams))
                sizes.append(len(grams))
                parities.append(_parity(grams, 256).view(np.int64))
                sketches.append(_sketch(grams))
            columns = [pa.array(v, t) for v, t in zip((digests, sizes, parities, sketches), schema.types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *schema.names])

    return run


def _keys(size: int, percent: int):
    """The keys of each different set in a task, with the first half of its digest as ``mark``.

    So a large group of copies gives no more rows for a key than there are tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            marks, keys = [], []
            for raw in batch.column(0).to_pylist():
                grams = np.unique(gram_hashes(raw, size))
                digest = _digest(grams)
                if digest not in seen:
                    seen.add(digest)
                    marks.append(int.from_bytes(digest[:8], "big", signed=True))
                    keys.append(segment_keys(grams, percent).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["mark", "keys"])

    return run


def _segments(size: int):
    """Per document and part of the order: the n-gram hashes in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, parts, segments = [], [], []
            for raw in batch.column(1).to_pylist():
                grams = np.unique(gram_hashes(raw, size))
                digest = _digest(grams)
                cuts = np.searchsorted(grams, np.arange(1, _PARTS, dtype=np.uint64) << np.uint64(61))
                for part, segment in enumerate(np.split(grams, cuts)):
                    digests.append(digest)
                    parts.append(part)
                    segments.append(segment.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests, pa.binary()),
                    pa.array(parts, pa.int32()),
                    pa.array(segments, pa.list_(pa.int64())),
                ],
                ["digest", "part", "grams"],
            )

    return run


def _may_link(l: str, r: str, percent: int) -> Column:
    """True unless sizes or parity sketches prove that the two sets are less similar."""
    differing = sum(F.bit_count(F.col(f"{l}.parity")[i].bitwiseXOR(F.col(f"{r}.parity")[i])) for i in range(4))
    a, b = F.col(f"{l}.n"), F.col(f"{r}.n")
    return (
        (100 * F.least(a, b) >= percent * F.greatest(a, b))
        & (differing * (100 + percent) <= (a + b) * (100 - percent))
    )


def _may_link_in_sketch(l: str, r: str, percent: int) -> Column:
    """True unless the long sketches prove that the two sets are less similar."""
    a, b = F.col(f"{l}.sketch"), F.col(f"{r}.sketch")
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))

    def differing(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    def folded(sketch: Column) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, short), F.slice(sketch, short + 1, short), differing)
        return F.when(F.size(sketch) > short, halves).otherwise(sketch)

    bits = F.aggregate(F.zip_with(folded(a), folded(b), differing), F.lit(0), lambda total, x: total + F.bit_count(x))
    # Sketches of very different lengths, which only a low similarity allows, are left to the next step.
    return (long > 2 * short) | (bits * (100 + percent) <= (F.col(f"{l}.n") + F.col(f"{r}.n")) * (100 - percent))


def _differing_bits(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    short, long = sorted((a, b), key=len)
    differing = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short
    return int(np.bitwise_count(differing.view(np.uint64)).sum())  # of a negative number, numpy counts another's bits


def _alike_in_sketch(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b, na, nb``) whose long sketches do not prove them less similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            na, nb = (batch.column(i).to_pylist() for i in (2, 3))
            left, right = (map(np.array, batch.column(i).to_pylist()) for i in (4, 5))
            near = [_differing_bits(x, y) <= _largest_difference(m, n, percent) for m, n, x, y in zip(na, nb, left, right)]
            yield batch.select(range(4)).filter(pa.array(near, pa.bool_()))

    left = sketches.select(F.col("node").alias("a"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("node").alias("b"), F.col("sketch").alias("right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", "left", "right")
    return joined.mapInArrow(run, "a long, b long, na long, nb long")


def _segments_of(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The n-grams of all nodes in ``pairs``, one row for each part of the order: ``node, part, grams``.

    The texts are read again for that. Most of the others are left out by a hash of
    their id, of which there are few enough to broadcast, before any n-gram is shuffled.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(ends, "node").select("node", "id", "digest")
    spot = F.pmod(F.xxhash64("id"), F.lit(_SPOTS)).alias("spot")
    reread = texts.select("*", spot).join(F.broadcast(wanted.select(spot).distinct()), "spot", "left_semi").drop("spot")
    found = reread.mapInArrow(_segments(size), "digest binary, part int, grams array<long>")
    parts = F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part")
    # Repeated rows end before the shuffle, and the join then finds both sides in place.
    return stored(
        found.dropDuplicates(["digest", "part"])
        .join(wanted.select("node", "digest", parts), ["digest", "part"])
        .select("node", "part", "grams"),
        "ngram-segments",
    )


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` (with sizes ``na, nb``) whose summed partial overlaps reach the similarity."""
    pairs = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    left = segments.select(F.col("node").alias("a"), "part", F.col("grams").alias("ga"))
    right = segments.select(F.col("node").alias("b"), "part", F.col("grams").alias("gb"))
    # Both sides are dealt alike, so the segments are shuffled once.
    partial = pairs.join(left, ["a", "part"]).join(right, ["b", "part"]).select(
        "a", "b", "na", "nb", F.size(F.array_intersect("ga", "gb")).alias("overlap")
    )
    summed = partial.groupBy("a", "b", "na", "nb").agg(F.sum("overlap").alias("both"))
    return summed.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when the sets of their n-grams of ``size`` words have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id reachable over links. Null and empty texts have no n-grams and
    stand alone. Repeated rows and rows sharing an id each get a row. A null id
    counts as larger than any other; a group without any other id has a null
    ``component_id``. Other columns are not read. An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("raw"))
    summaries = stored(
        texts.mapInArrow(_summaries(size), f"id {id_type}, digest binary, n long, parity array<long>, sketch array<long>").withColumn("node", F.monotonically_increasing_id()),
        "ngram-summaries",
    )

    # One node for each distinct set, named by the first of its rows; copies end here.
    first = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(), "node")
    nodes = stored(
        summaries.where("n > 0")
        .select("node", "id", "digest", "n", "parity")
        .withColumn("row", F.row_number().over(first))
        .where("row = 1")
        .drop("row"),
        "ngram-nodes",
    )

    # Members of the blocks: nodes that share the segment of a fragment with another one.
    keyed = texts.select("raw").mapInArrow(_keys(size, percent), "mark long, keys array<long>")
    shared = (
        keyed.select("mark", F.explode("keys").alias("key"))
        .repartition("key")
        .dropDuplicates(["key", "mark"])
        .withColumn("others", F.count(F.lit(1)).over(Window.partitionBy("key")) - 1)
        .where("others > 0")
    )
    mark = F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long").alias("mark")
    members = stored(shared.join(nodes.select("node", mark), "mark").select("node", "key", "others"), "ngram-blocks")
    # The most central member of a block is the one that shares most keys with others.
    central = members.groupBy("node").agg(F.sum("others").alias("central"))
    hubs = members.join(central, "node").groupBy("key").agg(F.max(F.struct("central", "node"))["node"].alias("hub"))
    met = members.select("key", "node").join(hubs, "key").where("node <> hub").select("node", "hub").distinct()
    # Sizes and sketches join the few different pairs, not the many keys.
    sketches = nodes.select("node", "n", "parity")
    to_hub = (
        met.join(sketches.select("node", F.struct("n", "parity").alias("l")), "node")
        .join(sketches.select(F.col("node").alias("hub"), F.struct("n", "parity").alias("r")), "hub")
        .where(_may_link("l", "r", percent))
        .select(F.col("node").alias("a"), F.col("hub").alias("b"), F.col("l.n").alias("na"), F.col("r.n").alias("nb"))
    )
    to_hub = stored(_alike_in_sketch(to_hub, summaries, percent), "ngram-pairs")
    links = stored(_links(to_hub, _segments_of(to_hub, nodes, texts, size), percent), "ngram-links")
    groups = connected_components(links)

    # Pairs that the hubs did not settle: members of a block in different groups.
    labelled = members.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    block = Window.partitionBy("key")
    open_blocks = stored(
        labelled.withColumn("least", F.min("component").over(block))
        .withColumn("most", F.max("component").over(block))
        .where("least < most")
        .select("key", "node", "component")
        .join(summaries.select("node", "n", "parity", "sketch"), "node"),
        "ngram-open-blocks",
    )
    rest = (
        open_blocks.alias("l")
        .join(
            open_blocks.alias("r"),
            (F.col("l.key") == F.col("r.key"))
            & (F.col("l.component") < F.col("r.component"))
            & _may_link("l", "r", percent)
            & _may_link_in_sketch("l", "r", percent),
        )
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"), F.col("l.n").alias("na"), F.col("r.n").alias("nb"))
        .distinct()
    )
    rest = stored(_alike_in_sketch(rest, summaries, percent), "ngram-open-pairs")
    more = stored(_links(rest, _segments_of(rest, nodes, texts, size), percent), "ngram-more-links")
    groups = connected_components(links.union(more))

    named = nodes.select("node", "digest", "id").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_digest = named.join(smallest, "component").select(F.col("digest").alias("its"), "component_id")
    result = summaries.select("id", "digest", "n").join(of_digest, F.col("digest") == F.col("its"), "left")
    return result.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams overlap by 90 % or more."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicate_groups(docs, size=3, percent=90)
