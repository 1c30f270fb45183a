"""Nearest neighbours by largest inner product, from lists of near vectors that are scanned with early abandoning.

An entry is appended to each vector that gives all of them the length of the longest.
The nearest by distance are then those with the largest inner product. All vectors are
turned at random, so that any few of their entries tell about the whole distance. Each
list is scanned in blocks of such entries: once the distance over the blocks read so far
makes it very unlikely that a candidate is among the nearest, the other blocks are not
read for it (Gao and Long, 2023).

How many lists a query must probe depends on the data. It is measured: some queries
search all vectors by brute force, and the least number of lists that would have found
nearly all of their neighbours is used for all queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexrec.llm.grams import stored
from lexrec.llm.vectors import dimension, is_vector, matrix
from lexrec.sources.tables import table_path

#: Rows drawn to place the lists and to give each query a first limit; bounds what the driver holds.
SAMPLE_ROWS = 16_384
#: Vectors in a list on average, and the most lists.
LIST_ROWS, MAX_LISTS = 2_048, 1_024
#: Vectors of one list that one scan holds; longer lists are scanned in several parts.
PART_ROWS = 4_096
#: Queries that measure how many lists to probe, and the share of their neighbours to be found.
TRIAL_QUERIES, TRIAL_RECALL = 64, 0.97
#: Entries in a block, and how many standard errors a partial distance must lie beyond the limit.
BLOCK, CAUTION = 16, 2.1
#: Queries that a scan works on at once.
_TOGETHER = 256


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0.0)


@dataclass(frozen=True)
class Lists:
    """Where lists of near vectors lie, in turned coordinates."""

    longest: float
    turn: np.ndarray
    centres: np.ndarray

    def stored(self, x: np.ndarray) -> np.ndarray:
        """Turned coordinates of vectors that are searched."""
        rest = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0.0))
        return np.column_stack([x, rest]) @ self.turn

    def asked(self, q: np.ndarray) -> np.ndarray:
        """Turned coordinates of queries."""
        return q @ self.turn[:-1]


def fit_lists(sample: np.ndarray, longest: float, lists: int, seed: int = 7, rounds: int = 8) -> Lists:
    """Lists around ``lists`` centres at most, found by k-means on the sample."""
    draw = np.random.default_rng(seed)
    turn = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
    turned = Lists(longest, turn, np.empty(0)).stored(sample)
    centres = turned[draw.permutation(len(turned))[:lists]]
    for _ in range(rounds):
        nearest = squared_distances(turned, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, turned)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return Lists(longest, turn, centres)


def scan(candidates: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that can be among the query's ``k`` nearest and lie within its limit.

    ``limits`` are squared distances that the ``k`` nearest do not exceed.
    """
    size = candidates.shape[1]
    limits = limits * (1 + 1e-9) + 1e-12
    partial = np.zeros((len(queries), len(candidates)))
    alive = np.ones(partial.shape, bool)
    for start in range(0, size, BLOCK):
        seen = min(start + BLOCK, size)
        a, b = queries[:, start:seen], candidates[:, start:seen]
        if alive.mean() > 0.05:
            # While many are left, one product over the whole block is cheaper than picking them.
            partial += squared_distances(a, b)
        else:
            q, c = np.nonzero(alive)
            partial[q, c] += ((a[q] - b[c]) ** 2).sum(axis=1)
        if start == 0 and len(candidates) > k:
            # The whole distances of those that look nearest so far limit the k-th nearest.
            near = np.argpartition(partial, k - 1, axis=1)[:, :k]
            whole = ((candidates[near] - queries[:, None]) ** 2).sum(axis=2).max(axis=1)
            limits = np.minimum(limits, whole * (1 + 1e-9) + 1e-12)
        slack = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < size else 1.0
        alive &= partial * (size / seen) <= limits[:, None] * slack
    if len(candidates) > k:
        whole = np.partition(np.where(alive, partial, np.inf), k - 1, axis=1)[:, k - 1]
        alive &= partial <= whole[:, None] * (1 + 1e-9) + 1e-12
    return np.nonzero(alive)


def _distinct(rows: DataFrame, ids: int) -> DataFrame:
    """Each vector once with the smallest ``ids`` of its ids.

    More copies of one vector cannot be among the nearest of any query, since ties go
    to the smaller id. So a large group of copies is cut down before it is shuffled.
    """
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    least = rows.distinct().withColumn("__nth", nth).where(F.col("__nth") <= ids)
    return least.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def _lists_to_probe(placed: DataFrame, lists: Lists, trial: np.ndarray, k: int) -> int:
    """The least number of lists that hold ``TRIAL_RECALL`` of the trial queries' nearest vectors."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = trial @ matrix(batch.column(0)).T
                top = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
                query = np.repeat(np.arange(len(trial)), top.shape[1])
                found = [query, batch.column(1).to_numpy()[top.ravel()], np.take_along_axis(scores, top, 1).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query", "list", "score"])

    found = placed.select("vector", "list").mapInArrow(nearest, "query long, list long, score double")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    best = found.withColumn("nth", nth).where(F.col("nth") <= k).select("query", "list").collect()
    order = squared_distances(lists.asked(trial), lists.centres).argsort(axis=1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(order.shape[1])[None, :], axis=1)
    needed = np.sort([place[row["query"], row["list"]] for row in best])
    return int(needed[int(np.ceil(TRIAL_RECALL * len(needed))) - 1]) + 1


def _scanner(lists: Lists, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the parts of lists one after another, each part's vectors first and then the queries that probe it."""

    def answers(ids: list, vectors: np.ndarray, turned: np.ndarray, asked: list) -> Iterator[pa.RecordBatch]:
        queries = np.array([row[2] for row in asked], np.float64)
        limits = np.array([row[3] for row in asked])
        q, c = scan(turned, lists.asked(queries), limits + (queries * queries).sum(axis=1), k)
        scores = np.einsum("ij,ij->i", queries[q], vectors[c])
        columns = [
            pa.array([asked[i][0] for i in q], pa.int64()),
            pa.array([ids[i] for i in c], pa.list_(pa.int64())),
            pa.array(scores),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["query", "ids", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, vectors, turned, asked = None, [], [], None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                (query, own_ids, vector, limit), here = row[:4], row[4:]
                if here != part:
                    if asked:
                        yield from answers(ids, vectors, turned, asked)
                    part, ids, vectors, turned, asked = here, [], [], None, []
                if query is None:
                    ids.append(own_ids)
                    vectors.append(vector)
                elif ids:
                    if turned is None:
                        vectors = np.array(vectors, np.float64)
                        turned = lists.stored(vectors)
                    asked.append((query, None, vector, limit))
                    if len(asked) == _TOGETHER:
                        yield from answers(ids, vectors, turned, asked)
                        asked = []
        if asked:
            yield from answers(ids, vectors, turned, asked)

    return run


def nearest_by_product(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``, not those of its own id.

    Both tables have the columns ``id_col``, a whole number, and ``vector_col``. Returns
    ``query_id, rank, id_col, score``, best first and ties by the smaller id; all rows
    if there are no more than ``k``. Rows without an id take no part, nor do null, empty
    or zero vectors and those with null or non-finite entries. Repeated rows count once.
    Of the true nearest, about ``TRIAL_RECALL`` are found. An empty table gives no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        some = F.exists(vector_col, lambda c: c != 0)
        rows = df.where(is_vector(vector_col)).where(some & F.col(id_col).isNotNull())
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    spark, wanted = vectors.sparkSession, k + 1  # One more, for the query's own row.
    distinct = stored(_distinct(usable(vectors), wanted), "distinct-vectors")
    size = dimension(distinct, "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))
    count, longest = distinct.select(F.count("*"), F.max(length)).first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if not count:
        return spark.createDataFrame([], result)
    drawn = distinct.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(SAMPLE_ROWS).toPandas()
    sample = np.array(drawn["vector"].tolist(), np.float64).reshape(-1, size)
    lists = fit_lists(sample, longest, min(MAX_LISTS, -(-count // LIST_ROWS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = squared_distances(lists.stored(matrix(batch.column("vector"))), lists.centres).argmin(axis=1)
                yield batch.append_column("list", pa.array(nearest))

    vector_type = distinct.schema["vector"].dataType.simpleString()
    placed = stored(distinct.mapInArrow(place, f"vector {vector_type}, ids array<bigint>, list long"), "placed-vectors")
    probes = _lists_to_probe(placed, lists, sample[:TRIAL_QUERIES], wanted)
    parts = {row["list"]: -(-row["count"] // PART_ROWS) for row in placed.groupBy("list").count().collect()}

    asked = stored(
        usable(queries).groupBy("vector").agg(F.count("*").alias("rows")).withColumn("query", F.monotonically_increasing_id()),
        "distinct-queries",
    )

    def nearest_drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = lists.stored(sample)
        for batch in batches:
            for start in range(0, len(batch), _TOGETHER):
                some = batch.slice(start, _TOGETHER)
                q = matrix(some.column("vector"))
                apart = squared_distances(lists.asked(q), turned)
                near = np.argpartition(apart, min(wanted, len(sample)) - 1, axis=1)[:, :wanted]
                at, c = np.repeat(np.arange(len(q)), near.shape[1]), near.ravel()
                scores = pa.array(np.einsum("ij,ij->i", q[at], sample[c]))
                columns = [some.column("query").take(pa.array(at)), pa.array(drawn["ids"].iloc[c], pa.list_(pa.int64())), scores]
                yield pa.RecordBatch.from_arrays(columns, ["query", "ids", "score"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned_sample = lists.stored(sample)
        for batch in batches:
            for start in range(0, len(batch), _TOGETHER):
                some = batch.slice(start, _TOGETHER)
                q = matrix(some.column("vector"))
                turned = lists.asked(q)
                near = squared_distances(turned, lists.centres).argsort(axis=1)[:, :probes]
                # The sample's vectors are candidates too, so their nearest limit the whole search.
                limits = np.full(len(q), np.inf)
                if len(sample) > wanted:
                    limits = np.partition(squared_distances(turned, turned_sample), wanted - 1, axis=1)[:, wanted - 1]
                pairs = [(i, int(at), p) for i, row in enumerate(near) for at in row for p in range(parts.get(int(at), 0))]
                chosen = pa.array([i for i, _, _ in pairs], pa.int64())
                columns = [
                    some.column("query").take(chosen),
                    some.column("vector").take(chosen),
                    pa.array(limits - (q * q).sum(axis=1)).take(chosen),
                    pa.array([at for _, at, _ in pairs], pa.int64()),
                    pa.array([p for _, _, p in pairs], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["query", "vector", "limit", "list", "part"])

    probing = asked.select("query", "vector").mapInArrow(
        probe, f"query long, vector {vector_type}, limit double, list long, part long"
    )
    of_list = F.element_at(F.create_map(*[F.lit(v) for pair in parts.items() for v in pair]), F.col("list"))
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("vector"), of_list))
    both = dealt.unionByName(probing, allowMissingColumns=True).select("query", "ids", "vector", "limit", "list", "part")
    found = (
        both.repartition("list", "part")
        .sortWithinPartitions("list", "part", F.asc_nulls_first("query"))
        .mapInArrow(_scanner(lists, wanted), "query long, ids array<bigint>, score double")
    )
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    # The sample's nearest, which set the limits, may lie in lists that are not probed.
    known = asked.select("query", "vector").mapInArrow(nearest_drawn, found.schema)
    once = found.unionByName(known).select("query", "score", F.explode("ids").alias("id")).groupBy("query", "id").agg(F.max("score").alias("score"))
    best = once.withColumn("nth", nth).where(F.col("nth") <= wanted)
    nearest = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("nearest"))
    of_vector = asked.join(nearest, "query").select("vector", "nearest")
    rows = usable(queries).distinct().withColumnRenamed("id", "query_id").join(of_vector, "vector")
    others = F.slice(F.filter("nearest", lambda n: n["id"] != F.col("query_id")), 1, k)
    return rows.select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), F.col("col.score").alias("score")
    )


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_by_product(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)
