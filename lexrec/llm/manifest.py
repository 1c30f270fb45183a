"""A Merkle tree over a table of documents: one digest proves every row.

Documents are leaves. Within a source, every run of up to 16 neighbours is hashed to
one node, and the nodes again, until one is left for the source; the sources' digests
are hashed to the root in the same way. A document's proof is the digests beside its
path to the root. With it, anyone can recompute the root from that document alone.

Proofs come from pointer jumping: each inner node first knows the digests beside it and
its parent. A join of the nodes with themselves then appends to each the way that its
ancestor knows, which doubles the distance, so a few joins reach the root from any
depth. Documents join last, to their parents only, so that no long proof is shuffled
for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.llm.grams import stored
from lexrec.operators.panes import number_rows
from lexrec.sources.tables import table_path

#: Neighbours that are hashed to one node.
RUN = 16

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The tree over the sources' digests; the tree of a source has the source's name after a letter.
_UPPER = "all"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values with their lengths, so that no two different rows read alike; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def fold(digest: Column, path: Column) -> Column:
    """The digest at the end of ``path``, recomputed from the one at its start."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _beside(run: Column, slot: Column) -> Column:
    """The step of a path that leads from one digest of a run to the run's node.

    A single digest in the first run is the top of its tree and leads on unhashed.
    """
    left = F.concat_ws("", F.slice(run["digests"], F.lit(1), slot))
    right = F.concat_ws("", F.slice(run["digests"], slot + 2, F.lit(RUN)))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return F.when(run["top"], F.slice(step, 1, 0)).otherwise(step)


def _runs(nodes: DataFrame) -> DataFrame:
    """One row per run of ``nodes (tree, place, digest)``: ``tree, place, digest, run``."""
    runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("place")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"]).alias("digests")
    )
    top = (F.col("place") == 0) & (F.size("digests") == 1)
    digest = F.when(top, F.col("digests")[0]).otherwise(F.sha2(F.concat_ws("", "digests"), 256))
    return runs.select("tree", "place", digest.alias("digest"), F.struct("digests", top.alias("top")).alias("run"))


def _levels(nodes: DataFrame, name: str) -> list[DataFrame]:
    """All levels above ``nodes``, up to that where every tree has one node left."""
    levels = []
    while not levels or levels[-1].where("place > 0").limit(1).count():
        levels.append(stored(_runs(levels[-1] if levels else nodes), f"{name}-{len(levels) + 1}"))
    return levels


def _steps(levels: list[DataFrame], first: int) -> list[DataFrame]:
    """Each node below the top with the step to its parent: ``level, tree, place, to_level, to_tree, to_place, path, subroot``."""
    return [
        level.select("tree", "place", "run", F.posexplode("run.digests").alias("slot", "digest")).select(
            F.lit(first + i).alias("level"),
            "tree",
            (F.col("place") * RUN + F.col("slot")).alias("place"),
            F.lit(first + i + 1).alias("to_level"),
            F.col("tree").alias("to_tree"),
            F.col("place").alias("to_place"),
            _beside(F.col("run"), F.col("slot")).alias("path"),
            F.lit(None).cast("string").alias("subroot"),
        )
        for i, level in enumerate(levels)
    ]


def _doubled(ways: DataFrame, reach: int) -> DataFrame:
    """``ways``, each continued by the way that its end knows; ways that end at the root stay as they are.

    Up to ``16 ** reach`` nodes share an ancestor at that distance. They are dealt over
    copies of the ancestor's row, of which there are fewer by the same factor.
    """
    partitions = int(ways.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = min(RUN ** (reach - 1), partitions)
    # Every way is that long, or ends at the root. So no node of a lower level is an end.
    ends = ways.where(F.col("level") > reach).select(
        *[F.col(f).alias(f"__{f}") for f in ways.columns],
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("__copy"),
    )
    here = ways.withColumn("__of", F.pmod(F.hash("tree", "place"), F.lit(copies)))
    met = here.join(
        ends,
        (F.col("to_level") == F.col("__level")) & (F.col("to_tree") == F.col("__tree"))
        & (F.col("to_place") == F.col("__place")) & (F.col("__of") == F.col("__copy")),
        "left",
    )
    further = F.col("__level").isNotNull()
    return met.select(
        "level", "tree", "place",
        *[F.when(further, F.col(f"__to_{f}")).otherwise(F.col(f"to_{f}")).alias(f"to_{f}") for f in ("level", "tree", "place")],
        F.when(further, F.concat("path", "__path")).otherwise(F.col("path")).alias("path"),
        F.coalesce("subroot", "__subroot").alias("subroot"),
    )


def merkle_proofs(leaves: DataFrame, source: str, order: list[str], leaf: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and the ``path`` that leads from each to the root.

    ``leaf`` names the column with the digest of each row. Within a ``source``, rows are
    ordered by ``order``, nulls first; rows tied there must be alike or tied in ``leaf``
    too. A null source is one of its own and comes first. A path is an array of
    ``struct<left, right>``, the digests beside each node on the way. The three columns
    replace any of their names. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit("n"))
    rows = number_rows(leaves.withColumn("__tree", tree), [*order, leaf], ["__tree"], rank="__rank")
    rows = rows.withColumn("__place", F.col("__rank") - 1).drop("__rank")
    levels = _levels(rows.select(F.col("__tree").alias("tree"), F.col("__place").alias("place"), F.col(leaf).alias("digest")), "runs")
    height = len(levels)
    subroots = levels[-1].select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    # "n" sorts before every "s...", as the null source comes before all names.
    ordered = number_rows(subroots, ["of"], rank="__rank").select("of", "subroot", (F.col("__rank") - 1).alias("place"))
    ordered = stored(ordered, "subroots")
    upper = _levels(ordered.select(F.lit(_UPPER).alias("tree"), "place", F.col("subroot").alias("digest")), "upper-runs")
    top = upper[-1].first()
    # From the top of each source's tree to its place among the sources, where nothing is hashed.
    across = ordered.select(
        F.lit(height).alias("level"), F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"),
        F.lit(height + 1).alias("to_level"), F.lit(_UPPER).alias("to_tree"), F.col("place").alias("to_place"),
        F.array().cast("array<struct<left: string, right: string>>").alias("path"),
        "subroot",
    )
    ways = reduce(DataFrame.unionByName, [*_steps(levels[1:], 1), across, *_steps(upper, height + 1)])
    ways, reach = stored(ways, "ways"), 1
    while reach < height + len(upper):
        ways, reach = stored(_doubled(ways, reach), f"ways-{2 * reach}"), 2 * reach
    place = [F.col("tree").alias("__p_tree"), F.col("place").alias("__p_place")]
    parents = levels[0].select(*place, F.col("run").alias("__run")).join(
        ways.where("level = 1").select(*place, F.col("path").alias("__rest"), F.col("subroot").alias("__subroot")),
        ["__p_tree", "__p_place"],
    )
    found = rows.join(
        parents, (F.col("__tree") == F.col("__p_tree")) & (F.floor(F.col("__place") / RUN) == F.col("__p_place"))
    )
    slot = F.pmod(F.col("__place"), F.lit(RUN)).cast("int")
    return found.select(
        *[c for c in leaves.columns if c not in ("subroot", "root", "path")],
        F.col("__subroot").alias("subroot"),
        F.lit(top.digest if top else None).cast("string").alias("root"),
        F.concat(_beside(F.col("__run"), slot), F.col("__rest")).alias("path"),
    )


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document, tried on the table with the capitals of every fifth text lower-cased."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, changed).alias("present_leaf")
    )
    proven = merkle_proofs(leaves, "source", ["doc_id"], "leaf")
    beside = F.concat_ws("", F.flatten(F.transform("path", lambda s: F.array(s["left"], s["right"]))))
    folded = proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.col("present_leaf"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
