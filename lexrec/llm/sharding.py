"""Training shards by rendezvous hashing of stable record keys.

Every shard draws a number for every key, and the key goes to the shard with the
best draw. A draw depends on the key and that shard only. So a new shard takes
some keys from each of the others, and nothing moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators.panes import number_rows
from lexrec.sources.tables import table_path

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of each key; shard ``i`` gets a share of keys in proportion to ``weights[i]``.

    A shard of weight 0 stays empty. Null keys all go to one shard.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def draw(shard: int) -> Column:
        # An exponential draw: the least of them falls on a shard by its weight.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weights[shard]))).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i) for i, w in enumerate(weights) if w > 0]))["shard"]


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS, shard: str = "shard"
) -> DataFrame:
    """``docs`` with the column ``shard``, which replaces one of that name. No row moves or is lost."""
    return docs.withColumn(shard, rendezvous_shard(F.col(id_col), weights))


def shard_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Where each document stands: its shard, its slot there, and its shard if there were one more.

    Returns ``id_col, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is
    the text's UTF-8 bytes and one more, so that null and empty texts have size 1.
    Slots count from 0 without gaps in the order of ids, nulls first. Repeated rows
    each get a slot. An empty table gives no rows.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    places = docs.select(
        F.col(id_col),
        (F.length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(id_col), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col(id_col), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = number_rows(places, [id_col, "size", "text_crc32"], ["shard"], rank="__rank")
    return numbered.select(
        id_col, "size", "text_crc32", "law", "shard", (F.col("__rank") - 1).alias("slot"), "grown_shard"
    )


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in eight shards."""
    return shard_places(spark.read.parquet(table_path(folder, "documents")))
