"""From raw documents to training shards, one stage after another.

Each stage is written as Parquet to the shared work folder and read again by the
next, so that a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.llm.decontaminate import leaked_items
from lexrec.llm.grams import stored
from lexrec.llm.language import fit, language_of
from lexrec.llm.mixing import mix, tempered_weights
from lexrec.llm.ngram_join import near_duplicate_groups
from lexrec.llm.sharding import assign_shards
from lexrec.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages of the corpus; others, and texts without letters, go."""
    found = language_of(F.col("text"), fit(docs))
    return docs.withColumn("__found", found).where("not __found.rejected").drop("__found")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, once if it is repeated.

    Documents are told apart by id and text, so different texts that share an id, or
    have none, stay. Texts without words, null ones included, are no copies of one
    another. An empty table stays empty.
    """
    unnamed = F.col("doc_id").isNull()
    row = F.struct(unnamed.alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(docs.withColumn("__row", row), "__row")
    # Of the very type that the groups have, the join leaves copies side by side, and texts are shuffled once.
    keyed = docs.withColumn("__row", row.cast(groups.schema["__row"].dataType))
    kept = groups.where("__row = component_id").select("__row").distinct()
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.withColumn("__leaks", leaked_items(F.col("text"), items)).where("size(__leaks) = 0").drop("__leaks")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Small sources lifted by repeating their documents; every document stays at least once."""
    return mix(docs, tempered_weights(docs), least_rate=1.0)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the training shard of each."""
    return assign_shards(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
