"""Fixed phrases of the corpus: words that follow another one far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexrec.functions.text import WORD_SEPARATOR
from lexrec.operators.panes import number_rows
from lexrec.plans.word_jobs import _SPLIT
from lexrec.session import work_dir
from lexrec.sinks.labelled import write_table
from lexrec.sources.tables import read_table


def following_words(lines: DataFrame) -> DataFrame:
    """Every word of a file with the next one, lower-cased: ``pk, next_word``.

    The last word of a line is followed by the first of the file's next line with words.
    Only the ends of lines are brought in order for that, with the lines of a large file
    spread over many tasks.
    """
    # What is left between the separators is ASCII, and lower-cased in one go.
    plain = F.trim(F.lower(F.regexp_replace("text", WORD_SEPARATOR, " ")))
    worded = lines.where(F.col("text").rlike("[A-Za-z0-9_]")).withColumn("plain", plain)
    count = F.size("words")
    pairs = F.arrays_zip(F.slice("words", F.lit(1), count - 1).alias("pk"), F.slice("words", F.lit(2), count - 1).alias("next_word"))
    within = worded.select(F.split("plain", " ").alias("words")).select(F.explode(pairs).alias("pair")).select("pair.pk", "pair.next_word")
    first, last = F.substring_index("plain", " ", 1), F.substring_index("plain", " ", -1)
    ends = worded.select("file_name", "line_no", "line_id", first.alias("first"), last.alias("last"))
    # Sorting reads its input twice, so the few words are stored and not taken from the texts again.
    out = work_dir(lines.sparkSession, "line_ends")
    write_table(ends, out)
    ends = lines.sparkSession.read.schema(ends.schema).parquet(out)
    numbered = number_rows(ends, ["line_no", "line_id"], ["file_name"])
    after = numbered.select(F.col("file_name").alias("file"), (F.col("rank") - 1).alias("before"), F.col("first").alias("next_word"))
    across = numbered.join(after, F.col("file_name").eqNullSafe(F.col("file")) & (F.col("rank") == F.col("before")))
    return within.union(across.select(F.col("last").alias("pk"), "next_word"))


def log_likelihood(a: Column, b: Column, c: Column, d: Column) -> Column:
    """How surely ``a`` of ``c`` and ``b`` of ``d`` differ in their shares, by Dunning's ratio."""
    share = (a + b) / (c + d)
    return 2 * (a * F.log(a / (c * share)) + F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0))


def collocations(pair_counts: DataFrame, k: int) -> DataFrame:
    """For each word, the ``k`` that follow it most tellingly: ``pk, rank, next_word, hits, strength``.

    ``pair_counts`` has one row ``pk, next_word, hits`` for each pair, and is read several times.
    """
    leading = pair_counts.groupBy("pk").agg(F.sum("hits").cast("double").alias("of_pk"))
    following = pair_counts.groupBy("next_word").agg(F.sum("hits").cast("double").alias("of_next"))
    whole = pair_counts.agg(F.sum("hits").cast("double")).scalar()
    counts = pair_counts.join(leading, "pk").join(following, "next_word").withColumn("whole", whole)
    a, c = F.col("hits").cast("double"), F.col("of_pk")
    b, d = F.col("of_next") - a, F.col("whole") - c
    scored = counts.where(a * d > b * c).withColumn("strength", log_likelihood(a, b, c, d))
    best = Window.partitionBy("pk").orderBy(F.round("strength", 6).desc(), "next_word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("pk", "rank", "next_word", "hits", "strength")


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 words that follow each corpus word far more often than chance."""
    counted = following_words(read_table(spark, folder, "text_lines")).groupBy("pk", "next_word").agg(F.count("*").alias("hits"))
    out = work_dir(spark, "word_collocations")
    write_table(counted, out)
    return collocations(spark.read.schema(counted.schema).parquet(out), 10)


# The same result stated in DuckDB SQL over views named like the tables.
WORD_COLLOCATIONS_SQL = f"""
WITH tokens AS (
  SELECT file_name, line_no, line_id, lower(unnest({_SPLIT})) AS token, generate_subscripts({_SPLIT}, 1) AS pos FROM text_lines
), pairs AS (
  SELECT token AS pk, lead(token) OVER (PARTITION BY file_name ORDER BY line_no, line_id, pos) AS next_word FROM tokens
), counts AS (SELECT pk, next_word, count(*) AS hits FROM pairs WHERE next_word IS NOT NULL GROUP BY 1, 2),
tables AS (
  SELECT pk, next_word, hits, hits::DOUBLE AS a, sum(hits) OVER (PARTITION BY next_word)::DOUBLE - hits AS b,
         sum(hits) OVER (PARTITION BY pk)::DOUBLE AS c, sum(hits) OVER ()::DOUBLE - sum(hits) OVER (PARTITION BY pk) AS d
  FROM counts
), scored AS (
  SELECT pk, next_word, hits, 2 * (a * ln(a / (c * (a + b) / (c + d)))
         + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS strength
  FROM tables WHERE a * d > b * c
)
SELECT pk, rank, next_word, hits, strength FROM (
  SELECT *, row_number() OVER (PARTITION BY pk ORDER BY round(strength, 6) DESC, next_word) AS rank FROM scored
) WHERE rank <= 10
"""
