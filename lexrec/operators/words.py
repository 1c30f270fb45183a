"""Word operators: tokenize, count, top-k, bottom-k and top-k per group.

Counting is a two-phase hash aggregate (a partial count per task before the
shuffle), so very frequent words and very large files are combined map-side
and no task sees a hot word's occurrences one by one. Top-k uses
``orderBy(...).limit(k)``, which Spark plans as a per-task bounded heap
(``TakeOrderedAndProject``) instead of a global sort, and top-k per group uses
``row_number() <= k``, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexrec.functions.text import WordStep, apply_steps, full_match, word_tokens


def tokenize(lines: DataFrame, text: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``pos`` and ``token``.

    A line without tokens gives no rows.
    """
    return lines.select(
        *keep, F.posexplode(word_tokens(F.col(text))).alias("pos", "token")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def words(
    lines: DataFrame,
    text: str = "text",
    steps: tuple[WordStep, ...] | list[WordStep] = (),
    pattern: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per token, transformed by ``steps`` and kept if ``pattern`` fully matches.

    The column is ``word``. Filtering before counting keeps the shuffle small.
    The steps and the test run on each line's token array before it is exploded,
    so every word is transformed once (a filter over a projected column would be
    pushed below the projection and evaluate the steps twice).
    """
    tokens = word_tokens(F.col(text))
    if steps:
        tokens = F.transform(tokens, lambda token: apply_steps(token, steps))
    if pattern is not None:
        tokens = F.filter(tokens, lambda word: full_match(word, pattern))
    return lines.select(*keep, F.explode(tokens).alias("word"))


def count_words(words_df: DataFrame, word: str = "word", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct word (per ``by`` group): ``by..., pk, hits``."""
    return words_df.groupBy(*by, F.col(word).alias("pk")).agg(F.count(F.lit(1)).alias("hits"))


def top_k(counts: DataFrame, k: int, ascending: bool = False) -> DataFrame:
    """The k rows with most (or fewest) hits; ties by ``pk`` ascending in binary order."""
    order: Column = F.col("hits").asc() if ascending else F.col("hits").desc()
    return counts.orderBy(order, F.col("pk").asc()).limit(k)


def bottom_k(counts: DataFrame, k: int) -> DataFrame:
    """The k least common words; ties by ``pk`` ascending."""
    return top_k(counts, k, ascending=True)


def top_k_per_group(counts: DataFrame, by: tuple[str, ...], k: int, rank: str = "rank") -> DataFrame:
    """Per group, the k rows with most hits, ties by ``pk``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*by).orderBy(F.col("hits").desc(), F.col("pk").asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
