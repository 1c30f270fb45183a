"""A stored word-count table kept current by merging batches of new lines.

Merging counts the batch's tokens (a partial-aggregated shuffle of the new
lines only) and stores them as a delta of the table; readers add the deltas to
the compacted base by word (see ``plans.state.DeltaTable``). A batch already in
the log is skipped, so replays do not double-count, and the final table does
not depend on how lines were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators.sketches import approx_distinct, approx_top
from lexrec.operators.words import count_words, words
from lexrec.plans.state import DeltaTable
from lexrec.plans.word_jobs import WORD_COUNTS_SQL
from lexrec.session import work_dir
from lexrec.sources.tables import read_table

class WordCountStore(DeltaTable):
    """Word counts ``pk, hits`` over every merged batch of lines.

    ``steps`` and ``pattern`` select and transform the counted words, as in a word job.
    """

    bucket_by = "pk"

    def __init__(self, spark: SparkSession, path: str, steps=(), pattern: str | None = None, text: str = "text"):
        super().__init__(spark, path)
        self.steps = tuple(steps)
        self.pattern = pattern
        self.text = text

    def reduce(self, batch: DataFrame) -> DataFrame:
        return count_words(words(batch, text=self.text, steps=self.steps, pattern=self.pattern))

    def combine(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy("pk").agg(F.sum("hits").alias("hits"))

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], "pk string, hits long")


def merge_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the corpus table into a fresh word-count store as one batch identified by
    its path, and return the stored counts."""
    store = WordCountStore(spark, work_dir(spark, "word_counts_store"))
    store.merge(read_table(spark, folder, "text_lines"), batch_id=f"{folder}/text_lines")
    return store.read()


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, 1% relative standard deviation)."""
    return approx_distinct(words(read_table(spark, folder, "text_lines")))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 10 most common tokens from mergeable Misra-Gries summaries."""
    return approx_top(words(read_table(spark, folder, "text_lines")), 10)


# The stored table after all batches equals the word counts over all lines.
MERGE_WORD_COUNTS_SQL = WORD_COUNTS_SQL
