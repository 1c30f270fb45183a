"""Bounded-memory summaries of the token stream.

* Distinct words: HyperLogLog++ (``approx_count_distinct``), mergeable across
  tasks, with a configurable relative standard deviation.
* Heavy hitters: Misra-Gries summaries (mergeable, Agarwal et al., "Mergeable
  Summaries", PODS 2012). Each task keeps at most ``capacity`` counters over its
  Arrow batches, counted with Arrow's ``value_counts``; a counter underestimates
  its word's count in that task by at most ``n_task / (capacity + 1)``. Summing
  the task summaries by word (a shuffle of at most ``capacity`` rows per task)
  gives estimates that underestimate by at most ``N / (capacity + 1)`` over the
  whole input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(words_df: DataFrame, word: str = "word", rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: the HyperLogLog++ estimate of distinct words."""
    return words_df.agg(F.approx_count_distinct(word, rsd=rsd).cast("double").alias("distinct_words"))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype="float64")
        for batch in batches:
            counted = pc.value_counts(batch.column(0))
            counts = pd.Series(
                counted.field("counts").to_numpy(zero_copy_only=False),
                index=counted.field("values").to_pandas(),
            )
            counters = counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                # Words tied at the cut stay, at zero, so that equally common words are not all lost.
                counters = counters.nlargest(capacity) - cut
        summary = pd.DataFrame({"pk": counters.index.astype(str), "hits": counters.to_numpy(dtype="int64")})
        yield pa.RecordBatch.from_pandas(summary, preserve_index=False)

    return summarize


def heavy_hitters(words_df: DataFrame, word: str = "word", capacity: int = 2000) -> DataFrame:
    """Misra-Gries estimates ``pk, hits`` (lower bounds) for at most
    ``capacity`` words per task, merged across tasks."""
    summaries = words_df.select(word).mapInArrow(_misra_gries(capacity), "pk string, hits long")
    return summaries.groupBy("pk").agg(F.sum("hits").alias("hits"))


def approx_top(words_df: DataFrame, k: int, word: str = "word", capacity: int = 2000) -> DataFrame:
    """The k words with the highest Misra-Gries estimates: ``pk, hits`` (double)."""
    est = heavy_hitters(words_df, word, capacity)
    return est.orderBy(F.col("hits").desc(), F.col("pk").asc()).limit(k).select(
        "pk", F.col("hits").cast("double").alias("hits")
    )
