"""Hashed word n-grams of whole texts, shared by the operators that compare documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from lexrec.session import shuffles_released, work_dir

#: Odd multipliers, one per position, so that the order of words in an n-gram matters.
_POSITION = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    np.uint64,
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * _POSITION[3]
    return x ^ (x >> np.uint64(29))


def gram_hashes(raw: bytes | None, size: int) -> np.ndarray:
    """64-bit hashes of the text's n-grams of ``size`` words, in text order, repeats kept.

    ``raw`` is the text in UTF-8. Words are runs without ASCII white space, A-Z
    lower-cased. A text of fewer words is one n-gram; one without words has none.
    """
    words = (raw or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    total = hashed[:last] * _POSITION[0]
    for i in range(1, size):
        total += hashed[i : last + i] * _POSITION[i]
    return mix(total)


def rows(batches: Iterator) -> Iterator[tuple]:
    """The rows of Arrow record batches as tuples, batch by batch."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back.

    Later steps then start from files that outlive any executor, and what was
    shuffled for ``df`` is no longer kept.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    with shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
