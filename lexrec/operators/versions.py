"""Latest version per key and removal of exact re-deliveries.

Both are aggregations that Spark pre-aggregates in each task before the
shuffle: ``row_number() = 1`` gets a partial ``WindowGroupLimit`` that keeps
one row per key and task, and ``dropDuplicates`` is a two-phase hash
aggregate. A key or a group of copies holding a large share of the rows is
therefore cut down map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | list[str], order: str = "received_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    Rows tied on key and order must be identical copies; which one is kept is
    then irrelevant.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row; NULLs compare equal to NULLs."""
    return df.dropDuplicates()
