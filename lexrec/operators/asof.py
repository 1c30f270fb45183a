"""What was known at a time: the last value before each row, and as-of joins.

A window over a key's rows would put all of them in one task. Here the rows are
sorted over the cluster by key and order, so that a key with many rows spans
several tasks, each of which looks back over its own rows only. What the rows at
the start of a task lack is the last value of the tasks before it. That is one
small row per task, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexrec.session import ensure_checkpoint_dir


def carry_forward(df: DataFrame, key: str, order: list[str], values: list[str], until: str | None = None) -> DataFrame:
    """Each of ``values`` replaced by its last non-null value within ``key`` up to the row, in ``order``.

    ``until`` names a column to add: the first ``order`` value of the key's next row,
    NULL for its last one. Rows tied on ``key`` and ``order`` must be alike in
    ``values``, and stay in one task. Rows with a NULL key form a group of their own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Both the borders and the rows must see the same tasks, also after an executor is lost.
    rows = df.orderBy(key, *order).withColumn("__task", F.spark_partition_id()).checkpoint()
    place = F.struct(key, *order)
    first = F.min(place)
    ends = rows.groupBy("__task").agg(
        first[key].alias("__key"),
        first[order[0]].alias("__start"),
        *[
            F.max_by(F.struct(F.col(key).alias("key"), F.col(v).alias("value")), F.when(F.col(v).isNotNull(), place)).alias(f"__{v}")
            for v in values
        ],
    )
    tasks = Window.orderBy("__task")
    before = tasks.rowsBetween(Window.unboundedPreceding, -1)
    borders = ends.select(
        "__task",
        "__key",
        F.lead(F.struct("__key", "__start")).over(tasks).alias("__next"),
        *[F.last(f"__{v}", ignorenulls=True).over(before).alias(f"__{v}") for v in values],
    ).withColumnRenamed("__task", "__of")
    within = Window.partitionBy("__task", key).orderBy(*order)
    carried = rows.select(
        *[c for c in df.columns if c not in values],
        "__task",
        *[F.last(v, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(v) for v in values],
        *([F.lead(order[0]).over(within).alias("__until")] if until else []),
    )
    joined = carried.join(F.broadcast(borders), F.col("__task") == F.col("__of"))

    def known(v: str):
        earlier = F.when(F.col(f"__{v}")["key"].eqNullSafe(F.col(key)), F.col(f"__{v}")["value"])
        return F.coalesce(F.col(v), earlier).alias(v)

    following = F.when(F.col("__next")["__key"].eqNullSafe(F.col(key)), F.col("__next")["__start"])
    return joined.select(
        *[known(c) if c in values else F.col(c) for c in df.columns],
        *([F.coalesce("__until", following).alias(until)] if until else []),
    )


def asof_join(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, left_time: str, right_time: str, match: str
) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` of its key that is not later.

    The row found is the struct ``match``, NULL if there is none or the key is NULL; equal
    times count as known. Every left row gives one row, repeats too. Right rows tied on
    key and time must be copies. Rows with a NULL time on the right are never found.
    """
    found = F.struct(*right.columns)
    usable = right.where(F.col(right_on).isNotNull() & F.col(right_time).isNotNull())
    known = usable.dropDuplicates([right_on, right_time]).select(
        F.col(right_on).alias("__k"), F.col(right_time).alias("__t"), F.lit(0).alias("__side"), found.alias("__match")
    )
    asked = left.select(
        F.col(left_on).alias("__k"), F.col(left_time).alias("__t"), F.lit(1).alias("__side"), F.struct(*left.columns).alias("__left")
    )
    both = carry_forward(asked.unionByName(known, allowMissingColumns=True), "__k", ["__t", "__side"], ["__match"])
    return both.where(F.col("__side") == 1).select("__left.*", F.col("__match").alias(match))
