"""Count-based windows: per-key panes of N records and windows of N across keys.

Both need each row's position in an order, within a key or over the whole
input. A plain ``row_number()`` over ``partitionBy(key)`` puts a key's rows in
one task, and over the whole input all rows in one task. ``number_rows``
instead:

1. range-partitions and sorts by ``(key..., order...)``, so a hot key is split
   across many tasks by its order values;
2. checkpoints those rows with their partition and position, then counts rows
   per (task partition, key) -- one small row per key and task;
3. turns those counts into per-key offsets with a window over that small table;
4. joins the offsets back on (partition, key) and adds the row's position
   inside its partition (from ``monotonically_increasing_id``).

The data is sorted once. The offsets table holds at most one row per key and
partition; for the global numbering it holds one row per partition, and the
join back is a broadcast of that bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexrec.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame, order: list[str], by: list[str] | tuple[str, ...] = (), rank: str = "rank", after: DataFrame | None = None
) -> DataFrame:
    """Add ``rank``: the 1-based position of each row in ``order`` within its ``by`` group.

    ``after``, with the columns ``by`` and ``n``, holds the number of earlier rows of each
    group, at most one row per group. The numbering then goes on after them.

    Rows tied on ``by`` and ``order`` are numbered in an arbitrary order, which
    is only meaningful when such rows are identical.
    """
    by = list(by)
    keys = [*by, *order]
    # The sorted, indexed rows are checkpointed to the shared checkpoint folder:
    # both the offsets and the join read the same positions, the sort runs once,
    # and a lost executor cannot renumber rows.
    ensure_checkpoint_dir(df.sparkSession)
    s = (
        df.orderBy(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = s.groupBy("__pid", *by).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    if after is not None:
        # Earlier rows count like those of a task before the first.
        stats = stats.unionByName(after.select(F.lit(-1).alias("__pid"), *by, F.col("n").alias("__n")), allowMissingColumns=True)
    before = Window.partitionBy(*by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    stats = stats.select(
        F.col("__pid").alias("__s_pid"), *[F.col(c).alias(f"__s_{c}") for c in by], "__first", "__before"
    )
    # A NULL key is a group of its own, so keys are matched null-safely. Without
    # keys the offsets hold one row per partition, a bounded table to broadcast.
    cond = F.col("__pid") == F.col("__s_pid")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__s_{c}"))
    joined = s.join(stats if by else F.broadcast(stats), cond)
    return joined.withColumn(
        rank, F.col("__before") + (F.col("__mid") - F.col("__first")) + F.lit(1)
    ).drop("__pid", "__mid", "__s_pid", *[f"__s_{c}" for c in by], "__first", "__before")


def assign_panes(
    df: DataFrame, key: list[str] | tuple[str, ...], order: list[str], size: int, pane: str = "pane"
) -> DataFrame:
    """Add ``pane``: rows 1..size of a key in ``order`` are pane 0, the next size pane 1, ..."""
    if size <= 0:
        raise ValueError("pane size must be positive")
    numbered = number_rows(df, order, key, rank="__rank")
    return numbered.withColumn(pane, F.floor((F.col("__rank") - 1) / size).cast("long")).drop("__rank")


def count_panes(df: DataFrame, key: str, order: list[str], size: int, time: str) -> DataFrame:
    """One row per pane: ``key, pane, n_records, first_<time>, last_<time>``."""
    panes = assign_panes(df, [key], order, size)
    return panes.groupBy(key, "pane").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(time).alias(f"first_{time}"),
        F.max(time).alias(f"last_{time}"),
    )


def assign_windows(df: DataFrame, order: list[str], size: int, window: str = "window") -> DataFrame:
    """Add ``window``: consecutive groups of ``size`` rows in ``order`` across all keys."""
    return assign_panes(df, [], order, size, pane=window)


def pane_pairs(panes: DataFrame, key: str, pane: str, side: str, left: str, right: str) -> DataFrame:
    """Every (left, right) pair of rows sharing ``key`` and ``pane``.

    A pane holds at most its size of rows, so its two lists are small and bounded;
    grouping once by (key, pane) replaces a self-join of the numbered rows.
    """
    grouped = panes.groupBy(key, pane).agg(
        F.collect_list(F.when(F.col(side) == 0, F.col(left))).alias("__ls"),
        F.collect_list(F.when(F.col(side) == 1, F.col(right))).alias("__rs"),
    )
    pairs = F.flatten(
        F.transform("__ls", lambda lrow: F.transform("__rs", lambda rrow: F.struct(lrow.alias("l"), rrow.alias("r"))))
    )
    return grouped.select(key, pane, F.explode(pairs).alias("__p"))


def join_within_panes(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    time: str,
    size: int,
    left_cols: list,
    right_cols: list,
) -> DataFrame:
    """Pair left and right rows of one key only when they fall in the same pane.

    Both sides form one sequence per key ordered by ``time``, left before right
    on ties; panes of ``size`` rows are cut from it. Output: ``key, pane``,
    then the chosen left and right columns (aliased as given).
    """
    lhs = left.select(
        F.col(left_key).alias("__k"), F.col(time).alias("__t"), F.lit(0).alias("__side"),
        F.struct(*left_cols).alias("__l"),
    )
    rhs = right.select(
        F.col(right_key).alias("__k"), F.col(time).alias("__t"), F.lit(1).alias("__side"),
        F.struct(*right_cols).alias("__r"),
    )
    both = lhs.unionByName(rhs, allowMissingColumns=True).where(F.col("__k").isNotNull())
    panes = assign_panes(both, ["__k"], ["__t", "__side"], size)
    pairs = pane_pairs(panes, "__k", "pane", "__side", "__l", "__r")
    return pairs.select(F.col("__k").alias(left_key), "pane", "__p.l.*", "__p.r.*")
