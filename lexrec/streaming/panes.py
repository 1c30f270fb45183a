"""Count panes and count windows on streams, cut in ``foreachBatch``.

Per-key panes: each micro-batch numbers its rows per key in arrival order with
the skew-safe numbering of ``operators.panes`` (a key with many rows is spread
over many tasks), going on after the rows that the key had before. That number
and the key's open pane are one small stored row per key. Panes that reach
``size`` rows are written at once, and the state of the keys in the micro-batch
is stored as a delta. When an end-of-input marker arrives, the open panes are
written as flushed panes. Everything stays in the JVM; outputs are written by
batch id, and the state last, so a micro-batch replayed after a restart changes
nothing.

Windows across keys are the same cut over one sequence without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators.panes import number_rows
from lexrec.plans.state import CurrentStateTable
from lexrec.session import work_dir
from lexrec.sources.tables import TXN_RECORDS, table_path
from lexrec.streaming.sources import (
    END,
    prepare_marker_folder,
    run_available,
    run_to_end,
    stream_table,
    with_end_marker,
)

PANE_COLUMNS = ["pane", "n_records", "first_received_at", "last_received_at"]


class PaneCutter:
    """``foreachBatch`` function cutting each key's rows into panes of ``size``.

    With ``key=None`` all rows form one sequence, cut into windows. ``sums`` are
    numeric columns summed per pane (NULLs skipped, NULL when all are NULL).
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        key: str | None,
        size: int,
        order=("received_at", "id"),
        time: str = "received_at",
        sums: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.out = out
        self.by = [key] if key else []
        self.size = size
        self.order = list(order)
        self.time = time
        self.sums = tuple(sums)
        # The sequence of all rows has one state, under a constant key.
        fields = [f"{key} string" if key else "__all int", "n long", "n_records long",
                  "first_received_at timestamp", "last_received_at timestamp", *[f"{c} double" for c in self.sums]]
        self.open = CurrentStateTable(spark, f"{out}/open", key or "__all", order="n", schema=", ".join(fields))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.open.merged():
            # The state is written last, so a replayed micro-batch has nothing left to do.
            return
        by, size = self.by, self.size
        ended = batch.where(F.col(END)).limit(1).count() > 0
        rows = batch.where(~F.col(END)).select(*by, *self.order, *self.sums)
        if by:
            rows = rows.dropna(subset=by)
        known = self.open.read()
        if by and not ended:
            known = known.join(rows.select(*by).distinct(), by, "left_semi")
        numbered = number_rows(rows, self.order, by, rank="__r", after=known.select(*by, "n"))
        new = numbered.groupBy(*by, F.floor((F.col("__r") - 1) / size).alias("pane")).agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min(self.time).alias("first_received_at"),
            F.max(self.time).alias("last_received_at"),
            *[F.sum(F.col(c).cast("double")).alias(c) for c in self.sums],
        )
        opened = known.where("n_records > 0").select(*by, F.floor(F.col("n") / size).alias("pane"), *new.columns[len(by) + 1 :])
        panes = new.unionByName(opened).groupBy(*by, "pane").agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            *[F.sum(c).alias(c) for c in self.sums],
        )
        staged = f"{self.out}/staged/batch={batch_id}"
        panes.write.mode("overwrite").parquet(staged)
        panes = self.spark.read.schema(panes.schema).parquet(staged)
        full = F.col("n_records") == size
        closed = F.lit(True) if ended else full
        panes.where(closed).withColumn("flushed", ~full).write.mode("overwrite").parquet(f"{self.out}/panes/batch={batch_id}")
        # A key's next row goes on in its open pane. After a full one, or after the end of
        # input, it begins a new pane.
        records = F.when(closed, 0).otherwise(F.col("n_records")).cast("long")
        self.open.merge(
            panes.select(
                *(by or [F.lit(0).alias("__all")]),
                (F.col("pane") * size + F.when(closed, size).otherwise(F.col("n_records"))).alias("n"),
                records.alias("n_records"),
                *[F.when(~closed, F.col(c)).alias(c) for c in ("first_received_at", "last_received_at", *self.sums)],
            ),
            str(batch_id),
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/panes").drop("batch")


def run_pane_stream(
    spark: SparkSession,
    source: str,
    out: str,
    size: int = 10,
    end_of_input: bool = True,
    key: str = "email",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cut the transactions available under ``source`` into panes of ``size`` per ``key``;
    with ``end_of_input``, then mark the end so that open panes are flushed. Returns
    every pane written so far, with ``flushed`` marking those the end released."""
    prepare_marker_folder(spark, f"{out}/markers")
    cutter = PaneCutter(spark, out, key, size)

    def start(max_files: int | None):
        txn = stream_table(spark, source, TXN_RECORDS, max_files).select(key, "received_at", "id")
        rows = with_end_marker(txn, spark, f"{out}/markers", watermark=False)
        run_available(rows.writeStream.foreachBatch(cutter).option("checkpointLocation", f"{out}/_checkpoint"))

    if end_of_input:
        run_to_end(spark, f"{out}/markers", start, max_files_per_trigger)
    else:
        start(max_files_per_trigger)
    return cutter.result()


def stream_count_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Panes of 10 transactions per account from the transaction stream, partial panes
    flushed at end of input: ``email, pane, n_records, first_received_at, last_received_at``."""
    panes = run_pane_stream(spark, table_path(folder, "txn_records"), work_dir(spark, "stream_panes"))
    return panes.select("email", *PANE_COLUMNS)


def stream_final_flush(spark: SparkSession, folder: str) -> DataFrame:
    """The partial panes that only the end-of-input flush releases: ``email, pane, n_records``."""
    panes = run_pane_stream(spark, table_path(folder, "txn_records"), work_dir(spark, "stream_panes"))
    return panes.where("flushed").select("email", "pane", "n_records")


def run_window_stream(
    spark: SparkSession,
    source: str,
    out: str,
    size: int = 5,
    end_of_input: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cut the transactions available under ``source`` into windows of ``size``
    consecutive rows across all keys, summing memory; complete windows are written
    at once, and with ``end_of_input`` the last partial one is flushed.
    Returns ``window, n_records, memory`` for every window written so far."""
    prepare_marker_folder(spark, f"{out}/markers")
    cutter = PaneCutter(spark, out, None, size, sums=("memory",))

    def start(max_files: int | None):
        txn = stream_table(spark, source, TXN_RECORDS, max_files).select("received_at", "id", "memory")
        rows = with_end_marker(txn, spark, f"{out}/markers", watermark=False)
        run_available(rows.writeStream.foreachBatch(cutter).option("checkpointLocation", f"{out}/_checkpoint"))

    if end_of_input:
        run_to_end(spark, f"{out}/markers", start, max_files_per_trigger)
    else:
        start(max_files_per_trigger)
    return cutter.result().select(F.col("pane").alias("window"), "n_records", "memory")


def stream_count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of 5 consecutive transactions across all accounts from the transaction
    stream, with the sum of memory: ``window, n_records, memory``."""
    return run_window_stream(spark, table_path(folder, "txn_records"), work_dir(spark, "stream_windows"))

# ---------------------------------------------------------------------------
# Final results stated in DuckDB SQL over views named like the tables.
# ---------------------------------------------------------------------------

STREAM_FINAL_FLUSH_SQL = """
SELECT email, (count(*) - 1) // 10 AS pane, count(*) % 10 AS n_records
FROM txn_records WHERE email IS NOT NULL
GROUP BY email HAVING count(*) % 10 <> 0
"""
STREAM_COUNT_WINDOWS_SQL = """
SELECT (rn - 1) // 5 AS "window", count(*) AS n_records, sum(memory) AS memory
FROM (SELECT memory, row_number() OVER (ORDER BY received_at, id) AS rn FROM txn_records)
GROUP BY 1
"""
