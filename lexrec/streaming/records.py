"""Record jobs on streams: keyed loading with quarantine, de-duplication,
current-state upserts and stream-stream joins.

``foreachBatch`` sinks write by batch id (``.../batch=<id>``) in overwrite mode,
so a micro-batch replayed after a restart replaces its own output instead of
adding to it; the file sink is exactly-once by its own log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.functions.numeric import AMOUNT_OK_SQL, AMOUNT_TEXT_SQL
from lexrec.functions.numeric import clean_currency, epoch_millis_to_time
from lexrec.operators import validate
from lexrec.operators.panes import number_rows, pane_pairs
from lexrec.plans.state import CurrentStateTable
from lexrec.session import work_dir
from lexrec.sources.tables import CAR_RECORDS, TXN_RECORDS, table_path
from lexrec.streaming.sources import (
    END,
    prepare_marker_folder,
    run_available,
    run_to_end,
    stream_table,
    with_end_marker,
)


def keyed_transactions(valid_raw: DataFrame) -> DataFrame:
    """Valid raw transactions keyed by id (as text) and stamped with their event time."""
    return valid_raw.select(
        F.col("id").cast("string").alias("key"),
        epoch_millis_to_time("time").alias("event_time"),
        "id", "first_name", "last_name", "email", "gender",
        clean_currency("amount").alias("amount"),
        "match", "memory", "received_at",
    )


def keyed_cars(valid_raw: DataFrame) -> DataFrame:
    """Valid raw car records keyed by car_id (as text) and stamped with their event time."""
    return valid_raw.select(
        F.col("car_id").cast("string").alias("key"),
        epoch_millis_to_time("car_time").alias("event_time"),
        "car_id", "car_model", "car_make", "city", "cost", "promo", "received_at",
    )


class SplitWriter:
    """``foreachBatch`` function writing valid keyed rows and quarantined rows by batch id."""

    def __init__(self, out: str, reason, keyed, quarantined):
        self.out = out
        self.reason = reason
        self.keyed = keyed
        self.quarantined = quarantined

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantined(batch).write.mode("overwrite").parquet(f"{self.out}/quarantine/batch={batch_id}")
        valid = batch.where(self.reason(batch).isNull())
        self.keyed(valid).write.mode("overwrite").parquet(f"{self.out}/rows/batch={batch_id}")


def _run_split(
    spark: SparkSession, source: str, schema, out: str, writer: SplitWriter, table: str = "rows"
) -> DataFrame:
    run_available(
        stream_table(spark, source, schema)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return spark.read.parquet(f"{out}/{table}").drop("batch")


def stream_load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction stream validated, typed, keyed by id and stamped with event time.

    No watermark is set, so no row is dropped however late it arrives; invalid
    rows go to the quarantine table.
    """
    out = work_dir(spark, "stream_load_transactions")
    writer = SplitWriter(out, validate.transaction_reason, keyed_transactions, validate.quarantined_transactions)
    return _run_split(spark, table_path(folder, "txn_records"), TXN_RECORDS, out, writer)


def stream_load_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The car stream validated, typed, keyed by car_id and stamped with event time."""
    out = work_dir(spark, "stream_load_cars")
    writer = SplitWriter(out, validate.car_reason, keyed_cars, validate.quarantined_cars)
    return _run_split(spark, table_path(folder, "car_records"), CAR_RECORDS, out, writer)


def stream_quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table the streaming transaction load writes: each failing row's
    ``id, received_at, amount`` and the first check it fails."""
    out = work_dir(spark, "stream_load_transactions")
    writer = SplitWriter(out, validate.transaction_reason, keyed_transactions, validate.quarantined_transactions)
    return _run_split(spark, table_path(folder, "txn_records"), TXN_RECORDS, out, writer, "quarantine")


def stream_quarantine_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table the streaming car load writes: ``car_id, received_at, reason``."""
    out = work_dir(spark, "stream_load_cars")
    writer = SplitWriter(out, validate.car_reason, keyed_cars, validate.quarantined_cars)
    return _run_split(spark, table_path(folder, "car_records"), CAR_RECORDS, out, writer, "quarantine")


def run_dedupe_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each distinct transaction under ``source`` once, appending to ``out/rows``.

    Rows equal in (id, received_at) are identical copies, so that pair is the
    de-duplication key the state keeps; there is no watermark, so a copy is
    recognised at any distance.
    """
    passed = stream_table(spark, source, TXN_RECORDS, max_files_per_trigger).dropDuplicates(
        ["id", "received_at"]
    )
    run_available(
        passed.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/rows")
    )
    return spark.read.schema(TXN_RECORDS).parquet(f"{out}/rows")


def stream_dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction stream without re-delivered rows, however late the copy arrives."""
    return run_dedupe_stream(spark, table_path(folder, "txn_records"), work_dir(spark, "stream_dedupe_transactions"))


class UpsertWriter:
    """``foreachBatch`` function merging each micro-batch into a current-state table."""

    def __init__(self, table: CurrentStateTable, query: str):
        self.table = table
        self.query = query

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, batch_id=f"{self.query}:{batch_id}")


def stream_upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch of the transaction stream merged into a table keyed by id,
    the newest received version winning; replayed batches change nothing."""
    out = work_dir(spark, "stream_upsert_transactions")
    table = CurrentStateTable(spark, f"{out}/current", "id")
    run_available(
        stream_table(spark, table_path(folder, "txn_records"), TXN_RECORDS)
        .writeStream.foreachBatch(UpsertWriter(table, "transactions"))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return table.read()


def stream_upsert_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch of the car stream merged into a table keyed by car_id, the
    newest received version winning; replayed batches change nothing."""
    out = work_dir(spark, "stream_upsert_cars")
    table = CurrentStateTable(spark, f"{out}/current", "car_id")
    run_available(
        stream_table(spark, table_path(folder, "car_records"), CAR_RECORDS)
        .writeStream.foreachBatch(UpsertWriter(table, "cars"))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return table.read()


def received_within(within: str) -> Column:
    """True for a transaction and a car that were received at most ``within`` apart."""
    apart = F.expr(f"interval {within}")
    t, c = F.col("txn_received_at"), F.col("car_received_at")
    return (t >= c - apart) & (t <= c + apart)


def inner_join_stream(txn: DataFrame, cars: DataFrame, within: str | None = None, delay: str = "1 minute") -> DataFrame:
    """Every pair of ``txn`` and ``cars`` with id = car_id.

    Without a bound, all rows stay in the join state, so a pair is found whenever its
    second row arrives. With ``within``, such as ``1 hour``, only rows received at most
    that far apart pair up, and older rows leave the state. Rows may then arrive out of
    order by ``delay`` at most.
    """
    on = F.col("id") == F.col("car_id")
    if within is None:
        return txn.join(cars, on)
    return txn.withWatermark("txn_received_at", delay).join(
        cars.withWatermark("car_received_at", delay), on & received_within(within)
    )


def run_inner_join_stream(
    spark: SparkSession,
    txn_source: str,
    car_source: str,
    out: str,
    max_files_per_trigger: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Join the transaction and car streams on id = car_id, without a time bound unless
    ``within`` gives one; each pair is written once by the file sink."""
    txn = stream_table(spark, txn_source, TXN_RECORDS, max_files_per_trigger).select(
        "id", "email", "amount", F.col("received_at").alias("txn_received_at")
    )
    cars = stream_table(spark, car_source, CAR_RECORDS, max_files_per_trigger).select(
        "car_id", "car_make", "cost", F.col("received_at").alias("car_received_at")
    )
    pairs = inner_join_stream(txn, cars, within).select(
        "id", "email", "amount", "txn_received_at", "car_make", "cost", "car_received_at"
    )
    run_available(
        pairs.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("path", f"{out}/rows")
    )
    return spark.read.parquet(f"{out}/rows")


def stream_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction and car streams joined on id = car_id, every pair once, late rows included."""
    return run_inner_join_stream(
        spark, table_path(folder, "txn_records"), table_path(folder, "car_records"), work_dir(spark, "stream_join_inner")
    )


def outer_join_stream(
    spark: SparkSession, txn: DataFrame, cars: DataFrame, marker_folder: str, within: str | None = None, delay: str = "1 minute"
) -> DataFrame:
    """Full outer stream join of ``txn`` (``id, txn_received_at``) and ``cars``
    (``car_id, car_received_at``).

    Unmatched rows are released at end of input. With ``within`` and ``delay``, as in
    ``inner_join_stream``, they are released and leave the state once no partner can come.
    """
    on = F.col("id") == F.col("car_id")
    if within is None:
        t = with_end_marker(txn, spark, marker_folder, control="__tctl", end="__tend")
        c = with_end_marker(cars, spark, marker_folder, control="__cctl", end="__cend")
        joined = t.join(c, on & (F.col("__tctl") == F.col("__cctl")), "full")
    else:
        t = with_end_marker(txn, spark, marker_folder, end="__tend", clock="txn_received_at", delay=delay)
        c = with_end_marker(cars, spark, marker_folder, end="__cend", clock="car_received_at", delay=delay)
        joined = t.join(c, on & received_within(within), "full")
    return joined.where(
        ~F.coalesce(F.col("__tend"), F.lit(False)) & ~F.coalesce(F.col("__cend"), F.lit(False))
    ).select("id", "txn_received_at", "car_id", "car_received_at")


def run_outer_join_stream(
    spark: SparkSession,
    txn_source: str,
    car_source: str,
    out: str,
    end_of_input: bool = True,
    max_files_per_trigger: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Fully outer-join the transaction and car streams on id = car_id, without a time
    bound unless ``within`` gives one; with ``end_of_input``, mark the end so that
    unmatched rows are written once."""
    prepare_marker_folder(spark, f"{out}/markers")

    def start(max_files: int | None):
        txn = stream_table(spark, txn_source, TXN_RECORDS, max_files).select(
            "id", F.col("received_at").alias("txn_received_at")
        )
        cars = stream_table(spark, car_source, CAR_RECORDS, max_files).select(
            "car_id", F.col("received_at").alias("car_received_at")
        )
        rows = outer_join_stream(spark, txn, cars, f"{out}/markers", within)
        run_available(
            rows.writeStream.format("parquet")
            .option("checkpointLocation", f"{out}/_checkpoint")
            .option("path", f"{out}/rows")
        )

    if end_of_input:
        run_to_end(spark, f"{out}/markers", start, max_files_per_trigger)
    else:
        start(max_files_per_trigger)
    return spark.read.parquet(f"{out}/rows")


def stream_join_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction and car streams fully outer-joined on id = car_id; unmatched rows
    appear once, when input ends."""
    return run_outer_join_stream(
        spark, table_path(folder, "txn_records"), table_path(folder, "car_records"), work_dir(spark, "stream_join_outer")
    )


class PanePairer:
    """``foreachBatch`` function pairing left and right rows of one key inside panes.

    Both sides form one sequence per key (``k``) ordered by ``t``, left
    (``side`` 0) before right on ties, cut into panes of ``size``. The stored
    state is, for each key, how many rows it had and those of its open pane
    (fewer than ``size``). A micro-batch numbers its rows after them, emits the
    pairs of every pane that fills, and stores the state of its own keys only.
    An end-of-input marker releases the open panes' pairs.
    """

    def __init__(self, spark: SparkSession, out: str, size: int):
        self.spark = spark
        self.out = out
        self.size = size
        state = "k long, n long, open array<struct<t: timestamp, side: int>>"
        self.keys = CurrentStateTable(spark, f"{out}/keys", "k", order="n", schema=state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.keys.merged():
            # The state is written last, so a replayed micro-batch has nothing left to do.
            return
        ended = batch.where(F.col(END)).limit(1).count() > 0
        rows = batch.where(~F.col(END) & F.col("k").isNotNull()).select("k", "t", "side")
        known = self.keys.read()
        if not ended:
            known = known.join(rows.select("k").distinct(), "k", "left_semi")
        numbered = number_rows(rows, ["t", "side"], ["k"], rank="__r", after=known.select("k", "n"))
        pane = F.floor((F.col("__r") - 1) / self.size)
        waiting = known.select("k", F.floor(F.col("n") / self.size).alias("pane"), F.inline("open"))
        staged = f"{self.out}/staged/batch={batch_id}"
        numbered.select("k", "t", "side", pane.alias("pane")).unionByName(waiting).write.mode("overwrite").parquet(staged)
        panes = (
            self.spark.read.schema("k long, t timestamp, side int, pane long").parquet(staged)
            .groupBy("k", "pane").agg(F.collect_list(F.struct("t", "side")).alias("rows"))
        )
        full = F.size("rows") == self.size
        done = panes.where(F.lit(True) if ended else full).select("k", "pane", F.inline("rows"))
        pane_pairs(done, "k", "pane", "side", "t", "t").select(
            F.col("k").alias("id"),
            "pane",
            F.col("__p.l").alias("txn_received_at"),
            F.col("__p.r").alias("car_received_at"),
        ).write.mode("overwrite").parquet(f"{self.out}/rows/batch={batch_id}")
        # After the end, a key that goes on would begin a new pane.
        closed = F.lit(True) if ended else full
        self.keys.merge(
            panes.select(
                "k",
                (F.col("pane") * self.size + F.when(closed, self.size).otherwise(F.size("rows"))).alias("n"),
                F.when(closed, F.array().cast("array<struct<t: timestamp, side: int>>")).otherwise(F.col("rows")).alias("open"),
            ),
            str(batch_id),
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/rows").drop("batch")


def run_pane_pair_stream(
    spark: SparkSession,
    txn_source: str,
    car_source: str,
    out: str,
    size: int = 10,
    end_of_input: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pair the transactions and cars available under the two sources inside panes of
    ``size`` rows per id; with ``end_of_input``, then release the open panes."""
    prepare_marker_folder(spark, f"{out}/markers")
    pairer = PanePairer(spark, out, size)

    def start(max_files: int | None):
        txn = stream_table(spark, txn_source, TXN_RECORDS, max_files).select(
            F.col("id").alias("k"), F.col("received_at").alias("t"), F.lit(0).alias("side")
        )
        cars = stream_table(spark, car_source, CAR_RECORDS, max_files).select(
            F.col("car_id").alias("k"), F.col("received_at").alias("t"), F.lit(1).alias("side")
        )
        rows = with_end_marker(txn.unionByName(cars), spark, f"{out}/markers", watermark=False)
        run_available(rows.writeStream.foreachBatch(pairer).option("checkpointLocation", f"{out}/_checkpoint"))

    if end_of_input:
        run_to_end(spark, f"{out}/markers", start, max_files_per_trigger)
    else:
        start(max_files_per_trigger)
    return pairer.result()


def stream_join_within_panes(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Transaction and car streams paired by id only inside the same pane of ``size``
    rows per id; a pane's pairs are emitted when it fills or at end of input."""
    return run_pane_pair_stream(
        spark,
        table_path(folder, "txn_records"),
        table_path(folder, "car_records"),
        work_dir(spark, "stream_join_within_panes"),
        size,
    )

# ---------------------------------------------------------------------------
# Final results stated in DuckDB SQL over views named like the tables.
# ---------------------------------------------------------------------------

_AMOUNT = AMOUNT_TEXT_SQL
_AMOUNT_OK = AMOUNT_OK_SQL
STREAM_LOAD_TRANSACTIONS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS key, make_timestamp(time * 1000) AS event_time, id, first_name, last_name,
       email, gender, CAST({_AMOUNT} AS DOUBLE) AS amount, match, memory, received_at
FROM txn_records
WHERE time IS NOT NULL AND match IS NOT NULL AND memory IS NOT NULL AND {_AMOUNT_OK}
"""
STREAM_LOAD_CARS_SQL = """
SELECT CAST(car_id AS VARCHAR) AS key, make_timestamp(car_time * 1000) AS event_time, car_id, car_model,
       car_make, city, cost, promo, received_at
FROM car_records
WHERE car_time IS NOT NULL AND cost IS NOT NULL AND promo IS NOT NULL
"""
STREAM_JOIN_INNER_SQL = """
SELECT t.id, t.email, t.amount, t.received_at AS txn_received_at, c.car_make, c.cost,
       c.received_at AS car_received_at
FROM txn_records t JOIN car_records c ON t.id = c.car_id
"""
STREAM_JOIN_OUTER_SQL = """
SELECT t.id, t.received_at AS txn_received_at, c.car_id, c.received_at AS car_received_at
FROM txn_records t FULL OUTER JOIN car_records c ON t.id = c.car_id
"""
