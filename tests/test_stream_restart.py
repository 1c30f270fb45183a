"""Streams fed in several files with a stop and restart in between equal their batch forms.

The transaction rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lexrec.operators.panes import count_panes
from lexrec.plans.state import CurrentStateTable
from lexrec.sources.tables import TXN_RECORDS
from lexrec.streaming.panes import run_pane_stream, run_window_stream

T0 = dt.datetime(2024, 1, 1)
BATCHES = [[(1, 1), (1, 2), (2, 3)], [(1, 4), (1, 5), (2, 6)], [(1, 7), (1, 8), (1, 9)]]


def txn_rows(batch):
    return [
        (v, "Ann", None, f"k{k}@example.com", "F", 1704067200000 + v, "$1.00", 1.0, float(v), T0 + dt.timedelta(seconds=v))
        for k, v in batch
    ]


def write_batch(spark, folder, batch, i):
    spark.createDataFrame(txn_rows(batch), TXN_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_panes_survive_restart_and_flush_at_end(spark):
    base = tempfile.mkdtemp(prefix="run-")
    source, out = f"{base}/in", f"{base}/out"
    write_batch(spark, source, BATCHES[0], 0)
    write_batch(spark, source, BATCHES[1], 1)
    early = run_pane_stream(spark, source, out, size=3, end_of_input=False)
    assert sorted((r.email, r.pane, r.n_records) for r in early.collect()) == [("k1@example.com", 0, 3)]
    write_batch(spark, source, BATCHES[2], 2)
    final = run_pane_stream(spark, source, out, size=3, end_of_input=True)
    got = sorted((r.email, r.pane, r.n_records, r.flushed) for r in final.collect())
    assert got == [
        ("k1@example.com", 0, 3, False),
        ("k1@example.com", 1, 3, False),
        ("k1@example.com", 2, 1, True),
        ("k2@example.com", 0, 2, True),
    ]
    everything = spark.createDataFrame([r for b in BATCHES for r in txn_rows(b)], TXN_RECORDS)
    batch = count_panes(everything, "email", ["received_at", "id"], 3, "received_at")
    assert sorted(map(tuple, final.drop("flushed").collect())) == sorted(map(tuple, batch.collect()))


def test_windows_continue_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-")
    source, out = f"{base}/in", f"{base}/out"
    write_batch(spark, source, BATCHES[0], 0)
    write_batch(spark, source, BATCHES[1][:1], 1)
    early = run_window_stream(spark, source, out, size=3, end_of_input=False)
    assert sorted((r.window, r.n_records, r.memory) for r in early.collect()) == [(0, 3, 6.0)]
    write_batch(spark, source, BATCHES[1][1:], 2)
    write_batch(spark, source, BATCHES[2][:2], 3)
    result = run_window_stream(spark, source, out, size=3)
    got = sorted((r.window, r.n_records, r.memory) for r in result.collect())
    assert got == [(0, 3, 6.0), (1, 3, 15.0), (2, 2, 15.0)]


def test_current_state_merge_is_idempotent_and_order_free(spark):
    rows = [r for b in BATCHES for r in txn_rows(b)]
    newer = [(1, "Ann", None, "k1@example.com", "F", 0, "$2.00", 1.0, 1.0, T0 + dt.timedelta(days=1))]
    a = spark.createDataFrame(rows, TXN_RECORDS)
    b = spark.createDataFrame(newer, TXN_RECORDS)
    one = CurrentStateTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", "id")
    assert one.merge(a, "a") and one.merge(b, "b")
    assert not one.merge(a, "a")
    two = CurrentStateTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", "id")
    two.merge(b, "b")
    two.merge(a, "a")
    assert sorted(map(tuple, one.read().collect())) == sorted(map(tuple, two.read().collect()))
    assert one.read().where(F.col("id") == 1).collect()[0].amount == "$2.00"
    assert one.read().count() == 9


def test_delta_tables_compact_without_changing_results(spark):
    from lexrec.plans.word_store import WordCountStore

    lines = [(i, f"w{i % 7} common x{i % 3}") for i in range(40)]
    store = WordCountStore(spark, tempfile.mkdtemp(prefix="run-") + "/s")
    store.compact_every = 3
    for start in range(0, 40, 5):
        batch = spark.createDataFrame(lines[start:start + 5], "line_id long, text string")
        assert store.merge(batch, f"b{start}")
    assert not store.merge(spark.createDataFrame(lines[:5], "line_id long, text string"), "b0")
    got = dict((r.pk, r.hits) for r in store.read().collect())
    assert got["common"] == 40 and got["w0"] == 6 and got["x0"] == 14
    store.compact()
    assert dict((r.pk, r.hits) for r in store.read().collect()) == got


def test_unlogged_delta_from_a_crash_is_ignored(spark):
    rows = [r for b in BATCHES for r in txn_rows(b)]
    table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", "id")
    assert table.merge(spark.createDataFrame(rows[:4], TXN_RECORDS), "first")
    # A crash after writing the next delta but before logging it leaves an orphan folder.
    orphan = spark.createDataFrame(rows[4:], TXN_RECORDS)
    orphan.write.parquet(f"{table.path}/delta/v=2")
    assert table.read().count() == 4
    assert table.merge(spark.createDataFrame(rows[4:], TXN_RECORDS), "second")
    assert table.read().count() == 9
