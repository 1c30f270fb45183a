"""Streams over the test tables split into ordered files, one file per micro-batch,
with a restart halfway, equal the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexrec.operators.panes import count_panes
from lexrec.plans.windows import windows_of
from lexrec.plans.word_jobs import word_counts
from lexrec.sources.tables import read_table
from lexrec.streaming.panes import run_pane_stream, run_window_stream
from lexrec.streaming.words import run_word_count_stream

PARTS = 4


def split_in_order(df, order_col, folder, parts=PARTS):
    """Write ``df`` as ``parts`` files in ``order_col`` order; returns the file folders."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths, source, upto):
    for p in paths[:upto]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture(scope="module")
def txn(spark, sf001):
    return read_table(spark, sf001, "txn_records")


def test_panes_over_many_batches(spark, txn):
    base = tempfile.mkdtemp(prefix="run-")
    paths = split_in_order(txn, "received_at", f"{base}/parts")
    source, out = f"{base}/in", f"{base}/out"
    feed(spark, paths, source, 2)
    run_pane_stream(spark, source, out, end_of_input=False, max_files_per_trigger=1)
    feed(spark, paths[2:], source, 2)
    got = run_pane_stream(spark, source, out, end_of_input=True, max_files_per_trigger=1).drop("flushed")
    keyed = txn.where(F.col("email").isNotNull())
    expected = count_panes(keyed, "email", ["received_at", "id"], 10, "received_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_windows_over_many_batches(spark, txn):
    base = tempfile.mkdtemp(prefix="run-")
    paths = split_in_order(txn, "received_at", f"{base}/parts")
    source, out = f"{base}/in", f"{base}/out"
    feed(spark, paths, source, 3)
    run_window_stream(spark, source, out, end_of_input=False, max_files_per_trigger=1)
    feed(spark, paths[3:], source, 1)
    got = run_window_stream(spark, source, out, max_files_per_trigger=1)
    expected = windows_of(txn, 5).select("window", "n_records", "memory")
    joined = got.alias("g").join(expected.alias("e"), "window", "full")
    bad = joined.where(
        F.col("g.n_records").isNull()
        | F.col("e.n_records").isNull()
        | (F.col("g.n_records") != F.col("e.n_records"))
        | (F.abs(F.coalesce(F.col("g.memory"), F.lit(0.0)) - F.coalesce(F.col("e.memory"), F.lit(0.0))) > 1e-6)
    )
    assert bad.count() == 0


def test_word_counts_over_many_batches(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    base = tempfile.mkdtemp(prefix="run-")
    paths = split_in_order(lines, "line_id", f"{base}/parts")
    source, out = f"{base}/in", f"{base}/out"
    feed(spark, paths, source, 1)
    run_word_count_stream(spark, source, out, max_files_per_trigger=1)
    feed(spark, paths[1:], source, 3)
    got = run_word_count_stream(spark, source, out, max_files_per_trigger=1)
    expected = word_counts(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_pane_pairs_over_many_batches(spark, txn, sf001):
    from lexrec.streaming.records import run_pane_pair_stream

    cars = read_table(spark, sf001, "car_records")
    base = tempfile.mkdtemp(prefix="run-")
    txn_parts = split_in_order(txn, "received_at", f"{base}/tparts")
    car_parts = split_in_order(cars, "received_at", f"{base}/cparts")
    tsrc, csrc, out = f"{base}/tin", f"{base}/cin", f"{base}/out"
    feed(spark, txn_parts, tsrc, 4)
    feed(spark, car_parts, csrc, 4)
    got = run_pane_pair_stream(spark, tsrc, csrc, out, size=3, max_files_per_trigger=1)
    # Small panes make pane boundaries frequent; the batch form with the same size.
    from lexrec.operators.panes import join_within_panes as pair_in_panes

    expected = pair_in_panes(
        txn, cars, "id", "car_id", "received_at", 3,
        [F.col("received_at").alias("txn_received_at")], [F.col("received_at").alias("car_received_at")],
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_incremental_ranking_over_many_batches(spark, sf001):
    from lexrec.operators import dictionary
    from lexrec.plans.word_jobs import SHIFTED_INNER, WordJob, rank_words
    from lexrec.plans.word_store import WordCountStore
    from lexrec.sources.tables import TEXT_LINES
    from lexrec.streaming.sources import run_available, stream_table
    from lexrec.streaming.words import RankRefresher, latest_batch

    lines = read_table(spark, sf001, "text_lines")
    lexicon = read_table(spark, sf001, "lexicon_lines")
    base = tempfile.mkdtemp(prefix="run-")
    paths = split_in_order(lines, "line_id", f"{base}/parts", parts=6)
    source, out = f"{base}/in", f"{base}/out"
    feed(spark, paths, source, 6)
    # A wide outer ranking makes the top change between micro-batches.
    job = WordJob("wide", SHIFTED_INNER.steps, ".*", 25, "outer")
    store = WordCountStore(spark, f"{out}/counts", steps=job.steps, pattern=job.pattern)
    refresher = RankRefresher(store, "rank", job, dictionary.entries(lexicon), out)
    run_available(
        stream_table(spark, source, TEXT_LINES, 1)
        .writeStream.foreachBatch(refresher)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    got = latest_batch(spark, f"{out}/ranking")
    expected = rank_words(lines, lexicon, job)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_dedupe_and_joins_over_many_batches(spark, txn, sf001):
    from lexrec.plans.records import dedupe_transactions
    from lexrec.streaming.records import run_dedupe_stream, run_inner_join_stream, run_outer_join_stream

    cars = read_table(spark, sf001, "car_records")
    base = tempfile.mkdtemp(prefix="run-")
    txn_parts = split_in_order(txn, "received_at", f"{base}/tparts")
    car_parts = split_in_order(cars, "received_at", f"{base}/cparts")
    tsrc, csrc = f"{base}/tin", f"{base}/cin"
    feed(spark, txn_parts, tsrc, 2)
    feed(spark, car_parts, csrc, 2)
    for name, run in [("d", lambda o: run_dedupe_stream(spark, tsrc, o, 1)),
                      ("i", lambda o: run_inner_join_stream(spark, tsrc, csrc, o, 1)),
                      ("o", lambda o: run_outer_join_stream(spark, tsrc, csrc, o, False, 1))]:
        run(f"{base}/{name}")
    feed(spark, txn_parts[2:], tsrc, 2)
    feed(spark, car_parts[2:], csrc, 2)
    deduped = run_dedupe_stream(spark, tsrc, f"{base}/d", 1)
    inner = run_inner_join_stream(spark, tsrc, csrc, f"{base}/i", 1)
    outer = run_outer_join_stream(spark, tsrc, csrc, f"{base}/o", True, 1)

    def same(a, b):
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    assert same(deduped, dedupe_transactions(spark, sf001))
    t = txn.select("id", "email", "amount", F.col("received_at").alias("txn_received_at"))
    c = cars.select("car_id", "car_make", "cost", F.col("received_at").alias("car_received_at"))
    assert same(inner, t.join(c, F.col("id") == F.col("car_id")).select(*inner.columns))
    full = t.select("id", "txn_received_at").join(
        c.select("car_id", "car_received_at"), F.col("id") == F.col("car_id"), "full"
    )
    assert same(outer, full.select(*outer.columns))


@pytest.mark.parametrize("job", ["panes", "windows", "pairs", "outer join"])
def test_files_that_arrive_before_the_end_is_marked_are_not_lost(spark, txn, sf001, monkeypatch, job):
    """With one file per micro-batch, more files come in after the backlog was worked off."""
    from lexrec.operators.panes import join_within_panes
    from lexrec.streaming import records, sources

    cars = read_table(spark, sf001, "car_records")
    base = tempfile.mkdtemp(prefix="run-")
    txn_parts = split_in_order(txn, "received_at", f"{base}/tparts", 5)
    car_parts = split_in_order(cars, "received_at", f"{base}/cparts", 2)
    source, car_source, out = f"{base}/in", f"{base}/cin", f"{base}/out"
    feed(spark, txn_parts, source, 2)
    feed(spark, car_parts, car_source, 2)
    mark = sources.mark_end_of_input

    def late_files_then_mark(*args):
        feed(spark, txn_parts[2:], source, 3)
        mark(*args)

    monkeypatch.setattr(sources, "mark_end_of_input", late_files_then_mark)
    received = F.col("received_at")
    if job == "panes":
        got = run_pane_stream(spark, source, out, max_files_per_trigger=1).drop("flushed")
        expected = count_panes(txn.where("email is not null"), "email", ["received_at", "id"], 10, "received_at")
    elif job == "windows":
        got = run_window_stream(spark, source, out, max_files_per_trigger=1).select("window", "n_records")
        expected = windows_of(txn, 5).select("window", "n_records")
    elif job == "pairs":
        # A pane that never fills holds all pairs of an id until the end.
        got = records.run_pane_pair_stream(spark, source, car_source, out, 10**6, max_files_per_trigger=1)
        expected = join_within_panes(
            txn, cars, "id", "car_id", "received_at", 10**6, [received.alias("txn_received_at")], [received.alias("car_received_at")]
        )
    else:
        got = records.run_outer_join_stream(spark, source, car_source, out, True, 1)
        expected = txn.select("id", received.alias("txn_received_at")).join(
            cars.select("car_id", received.alias("car_received_at")), F.col("id") == F.col("car_id"), "full"
        )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_numbering_goes_on_without_a_join_on_the_key_alone(spark, txn):
    from lexrec.operators.panes import number_rows

    earlier = txn.where("email is not null").groupBy("email").agg(F.count("*").alias("n"))
    numbered = number_rows(txn.select("email", "received_at", "id"), ["received_at", "id"], ["email"], after=earlier)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("__pid" in line for line in joins)
    ranks = numbered.groupBy("email").agg(F.min("rank").alias("first"), F.max("rank").alias("last"), F.count("*").alias("rows"))
    ranks = ranks.join(earlier, "email", "left").where("last <> rows + coalesce(n, 0) or first <> coalesce(n, 0) + 1")
    assert ranks.count() == 0
