"""Count panes and windows against brute force, under different partitionings."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from lexrec.operators.panes import assign_panes, join_within_panes, number_rows
from lexrec.operators.sketches import approx_distinct, approx_top
from lexrec.operators.versions import latest_by_key

T0 = dt.datetime(2024, 1, 1)


def keyed_rows(n: int, seed: int = 7) -> list[tuple]:
    # One key holds a third of the rows, as a hot account would; some rows repeat.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = 0 if rnd.random() < 0.33 else rnd.randint(1, 40)
        rows.append((k, T0 + dt.timedelta(seconds=rnd.randint(0, 5000)), i))
    rows += rows[:20]
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_number_rows_matches_brute_force(spark, partitions):
    rows = keyed_rows(3000)
    df = spark.createDataFrame(rows, "k long, t timestamp, i long").repartition(partitions)
    got = number_rows(df, ["t", "i"], ["k"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "i"]).sort_values(["k", "t", "i"], kind="stable")
    pdf["rank"] = pdf.groupby("k").cumcount() + 1
    merged = got.sort_values(["k", "t", "i", "rank"]).reset_index(drop=True)
    expected = pdf.sort_values(["k", "t", "i", "rank"]).reset_index(drop=True)
    assert (merged[["k", "i", "rank"]].values == expected[["k", "i", "rank"]].values).all()
    glob = number_rows(df, ["t", "i"]).toPandas()
    assert sorted(glob["rank"]) == list(range(1, len(rows) + 1))


def test_null_keys_are_numbered_as_a_group(spark):
    rows = [(None, 3), (None, 1), (1, 2), (None, 2)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted((r.k is None, r.v, r.rank) for r in number_rows(df, ["v"], ["k"]).collect())
    assert got == [(False, 2, 1), (True, 1, 1), (True, 2, 2), (True, 3, 3)]


def test_fixture_panes_and_windows(spark):
    seq = [(1, 1), (1, 2), (2, 3), (1, 4), (1, 5), (2, 6), (1, 7), (1, 8), (1, 9)]
    df = spark.createDataFrame(seq, "k long, v long")
    panes = assign_panes(df, ["k"], ["v"], 3).groupBy("k", "pane").agg({"v": "collect_list"}).collect()
    got = sorted((r.k, r.pane, sorted(r[2])) for r in panes)
    assert got == [(1, 0, [1, 2, 4]), (1, 1, [5, 7, 8]), (1, 2, [9]), (2, 0, [3, 6])]
    windows = assign_panes(df, [], ["v"], 3, pane="w").groupBy("w").sum("v").collect()
    assert sorted(tuple(r) for r in windows) == [(0, 6), (1, 15), (2, 24)]


def test_join_within_panes_fixture(spark):
    # Key 1 arrives as a1, b1, a2, b2, a3 and key 2 as a4 (a left, b right); panes of 3.
    left = spark.createDataFrame([(1, 1, "a1"), (1, 3, "a2"), (1, 5, "a3"), (2, 6, "a4")], "k long, t long, n string")
    right = spark.createDataFrame([(1, 2, "b1"), (1, 4, "b2")], "k long, t long, n string")
    got = join_within_panes(left, right, "k", "k", "t", 3, [left.n.alias("l")], [right.n.alias("r")])
    assert sorted((r.l, r.r) for r in got.collect()) == [("a1", "b1"), ("a2", "b1"), ("a3", "b2")]


def test_latest_by_key(spark):
    rows = [(1, T0, "old"), (1, T0 + dt.timedelta(1), "new"), (1, T0 + dt.timedelta(1), "new"), (2, T0, "only")]
    df = spark.createDataFrame(rows, "id long, received_at timestamp, v string")
    assert sorted(tuple(r)[::2] for r in latest_by_key(df, "id").collect()) == [(1, "new"), (2, "only")]


def test_sketches_within_bounds(spark):
    rnd = random.Random(3)
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(50_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    exact = pd.Series(words).value_counts()
    est = approx_distinct(df).collect()[0][0]
    assert abs(est - exact.size) <= 0.05 * exact.size
    top = approx_top(df, 10, capacity=200).toPandas()
    n = len(words)
    tenth = exact.sort_values(ascending=False).iloc[9]
    for pk, hits in zip(top.pk, top.hits):
        assert abs(exact[pk] - hits) <= n / 201
        assert exact[pk] >= tenth - n / 201
