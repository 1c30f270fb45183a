"""Last known values and as-of joins against brute force, with keys that span several tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexrec.operators.asof import asof_join, carry_forward


@pytest.fixture
def small_tasks(spark):
    """Range sorts over more tasks than keys, so that the common key is split."""
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def latest(cars: list[tuple], key, time):
    known = [(t, make) for k, t, make in cars if k is not None and t is not None and time is not None and k == key and t <= time]
    return max(known, default=(None, None))


@pytest.mark.parametrize("seed", range(3))
def test_asof_join_matches_brute_force(spark, small_tasks, seed):
    draw = random.Random(seed)
    keys = [7] * 12 + [1, 2, 3, None]
    txn = [(draw.choice(keys), draw.randrange(400), i) for i in range(400)] + [(7, None, 400), (2, 5, 401), (2, 5, 401)]
    cars = {(draw.choice(keys), draw.randrange(400) if draw.random() < 0.95 else None) for _ in range(25 * (seed + 1))}
    cars = [(k, t, f"make {k} {t}") for k, t in cars] * 2
    left = spark.createDataFrame(txn, "id long, at long, n long")
    right = spark.createDataFrame(cars, "id long, at long, make string")
    joined = asof_join(left, right, "id", "id", "at", "at", "car")
    assert joined.select(F.spark_partition_id()).distinct().count() > 1
    got = sorted((r.n, r.id, r.at, (r.car.at, r.car.make) if r.car else (None, None)) for r in joined.collect())
    assert got == sorted((n, k, t, latest(cars, k, t)) for k, t, n in txn)


def test_carried_values_and_next_times(spark, small_tasks):
    draw = random.Random(4)
    rows = [(draw.choice(["hot"] * 9 + ["a", None]), t, t if draw.random() < 0.05 else None) for t in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): (r.v, r.following) for r in carry_forward(df, "k", ["t"], ["v"], until="following").collect()}
    assert len(got) == 300
    for k, t, _ in rows:
        past = [v for k2, t2, v in rows if k2 == k and t2 <= t and v is not None]
        later = [t2 for k2, t2, _ in rows if k2 == k and t2 > t]
        assert got[k, t] == (past[-1] if past else None, min(later, default=None))


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, at long")
    some = spark.createDataFrame([(1, 1)], "id long, at long")
    assert asof_join(none, some, "id", "id", "at", "at", "car").count() == 0
    assert [tuple(r) for r in asof_join(some, none, "id", "id", "at", "at", "car").collect()] == [(1, 1, None)]
