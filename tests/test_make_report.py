"""The stored monthly report is the same for any deliveries of the same records."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lexrec.plans.make_report import MakeReport
from lexrec.sources.tables import CAR_RECORDS, TXN_RECORDS, read_table


def txn(id_, received, month=1, amount="$1.10"):
    time = int(datetime(2024, month, 5).timestamp() * 1000)
    return (id_, "a", "b", "c", "F", time, amount, 0.1, 0.2, datetime(2024, 1, 1) + timedelta(hours=received))


def car(id_, received, make="Ford ", cost=3.3):
    return (id_, "m", make, "city", 0, cost, 0.1, datetime(2024, 1, 1) + timedelta(hours=received))


def deliver(spark, report, name, txns=(), cars=()):
    report.deliver(spark.createDataFrame(list(txns), TXN_RECORDS), spark.createDataFrame(list(cars), CAR_RECORDS), name)
    return {(r.make, r.month.month): (r.transactions, round(r.amount, 9), round(r.activity_cost, 9)) for r in report.read().collect()}


def test_corrections_take_back_what_earlier_versions_added(spark):
    report = MakeReport(spark, tempfile.mkdtemp(prefix="run-"))
    assert deliver(spark, report, "1", [txn(1, 1), txn(2, 1)]) == {}
    assert deliver(spark, report, "2", [], [car(1, 1)]) == {("FORD", 1): (1, 1.1, 5.0)}
    # A later version moves the month; an older one that comes late changes nothing.
    assert deliver(spark, report, "3", [txn(1, 5, month=2)]) == {("FORD", 2): (1, 1.1, 5.0)}
    assert deliver(spark, report, "4", [txn(1, 4, month=3)]) == {("FORD", 2): (1, 1.1, 5.0)}
    # The same rows again, under the same name and under another.
    assert deliver(spark, report, "3", [txn(1, 5, month=2)]) == {("FORD", 2): (1, 1.1, 5.0)}
    assert deliver(spark, report, "5", [txn(1, 5, month=2)], [car(1, 1)]) == {("FORD", 2): (1, 1.1, 5.0)}
    moved = deliver(spark, report, "6", [txn(3, 1, amount="bad")], [car(1, 9, make=None), car(2, 1), car(3, 1)])
    assert moved == {("", 2): (1, 1.1, 5.0), ("FORD", 1): (1, 1.1, 5.0)}


@pytest.mark.parametrize("folder_name", ["odd"])
def test_any_split_gives_the_same_report(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    txns, cars = read_table(spark, folder, "txn_records"), read_table(spark, folder, "car_records")
    results = []
    for parts in (1, 3):
        report = MakeReport(spark, tempfile.mkdtemp(prefix="run-"))
        for part in range(parts):
            # Rows are dealt by a hash, so versions of a record come in any order.
            report.deliver(
                txns.where(F.pmod(F.xxhash64("id", "received_at"), F.lit(parts)) == part),
                cars.where(F.pmod(F.xxhash64("car_id", "received_at"), F.lit(parts)) == parts - 1 - part),
                str(part),
            )
        results.append(sorted(map(tuple, report.read().collect())))
    assert results[0] == results[1]


def test_a_delivery_that_was_cut_off_is_finished_first(spark, monkeypatch):
    report = MakeReport(spark, tempfile.mkdtemp(prefix="run-"))
    deliver(spark, report, "1", [txn(1, 1)], [car(1, 1)])
    with monkeypatch.context() as broken:
        broken.setattr(report.cars, "merge", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliver(spark, report, "2", [txn(2, 1)], [car(2, 1, cost=1.3)])
    with pytest.raises(RuntimeError, match="'2' was cut off"):
        deliver(spark, report, "3")
    assert deliver(spark, report, "2", [txn(2, 1)], [car(2, 1, cost=1.3)]) == {("FORD", 1): (2, 2.2, 8.0)}
    assert deliver(spark, report, "3", [txn(2, 2, amount="$2.10")]) == {("FORD", 1): (2, 3.2, 9.0)}
