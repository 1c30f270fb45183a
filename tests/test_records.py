"""Record operators on rows built here (names, e-mails and amounts are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from lexrec.functions.numeric import clean_currency
from lexrec.operators import validate
from lexrec.sources.tables import CAR_RECORDS, TXN_RECORDS

T0 = dt.datetime(2024, 1, 1)

TXN = [
    (1, "Liz", "Ray", "liz@example.com", "F", 1666000000123, "$10.50", 1.0, 2.0, T0),
    (2, "Zoe", "Kim", "zoe@example.com", "F", 1666000001000, "$20.00", 2.0, 4.0, T0),
    (3, "Ezra", "Fox", "ezra@example.com", "M", 1666000002000, "5.25", 0.5, 8.0, T0),
    (4, "Hazel", "Orr", "hazel@example.com", "X", 1666000003000, "$1.00", 3.0, 1.0, T0),
    (6, None, None, None, None, None, "n/a", None, None, T0),
]
CARS = [
    (1, "MX-5", "Mazda", "Lyon", 1666000010000, 100.0, 0.5, T0),
    (2, "Swift", "Suzuki", "Oslo", 1666000011000, 200.0, 0.25, T0),
    (3, "Focus", "Ford", "Lima", 1666000012000, 300.0, 0.0, T0),
    (5, "Rodeo", "Isuzu", "Kobe", 1666000013000, 400.0, 0.75, T0),
    (7, None, None, None, None, 1.0, 0.1, T0),
]


@pytest.fixture(scope="module")
def txn(spark):
    return spark.createDataFrame(TXN, TXN_RECORDS)


@pytest.fixture(scope="module")
def cars(spark):
    return spark.createDataFrame(CARS, CAR_RECORDS)


@pytest.mark.parametrize(
    "text,value",
    [
        ("$12.50", 12.5), (" $7.00 ", 7.0), ("$$3.10", 3.1), ("-$5.00", -5.0), ("12.50", 12.5),
        ("1,234.56", None), ("USD 4.00", None), ("12..5", None), ("n/a", None), ("-", None),
        ("$", None), ("", None), (None, None),
    ],
)
def test_clean_currency(spark, text, value):
    got = spark.createDataFrame([(text,)], "a string").select(clean_currency("a")).collect()[0][0]
    assert got == value


def test_validation_splits_every_row(txn, cars):
    valid, bad = validate.valid_transactions(txn), validate.quarantined_transactions(txn)
    assert valid.count() + bad.count() == txn.count()
    assert [tuple(r)[2:] for r in bad.collect()] == [("n/a", "missing_time")]
    assert valid.where("id = 1").collect()[0].time == dt.datetime(2022, 10, 17, 9, 46, 40, 123000)
    assert [r.reason for r in validate.quarantined_cars(cars).collect()] == ["missing_car_time"]
