"""The stored state of bounded stream joins stops growing, and bounds lose no pair."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexrec.sources.tables import CAR_RECORDS, TXN_RECORDS
from lexrec.streaming import nearby
from lexrec.streaming.records import inner_join_stream, run_inner_join_stream, run_outer_join_stream
from lexrec.streaming.sources import run_available, stream_table

START = datetime(2024, 3, 1)
DAYS = 30


@pytest.fixture(scope="module")
def sources():
    """One file a day: ten ids, each with a transaction and, two hours after it, a car."""
    base = tempfile.mkdtemp(prefix="run-")
    os.mkdir(f"{base}/txn")
    os.mkdir(f"{base}/cars")
    for day in range(DAYS):
        txns, cars = [], []
        for i in range(10):
            at = START + timedelta(days=day, hours=i)
            millis = int((at - datetime(1970, 1, 1)).total_seconds() * 1000)
            txns.append((i, "a", "b", "c", "F", millis, "1.5", 0.1, 0.2, at))
            # Every second car was recorded at the time of the transaction, the others later.
            cars.append((i, "m", "make", "city", millis + (i % 2) * 7_200_000, 1.0, 0.1, at + timedelta(hours=2)))
        for name, schema, rows in (("txn", TXN_RECORDS, txns), ("cars", CAR_RECORDS, cars)):
            frame = pd.DataFrame(rows, columns=schema.names)
            frame["received_at"] = frame["received_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
            frame.to_parquet(f"{base}/{name}/{day:02}.parquet", index=False)
    return f"{base}/txn", f"{base}/cars", base


def stored_rows(spark, pairs, out) -> int:
    query = run_available(
        pairs.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/rows")
    )
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


@pytest.mark.parametrize("within, most", [(None, 2 * 10 * DAYS), ("3 hours", 30)])
def test_state_of_the_inner_join(spark, sources, within, most):
    txn = stream_table(spark, sources[0], TXN_RECORDS, 5).select("id", F.col("received_at").alias("txn_received_at"))
    cars = stream_table(spark, sources[1], CAR_RECORDS, 5).select("car_id", F.col("received_at").alias("car_received_at"))
    out = tempfile.mkdtemp(prefix="run-")
    stored = stored_rows(spark, inner_join_stream(txn, cars, within), out)
    assert stored == most if within is None else stored <= most
    pairs = spark.read.parquet(f"{out}/rows").count()
    assert pairs == (10 * DAYS if within else 10 * DAYS * DAYS)


def test_bounded_joins_find_every_pair(spark, sources):
    txn_source, car_source, base = sources
    inner = run_inner_join_stream(spark, txn_source, car_source, tempfile.mkdtemp(prefix="run-"), 7, "3 hours")
    assert inner.count() == 10 * DAYS
    outer = run_outer_join_stream(spark, txn_source, car_source, tempfile.mkdtemp(prefix="run-"), True, 7, "1 hour")
    assert outer.where("car_id is null").count() == outer.where("id is null").count() == 10 * DAYS


def test_nearby_pairs_in_any_number_of_steps(spark, sources):
    txn_source, car_source, base = sources
    results = []
    for max_files in (None, 4):
        out = tempfile.mkdtemp(prefix="run-")
        txn = nearby.validate.valid_transactions(stream_table(spark, txn_source, TXN_RECORDS, max_files))
        cars = nearby.validate.valid_cars(stream_table(spark, car_source, CAR_RECORDS, max_files))
        # Rows of the last days may still find a partner; those before are forgotten.
        assert stored_rows(spark, nearby.match_nearby(txn, cars), out) <= 2 * 10 * 11
        results.append(sorted(map(tuple, spark.read.parquet(f"{out}/rows").collect())))
    assert results[0] == results[1] and len(results[0]) == 5 * DAYS
