"""Pairs of transactions and cars recorded close to each other, on streams that never end.

Only rows of nearly the same event time pair up, and rows that arrive too late after
their event take no part. So a stored row can be forgotten once the streams have moved
on far enough, and the join state stops growing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators import validate
from lexrec.plans.records import VALID_CARS_SQL, VALID_TRANSACTIONS_SQL
from lexrec.session import work_dir
from lexrec.sources.tables import CAR_RECORDS, TXN_RECORDS, table_path
from lexrec.streaming.sources import run_available, stream_table

# Largest distance between the event times of a pair.
NEARBY_SECONDS = 3_600
# A row takes part if it is received at most so long after its event.
LATEST_SECONDS = 7 * 86_400
# Clocks may be ahead: an event may be dated so long after its receipt.
AHEAD_SECONDS = 86_400


def _seconds(count: int) -> Column:
    return F.expr(f"interval {count} seconds")


def match_nearby(transactions: DataFrame, cars: DataFrame) -> DataFrame:
    """Every pair of a valid transaction and a valid car of one id with nearby event times.

    Both streams deliver rows in the order of ``received_at``. Each row has a moment, its
    event time or that of its receipt if that is earlier. Moments follow the order of
    receipt by ``LATEST_SECONDS`` at most, so no row is late for the watermark on them.
    """

    def side(df: DataFrame, time: str, moment: str) -> DataFrame:
        in_time = F.col("received_at") <= F.col(time) + _seconds(LATEST_SECONDS)
        return df.where(in_time).withColumn(moment, F.least(time, "received_at")).withWatermark(moment, f"{LATEST_SECONDS + 1} seconds")

    t = side(transactions.select("id", "time", "amount", "received_at"), "time", "t_moment")
    c = side(cars.select("car_id", "car_time", "car_make", "cost", "received_at"), "car_time", "c_moment")
    t = t.withColumnRenamed("received_at", "txn_received_at")
    c = c.withColumnRenamed("received_at", "car_received_at")

    def close(a: str, b: str, seconds: int) -> Column:
        return (F.col(a) >= F.col(b) - _seconds(seconds)) & (F.col(a) <= F.col(b) + _seconds(seconds))

    # The second bound follows from the first. It tells Spark when a stored row can go.
    near = close("time", "car_time", NEARBY_SECONDS) & close("t_moment", "c_moment", NEARBY_SECONDS + AHEAD_SECONDS)
    return t.join(c, (F.col("id") == F.col("car_id")) & near).select(
        "id", "time", "amount", "txn_received_at", "car_time", "car_make", "cost", "car_received_at"
    )


def run_nearby_stream(
    spark: SparkSession, txn_source: str, car_source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the pairs that the files available under the two sources complete to ``out/rows``.

    Progress is kept under ``out``: the next call goes on there, also after a stop
    halfway, and writes every pair once.
    """
    txn = validate.valid_transactions(stream_table(spark, txn_source, TXN_RECORDS, max_files_per_trigger))
    cars = validate.valid_cars(stream_table(spark, car_source, CAR_RECORDS, max_files_per_trigger))
    pairs = match_nearby(txn, cars)
    run_available(
        pairs.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/rows")
    )
    return spark.read.schema(pairs.schema).parquet(f"{out}/rows")


def stream_match_nearby_records(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and cars of one id recorded within an hour of each other."""
    return run_nearby_stream(
        spark, table_path(folder, "txn_updates"), table_path(folder, "car_updates"), work_dir(spark, "stream_match_nearby_records")
    )


# The final result stated in DuckDB SQL over views named like the tables.
STREAM_MATCH_NEARBY_RECORDS_SQL = f"""
SELECT t.id, t.time, t.amount, t.received_at AS txn_received_at, c.car_time, c.car_make, c.cost, c.received_at AS car_received_at
FROM {VALID_TRANSACTIONS_SQL.replace("txn_records", "txn_updates")} t
JOIN {VALID_CARS_SQL.replace("car_records", "car_updates")} c
  ON t.id = c.car_id AND t.time BETWEEN c.car_time - INTERVAL 1 HOUR AND c.car_time + INTERVAL 1 HOUR
WHERE t.received_at AT TIME ZONE 'UTC' <= t.time + INTERVAL 7 DAY AND c.received_at AT TIME ZONE 'UTC' <= c.car_time + INTERVAL 7 DAY
"""
