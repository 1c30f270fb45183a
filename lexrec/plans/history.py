"""Enrichment in time: transactions with the car version of their moment, and the full history of both.

Both inputs are version tables, in which a record is sent again with every change.
``received_at`` is when a version became known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators import validate
from lexrec.operators.asof import asof_join, carry_forward
from lexrec.plans.records import VALID_CARS_SQL, VALID_TRANSACTIONS_SQL
from lexrec.session import work_dir
from lexrec.sinks.labelled import write_table
from lexrec.sources.tables import read_table

_TXN = ["email", "time", "amount", "match", "memory"]
_CAR = ["car_model", "car_make", "city", "car_time", "cost", "promo"]


def enrich_as_received(transactions: DataFrame, cars: DataFrame) -> DataFrame:
    """Each valid transaction with the car version known when it was received.

    Results for past transactions never change, whatever is received later.
    """
    found = asof_join(transactions, cars, "id", "car_id", "received_at", "received_at", "car")
    return found.select(
        "id", "received_at", *_TXN, F.col("car.received_at").alias("car_received_at"), *[F.col(f"car.{c}") for c in _CAR]
    )


def version_history(transactions: DataFrame, cars: DataFrame) -> DataFrame:
    """One row for every time span in which neither the transaction nor its car changed.

    ``valid_from`` is part of the span, ``valid_to`` is not, and is NULL while the row
    still holds. An id begins with its first transaction version.
    """
    changes = (
        transactions.select("id", "received_at", F.struct(*_TXN).alias("txn"))
        .unionByName(
            cars.select(F.col("car_id").alias("id"), "received_at", F.struct(*_CAR).alias("car")), allowMissingColumns=True
        )
        # Copies and versions received at one moment make one change.
        .groupBy("id", "received_at")
        .agg(F.first("txn", ignorenulls=True).alias("txn"), F.first("car", ignorenulls=True).alias("car"))
        .where(F.col("id").isNotNull())
    )
    spans = carry_forward(changes, "id", ["received_at"], ["txn", "car"], until="valid_to").where(F.col("txn").isNotNull())
    cost = F.col("car.cost") + F.col("txn.amount") + 2 * F.col("txn.match") + 2 * F.col("txn.memory")
    return spans.select(
        "id", F.col("received_at").alias("valid_from"), "valid_to", "txn.*", "car.*", cost.alias("activity_cost")
    )


def _valid_versions(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The valid versions of both tables; the others are written to ``out`` with the reason."""
    transactions, cars = read_table(spark, folder, "txn_updates"), read_table(spark, folder, "car_updates")
    write_table(validate.quarantined_transactions(transactions), f"{out}/quarantine_transactions")
    write_table(validate.quarantined_cars(cars), f"{out}/quarantine_cars")
    return validate.valid_transactions(transactions), validate.valid_cars(cars)


def enrich_records_as_received(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction version with the car version known when it was received."""
    return enrich_as_received(*_valid_versions(spark, folder, work_dir(spark, "enrich_records_as_received")))


def enriched_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each transaction and its car looked like at any moment, one row for each time span."""
    return version_history(*_valid_versions(spark, folder, work_dir(spark, "enriched_record_history")))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views named like the tables.
# ---------------------------------------------------------------------------

_TXN_VERSIONS_SQL = VALID_TRANSACTIONS_SQL.replace("txn_records", "txn_updates")
_CAR_VERSIONS_SQL = VALID_CARS_SQL.replace("car_records", "car_updates")
ENRICH_RECORDS_AS_RECEIVED_SQL = f"""
SELECT t.id, t.received_at, t.email, t.time, t.amount, t.match, t.memory, c.received_at AS car_received_at,
       c.car_model, c.car_make, c.city, c.car_time, c.cost, c.promo
FROM {_TXN_VERSIONS_SQL} t
ASOF LEFT JOIN (SELECT DISTINCT * FROM {_CAR_VERSIONS_SQL}) c ON t.id = c.car_id AND t.received_at >= c.received_at
"""
ENRICHED_RECORD_HISTORY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM {_TXN_VERSIONS_SQL}), c AS (SELECT DISTINCT * FROM {_CAR_VERSIONS_SQL}),
changes AS (SELECT id, received_at FROM t UNION SELECT car_id, received_at FROM c),
spans AS (
  SELECT id, received_at AS valid_from, lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS valid_to FROM changes
)
SELECT s.id, s.valid_from, s.valid_to, t.email, t.time, t.amount, t.match, t.memory,
       c.car_model, c.car_make, c.city, c.car_time, c.cost, c.promo,
       c.cost + t.amount + 2 * t.match + 2 * t.memory AS activity_cost
FROM spans s
ASOF JOIN t ON s.id = t.id AND s.valid_from >= t.received_at
ASOF LEFT JOIN c ON s.id = c.car_id AND s.valid_from >= c.received_at
"""
