"""Count-based windows over the transaction feed.

Arrival order is ``received_at`` then ``id``; rows tied in both are identical
copies. Panes are cut per account (e-mail as stored), windows across all
accounts. The numbering behind both is skew-safe (see ``operators.panes``): a
hot account is spread over many tasks by its arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators.panes import assign_windows, count_panes as cut_panes, join_within_panes as pair_in_panes
from lexrec.sources.tables import read_table

ARRIVAL_ORDER = ["received_at", "id"]


def count_panes(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per account, consecutive panes of ``size`` transactions in arrival order:
    ``email, pane, n_records, first_received_at, last_received_at``."""
    txn = read_table(spark, folder, "txn_records").where(F.col("email").isNotNull())
    return cut_panes(txn.select("email", *ARRIVAL_ORDER), "email", ARRIVAL_ORDER, size, "received_at")


def windows_of(txn: DataFrame, size: int) -> DataFrame:
    """Per window of ``size`` consecutive transactions across all accounts:
    ``window, n_records, first_received_at, last_received_at, memory``."""
    numbered = assign_windows(txn.select(*ARRIVAL_ORDER, "memory"), ARRIVAL_ORDER, size)
    return numbered.groupBy("window").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.sum("memory").alias("memory"),
    )


def count_windows(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Windows of ``size`` consecutive transactions across all accounts."""
    w = windows_of(read_table(spark, folder, "txn_records"), size)
    return w.select("window", "n_records", "first_received_at", "last_received_at")


def sum_per_window(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Sum of memory per window of ``size`` consecutive transactions, under the name ``memory``."""
    return windows_of(read_table(spark, folder, "txn_records"), size).select("window", "memory")


def join_within_panes(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Transactions and cars paired by id only inside the same pane of ``size`` rows per id
    (both sides ordered by received_at, transactions first on ties)."""
    txn = read_table(spark, folder, "txn_records")
    cars = read_table(spark, folder, "car_records")
    return pair_in_panes(
        txn,
        cars,
        "id",
        "car_id",
        "received_at",
        size,
        [F.col("received_at").alias("txn_received_at")],
        [F.col("received_at").alias("car_received_at")],
    )


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views named like the tables.
# ---------------------------------------------------------------------------

COUNT_PANES_SQL = """
SELECT email, (rn - 1) // 10 AS pane, count(*) AS n_records,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT email, received_at,
             row_number() OVER (PARTITION BY email ORDER BY received_at, id) AS rn
      FROM txn_records WHERE email IS NOT NULL)
GROUP BY 1, 2
"""
_WINDOWS = """(
  SELECT (rn - 1) // 5 AS "window", count(*) AS n_records, min(received_at) AS first_received_at,
         max(received_at) AS last_received_at, sum(memory) AS memory
  FROM (SELECT received_at, memory, row_number() OVER (ORDER BY received_at, id) AS rn FROM txn_records)
  GROUP BY 1
)"""
COUNT_WINDOWS_SQL = f"SELECT \"window\", n_records, first_received_at, last_received_at FROM {_WINDOWS}"
SUM_PER_WINDOW_SQL = f"SELECT \"window\", memory FROM {_WINDOWS}"
JOIN_WITHIN_PANES_SQL = """
WITH seq AS (
  SELECT id AS k, received_at, 0 AS side FROM txn_records
  UNION ALL SELECT car_id, received_at, 1 FROM car_records
), panes AS (
  SELECT *, (row_number() OVER (PARTITION BY k ORDER BY received_at, side) - 1) // 10 AS pane FROM seq
)
SELECT t.k AS id, t.pane, t.received_at AS txn_received_at, c.received_at AS car_received_at
FROM panes t JOIN panes c ON t.k = c.k AND t.pane = c.pane AND t.side = 0 AND c.side = 1
"""
