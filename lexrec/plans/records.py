"""Record jobs: loading and validating transactions, cars and comments, quarantine
tables, column operators on valid records, right-wins joins, latest versions
and de-duplication.

Each ``(spark, folder)`` function reads the raw tables ``txn_records``,
``car_records`` or ``comment_records`` from ``folder`` with their declared
schemas. Jobs that write tables put them in a fresh folder under the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.functions.numeric import AMOUNT_OK_SQL, AMOUNT_TEXT_SQL
from lexrec.operators import columns as cols
from lexrec.operators import validate
from lexrec.operators.joins import join_right_wins
from lexrec.operators.versions import dedupe_rows
from lexrec.plans.state import CurrentStateTable
from lexrec.session import work_dir
from lexrec.sinks.labelled import write_table
from lexrec.sources.tables import read_table


def _txn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_records")


def _cars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_records")


# ---------------------------------------------------------------------------
# Loaders: typed table plus quarantine table.
# ---------------------------------------------------------------------------


def run_load_transactions(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write valid typed transactions to ``out/transactions`` and failing rows with
    their reason to ``out/quarantine``; return the typed table.

    The two writes scan the source separately: re-reading pruned Parquet is
    cheaper than caching the whole input between them.
    """
    write_table(validate.quarantined_transactions(raw), f"{out}/quarantine")
    write_table(validate.valid_transactions(raw), f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


def run_load_cars(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write valid typed cars to ``out/cars`` and failing rows to ``out/quarantine``."""
    write_table(validate.quarantined_cars(raw), f"{out}/quarantine")
    write_table(validate.valid_cars(raw), f"{out}/cars")
    return spark.read.parquet(f"{out}/cars")


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid transactions; invalid rows go to the quarantine table."""
    return run_load_transactions(spark, _txn(spark, folder), work_dir(spark, "load_transactions"))


def load_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid car records; invalid rows go to the quarantine table."""
    return run_load_cars(spark, _cars(spark, folder), work_dir(spark, "load_cars"))


def load_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with text kept character for character; missing text becomes ''."""
    comments = read_table(spark, folder, "comment_records").fillna(
        "", subset=["username", "comment", "background"]
    )
    out = work_dir(spark, "load_comments")
    write_table(comments, f"{out}/comments")
    return spark.read.parquet(f"{out}/comments")


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Failing transactions: ``id, received_at, amount, reason``."""
    out = work_dir(spark, "quarantine_transactions")
    write_table(validate.quarantined_transactions(_txn(spark, folder)), out)
    return spark.read.parquet(out)


def quarantine_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Failing car records: ``car_id, received_at, reason``."""
    out = work_dir(spark, "quarantine_cars")
    write_table(validate.quarantined_cars(_cars(spark, folder)), out)
    return spark.read.parquet(out)


def clean_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction's amount text and its numeric value (NULL when not an amount)."""
    return validate.amounts(_txn(spark, folder))


# ---------------------------------------------------------------------------
# Column operators on records.
# ---------------------------------------------------------------------------


def filter_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transactions whose first name contains a lower-case z."""
    return cols.filter_dimension(_txn(spark, folder), "first_name", "z")


def upper_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Raw car records with the city upper-cased in place."""
    return cols.upper_dimension(_cars(spark, folder), "city")


def sum_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with match, amount and memory replaced by their sum ``total``."""
    valid = validate.valid_transactions(_txn(spark, folder))
    return cols.sum_columns(valid, ["match", "amount", "memory"], "total")


def divide_column(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with the amount divided by 1000."""
    return cols.divide_column(validate.valid_transactions(_txn(spark, folder)), "amount", 1000)


def derive_activity(df: DataFrame) -> DataFrame:
    """The chained activity scores: correlation, memory_match and activity."""
    df = cols.sum_columns_keep(df, ["match", "amount", "memory"], "correlation")
    df = cols.sum_columns_keep(df, ["match", "memory"], "memory_match")
    return cols.sum_columns_keep(df, ["memory_match", "correlation"], "activity")


def derive_activity_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions with activity scores, without gender, email and last name."""
    df = derive_activity(validate.valid_transactions(_txn(spark, folder)))
    for c in ("gender", "email", "last_name"):
        df = cols.remove_column(df, c)
    return df


# ---------------------------------------------------------------------------
# Joins of transactions and cars.
# ---------------------------------------------------------------------------


def join_transactions_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transactions inner-joined with valid cars on id = car_id; the car wins clashes."""
    txn = validate.valid_transactions(_txn(spark, folder))
    cars = validate.valid_cars(_cars(spark, folder))
    return join_right_wins(txn, cars, "id", "car_id", "inner")


def join_transactions_cars_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer form of ``join_transactions_cars``; unmatched rows keep their own values."""
    txn = validate.valid_transactions(_txn(spark, folder))
    cars = validate.valid_cars(_cars(spark, folder))
    return join_right_wins(txn, cars, "id", "car_id", "full")


# ---------------------------------------------------------------------------
# Arrival order, versions and copies.
# ---------------------------------------------------------------------------


def first_n_records(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` transactions in arrival order (received_at, then id)."""
    return _txn(spark, folder).orderBy("received_at", "id").limit(n)


def transactions_latest_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table of transactions: per id, the most recently received row."""
    table = CurrentStateTable(spark, work_dir(spark, "transactions_current"), "id")
    table.merge(_txn(spark, folder), batch_id=f"{folder}/txn_records")
    return table.read()


def cars_latest_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table of cars: per car_id, the most recently received row."""
    table = CurrentStateTable(spark, work_dir(spark, "cars_current"), "car_id")
    table.merge(_cars(spark, folder), batch_id=f"{folder}/car_records")
    return table.read()


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without exact re-deliveries; corrections stay as separate versions."""
    return dedupe_rows(_txn(spark, folder))


def car_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the car feed per validation status (``valid`` or the first failed
    check), for monitoring a load: ``status, n_rows``."""
    raw = _cars(spark, folder)
    status = F.coalesce(validate.car_reason(raw), F.lit("valid"))
    return raw.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


def transaction_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the transaction feed per validation status (``valid`` or the first
    failed check), for monitoring a load: ``status, n_rows``."""
    raw = _txn(spark, folder)
    status = F.coalesce(validate.transaction_reason(raw), F.lit("valid"))
    return raw.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views named like the tables.
# ---------------------------------------------------------------------------

_AMOUNT = AMOUNT_TEXT_SQL
_AMOUNT_OK = AMOUNT_OK_SQL
VALID_TRANSACTIONS_SQL = f"""(
  SELECT id, first_name, last_name, email, gender, make_timestamp(time * 1000) AS time,
         CAST({_AMOUNT} AS DOUBLE) AS amount, match, memory, received_at
  FROM txn_records
  WHERE time IS NOT NULL AND match IS NOT NULL AND memory IS NOT NULL AND {_AMOUNT_OK}
)"""
VALID_CARS_SQL = """(
  SELECT car_id, car_model, car_make, city, make_timestamp(car_time * 1000) AS car_time,
         cost, promo, received_at
  FROM car_records
  WHERE car_time IS NOT NULL AND cost IS NOT NULL AND promo IS NOT NULL
)"""
LOAD_TRANSACTIONS_SQL = f"SELECT * FROM {VALID_TRANSACTIONS_SQL}"
LOAD_CARS_SQL = f"SELECT * FROM {VALID_CARS_SQL}"
LOAD_COMMENTS_SQL = """
SELECT id, coalesce(username, '') AS username, coalesce(comment, '') AS comment,
       coalesce(background, '') AS background
FROM comment_records
"""
QUARANTINE_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT id, received_at, amount,
         CASE WHEN time IS NULL THEN 'missing_time'
              WHEN NOT {_AMOUNT_OK} THEN 'bad_amount'
              WHEN match IS NULL THEN 'missing_match'
              WHEN memory IS NULL THEN 'missing_memory' END AS reason
  FROM txn_records
) WHERE reason IS NOT NULL
"""
QUARANTINE_CARS_SQL = """
SELECT * FROM (
  SELECT car_id, received_at,
         CASE WHEN car_time IS NULL THEN 'missing_car_time'
              WHEN cost IS NULL THEN 'missing_cost'
              WHEN promo IS NULL THEN 'missing_promo' END AS reason
  FROM car_records
) WHERE reason IS NOT NULL
"""
CLEAN_CURRENCY_SQL = f"""
SELECT id, received_at, amount, CASE WHEN {_AMOUNT_OK} THEN CAST({_AMOUNT} AS DOUBLE) END AS amount_value
FROM txn_records
"""
FILTER_DIMENSION_SQL = "SELECT * FROM txn_records WHERE regexp_matches(first_name, 'z')"
SUM_COLUMNS_SQL = f"""
SELECT id, first_name, last_name, email, gender, time, received_at, 0.0 + match + amount + memory AS total
FROM {VALID_TRANSACTIONS_SQL}
"""
DIVIDE_COLUMN_SQL = f"""
SELECT id, first_name, last_name, email, gender, time, amount / 1000.0 AS amount, match, memory, received_at
FROM {VALID_TRANSACTIONS_SQL}
"""
DERIVE_ACTIVITY_COLUMNS_SQL = f"""
SELECT id, first_name, time, amount, match, memory, received_at, correlation, memory_match,
       0.0 + memory_match + correlation AS activity
FROM (SELECT *, 0.0 + match + amount + memory AS correlation, 0.0 + match + memory AS memory_match
      FROM {VALID_TRANSACTIONS_SQL})
"""
JOIN_TRANSACTIONS_CARS_SQL = f"""
SELECT t.id, t.first_name, t.last_name, t.email, t.gender, t.time, t.amount, t.match, t.memory,
       c.car_id, c.car_model, c.car_make, c.city, c.car_time, c.cost, c.promo, c.received_at
FROM {VALID_TRANSACTIONS_SQL} t JOIN {VALID_CARS_SQL} c ON t.id = c.car_id
"""
JOIN_TRANSACTIONS_CARS_OUTER_SQL = f"""
SELECT t.id, t.first_name, t.last_name, t.email, t.gender, t.time, t.amount, t.match, t.memory,
       c.car_id, c.car_model, c.car_make, c.city, c.car_time, c.cost, c.promo,
       CASE WHEN c.car_id IS NOT NULL THEN c.received_at ELSE t.received_at END AS received_at
FROM {VALID_TRANSACTIONS_SQL} t FULL OUTER JOIN {VALID_CARS_SQL} c ON t.id = c.car_id
"""
TRANSACTIONS_LATEST_BY_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM txn_records
) WHERE rn = 1
"""
CARS_LATEST_BY_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY received_at DESC) AS rn FROM car_records
) WHERE rn = 1
"""
DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM txn_records"
FIRST_N_RECORDS_SQL = "SELECT * FROM txn_records ORDER BY received_at, id LIMIT 20"
CAR_LOAD_STATUS_SQL = """
SELECT coalesce(CASE WHEN car_time IS NULL THEN 'missing_car_time'
                     WHEN cost IS NULL THEN 'missing_cost'
                     WHEN promo IS NULL THEN 'missing_promo' END, 'valid') AS status,
       count(*) AS n_rows
FROM car_records GROUP BY 1
"""
TRANSACTION_LOAD_STATUS_SQL = f"""
SELECT coalesce(CASE WHEN time IS NULL THEN 'missing_time'
                     WHEN NOT {_AMOUNT_OK} THEN 'bad_amount'
                     WHEN match IS NULL THEN 'missing_match'
                     WHEN memory IS NULL THEN 'missing_memory' END, 'valid') AS status,
       count(*) AS n_rows
FROM txn_records GROUP BY 1
"""
