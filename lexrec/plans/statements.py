"""Account statements: each account's current transactions in order, with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexrec.operators import validate
from lexrec.operators.versions import latest_by_key
from lexrec.plans.records import VALID_TRANSACTIONS_SQL
from lexrec.session import ensure_checkpoint_dir
from lexrec.sources.tables import read_table


def running_totals(df: DataFrame, key: str, order: list[str], value: str, entry: str, total: str) -> DataFrame:
    """Add each row's position within ``key`` and the sum of ``value`` up to it, in ``order``.

    ``order`` must tell a key's rows apart. Rows are sorted over the cluster, so that a
    key with many rows spans several tasks. Each task sums its own rows, and what the
    key had in the tasks before is added: one small row for each key and task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.orderBy(key, *order).withColumn("__task", F.spark_partition_id()).checkpoint()
    up_to = Window.partitionBy("__task", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("__task", key).agg(F.count("*").alias("__n"), F.sum(value).alias("__sum"))
    before = parts.select(
        "__task", key, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("__n", "__sum")]
    )
    summed = rows.withColumn(entry, F.count("*").over(up_to)).withColumn(total, F.sum(value).over(up_to))
    return summed.join(before, ["__task", key]).select(
        *df.columns, (F.col(entry) + F.col("__n")).alias(entry), (F.col(total) + F.col("__sum")).alias(total)
    )


def statements(transactions: DataFrame) -> DataFrame:
    """One entry for each current transaction: ``account, entry, id, time, amount, balance``.

    Of the versions of a transaction only the one received last counts, so corrections,
    repeats and the order of deliveries make no difference. Spelling an address in
    other case or with spaces around it doesn't make it another account.
    """
    current = latest_by_key(transactions.select("id", "email", "time", "amount", "received_at"), "id")
    entries = current.where("email is not null").select(F.upper(F.trim("email")).alias("account"), "id", "time", "amount")
    found = running_totals(entries, "account", ["time", "id"], "amount", "entry", "balance")
    return found.select("account", "entry", "id", "time", "amount", F.round("balance", 2).alias("balance"))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The statement of every account."""
    return statements(validate.valid_transactions(read_table(spark, folder, "txn_records")))


# The same result stated in DuckDB SQL over views named like the tables.
ACCOUNT_STATEMENTS_SQL = f"""
SELECT account, row_number() OVER entries AS entry, id, time, amount, round(sum(amount) OVER entries, 2) AS balance
FROM (
  SELECT DISTINCT ON (id) id, upper(trim(email, ' ')) AS account, time, amount FROM {VALID_TRANSACTIONS_SQL} ORDER BY id, received_at DESC
)
WHERE account IS NOT NULL
WINDOW entries AS (PARTITION BY account ORDER BY time, id ROWS UNBOUNDED PRECEDING)
"""
