"""A monthly activity report per car make, kept current while records are still corrected.

The report is stored as sums. A delivery changes only the sums of the records in it: for
each of them, what the versions known so far added is taken back, and what the versions
known now add is added. So its cost grows with the delivery, not with the history. Sums
are decimals, so that taking back leaves nothing behind and the order of deliveries
makes no difference, not even in the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators import validate
from lexrec.plans.records import VALID_CARS_SQL, VALID_TRANSACTIONS_SQL
from lexrec.plans.state import CurrentStateTable, DeltaTable
from lexrec.session import work_dir
from lexrec.sinks.labelled import write_table
from lexrec.sources.tables import read_table

_TXN_STATE = "id long, received_at timestamp, month date, amount double, activity double"
_CAR_STATE = "id long, received_at timestamp, make string, cost double"
_REPORT = "make string, month date, transactions long, amount decimal(38,12), activity_cost decimal(38,12)"


class ReportSums(DeltaTable):
    """Sums per make and month over every merged set of changes."""

    def reduce(self, batch: DataFrame) -> DataFrame:
        sums = ["transactions", "amount", "activity_cost"]
        total = batch.groupBy("make", "month").agg(*[F.sum(c).alias(c) for c in sums])
        exact = total.select("make", "month", "transactions", *[F.col(c).cast("decimal(38,12)").alias(c) for c in sums[1:]])
        # What was taken back completely needs no row.
        return exact.where("transactions <> 0 or amount <> 0 or activity_cost <> 0")

    def combine(self, parts: DataFrame) -> DataFrame:
        return self.reduce(parts)

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], _REPORT)


def _month(time: str) -> Column:
    """First day of the month of a time in UTC, whatever the session's time zone is."""
    days = F.floor(F.unix_millis(time) / 86_400_000).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


class MakeReport:
    """The stored report under ``path`` with the versions of records that it rests on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.transactions = CurrentStateTable(spark, f"{path}/transactions", "id", schema=_TXN_STATE)
        self.cars = CurrentStateTable(spark, f"{path}/cars", "id", schema=_CAR_STATE)
        self.sums = ReportSums(spark, f"{path}/sums")

    def deliver(self, transactions: DataFrame, cars: DataFrame, delivery: str) -> None:
        """Bring the report up to date with raw records, in any order and split.

        Invalid records are written to quarantine tables. A delivery named as an earlier
        one is skipped, and records that came before under another name change nothing.
        A delivery that was cut off must be repeated under its name before the next.
        """
        cut_off = self.sums.merged() - self.cars.merged() - {delivery}
        if cut_off:
            raise RuntimeError(f"delivery {cut_off.pop()!r} was cut off; repeat it first")
        write_table(validate.quarantined_transactions(transactions), f"{self.path}/quarantine_transactions/delivery={delivery}")
        write_table(validate.quarantined_cars(cars), f"{self.path}/quarantine_cars/delivery={delivery}")
        txn = validate.valid_transactions(transactions).select(
            "id", "received_at", _month("time").alias("month"), "amount",
            (F.col("amount") + 2 * F.col("match") + 2 * F.col("memory")).alias("activity"),
        )
        car = validate.valid_cars(cars).select(
            F.col("car_id").alias("id"), "received_at", F.coalesce(F.upper(F.trim("car_make")), F.lit("")).alias("make"), "cost"
        )
        # The sums come first: until they are stored, the versions they rest on must stay.
        self.sums.merge(self._changes(txn, car), delivery)
        self.transactions.merge(txn, delivery)
        self.cars.merge(car, delivery)

    def _changes(self, txn: DataFrame, car: DataFrame) -> DataFrame:
        """What the delivered versions add to the report, and with a minus what they replace."""
        ids = txn.select("id").union(car.select("id")).distinct()
        known_txn = self.transactions.read().join(ids, "id", "left_semi")
        known_car = self.cars.read().join(ids, "id", "left_semi")

        def side(df: DataFrame, name: str, new: bool) -> DataFrame:
            return df.select("id", F.struct("received_at", *[c for c in df.columns if c not in ("id", "received_at")]).alias(name), F.lit(new).alias("new"))

        versions = side(known_txn, "txn", False)
        for part in (side(txn, "txn", True), side(known_car, "car", False), side(car, "car", True)):
            versions = versions.unionByName(part, allowMissingColumns=True)
        # Versions are ordered by their first field, the time of receipt.
        pairs = versions.groupBy("id").agg(
            F.struct(*[F.max(F.when(~F.col("new"), F.col(c))).alias(c) for c in ("txn", "car")], F.lit(-1).alias("sign")).alias("before"),
            F.struct(*[F.max(c).alias(c) for c in ("txn", "car")], F.lit(1).alias("sign")).alias("now"),
        )
        moved = ~(F.col("before.txn").eqNullSafe(F.col("now.txn")) & F.col("before.car").eqNullSafe(F.col("now.car")))
        both = pairs.where(moved).select(F.explode(F.array("before", "now")).alias("pair")).select("pair.*").dropna(subset=["txn", "car"])

        def signed(value: Column) -> Column:
            return F.col("sign") * value.cast("decimal(28,12)")

        return both.select(
            "car.make", "txn.month", F.col("sign").cast("long").alias("transactions"),
            signed(F.col("txn.amount")).alias("amount"),
            signed(F.col("car.cost") + F.col("txn.activity")).alias("activity_cost"),
        )

    def read(self) -> DataFrame:
        """``make, month, transactions, amount, activity_cost`` for every make and month with activity."""
        return self.sums.read().where("transactions > 0").select(
            "make", "month", "transactions", *[F.col(c).cast("double").alias(c) for c in ("amount", "activity_cost")]
        )


def monthly_make_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report after all records, delivered quarter by quarter as they were received."""
    txn, cars = read_table(spark, folder, "txn_records"), read_table(spark, folder, "car_records")
    quarter = F.date_trunc("quarter", "received_at")
    starts = txn.select(quarter.alias("start")).union(cars.select(quarter.alias("start"))).distinct().orderBy("start").collect()
    report = MakeReport(spark, work_dir(spark, "monthly_make_report"))
    for row in starts:
        received = (F.col("received_at") >= row.start) & (quarter == row.start)
        report.deliver(txn.where(received), cars.where(received), f"{row.start:%Y-%m}")
    return report.read()


# The same result stated in DuckDB SQL over views named like the tables.
MONTHLY_MAKE_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (id) * FROM {VALID_TRANSACTIONS_SQL} ORDER BY id, received_at DESC),
c AS (SELECT DISTINCT ON (car_id) * FROM {VALID_CARS_SQL} ORDER BY car_id, received_at DESC)
SELECT coalesce(upper(trim(c.car_make, ' ')), '') AS make, CAST(date_trunc('month', t.time) AS DATE) AS month,
       count(*) AS transactions, sum(t.amount) AS amount, sum(c.cost + t.amount + 2 * t.match + 2 * t.memory) AS activity_cost
FROM t JOIN c ON t.id = c.car_id
GROUP BY 1, 2
"""
