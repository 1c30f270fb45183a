"""Merge-friendly stored tables: a compacted base plus one delta per merged batch.

A merge reduces its batch on its own (latest row per key, or counts per word)
and writes it as a new delta, so its cost grows with the batch, not with the
stored table. A log records every merged batch and compaction; a batch already
in the log is skipped, so a replay after a restart changes nothing. Readers
combine the latest base with the deltas logged after it; every
``compact_every`` merges the combination is written as a new base. Data is
always written before its log entry, so a crash in between leaves only an
unlogged folder that readers ignore. The combination is order-free (latest by
time, or a sum), so the result does not depend on the order of merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lexrec.operators.versions import latest_by_key
from lexrec.sources.tables import read_existing

_LOG = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("version", LongType()),
        StructField("kind", StringType()),
    ]
)


class DeltaTable:
    """A stored table kept as a compacted base plus per-batch deltas."""

    compact_every = 16
    # Column whose hash deals the stored rows into folders, so that a reader of few keys
    # opens few of them.
    bucket_by: str | None = None
    buckets = 32

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # Subclasses define how a batch is reduced and how parts are combined.
    def reduce(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def combine(self, parts: DataFrame) -> DataFrame:
        raise NotImplementedError

    def empty(self) -> DataFrame:
        raise NotImplementedError

    def _log(self) -> list:
        log = read_existing(self.spark, f"{self.path}/_log", _LOG)
        return log.collect() if log else []

    def _append_log(self, batch_id: str, version: int, kind: str) -> None:
        self.spark.createDataFrame([(batch_id, version, kind)], _LOG).write.mode("append").parquet(
            f"{self.path}/_log"
        )

    def merged(self) -> set[str]:
        """The ids of all merged batches."""
        return {r.batch_id for r in self._log() if r.kind == "delta"}

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Add ``batch``; returns False when ``batch_id`` was merged before."""
        log = self._log()
        if any(r.kind == "delta" and r.batch_id == batch_id for r in log):
            return False
        version = max((r.version for r in log), default=0) + 1
        self._write(self.reduce(batch), f"{self.path}/delta/v={version}")
        self._append_log(batch_id, version, "delta")
        base = max((r.version for r in log if r.kind == "base"), default=0)
        pending = sum(1 for r in log if r.kind == "delta" and r.version > base) + 1
        if pending >= self.compact_every:
            self.compact()
        return True

    def delta_of(self, batch_id: str) -> DataFrame | None:
        """The reduced rows stored for ``batch_id`` (None if it was never merged)."""
        for r in self._log():
            if r.kind == "delta" and r.batch_id == batch_id:
                return self._stored([f"{self.path}/delta/v={r.version}"])
        return None

    def _bucket(self) -> Column:
        # The hash that also deals rows to tasks, so that each task writes few buckets.
        return F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.bucket_by:
            rows.withColumn("bucket", self._bucket()).write.mode("overwrite").partitionBy("bucket").parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)

    def _stored(self, paths: list[str], near: DataFrame | None = None) -> DataFrame:
        if not self.bucket_by:
            return self.spark.read.parquet(*paths)
        reader = self.spark.read.schema(self.empty().schema.add("bucket", IntegerType()))
        rows = reduce(DataFrame.union, [reader.parquet(path) for path in paths])
        if near is not None:
            touched = [r.bucket for r in near.select(self._bucket().alias("bucket")).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(touched))
        return rows.drop("bucket")

    def _parts(self, log: list) -> list[str]:
        base = max((r.version for r in log if r.kind == "base"), default=0)
        paths = [f"{self.path}/base/v={base}"] if base else []
        paths += [f"{self.path}/delta/v={r.version}" for r in log if r.kind == "delta" and r.version > base]
        return paths

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """The combined table over every logged batch.

        With ``near``, only the buckets that hold its keys are read. Their other keys are
        in the result too.
        """
        paths = self._parts(self._log())
        if not paths:
            return self.empty()
        if len(paths) == 1:
            # A base or a single delta is already reduced.
            return self._stored(paths, near)
        return self.combine(self._stored(paths, near))

    def compact(self) -> None:
        """Write the combined table as a new base."""
        log = self._log()
        if not self._parts(log):
            return
        version = max(r.version for r in log) + 1
        self._write(self.combine(self._stored(self._parts(log))), f"{self.path}/base/v={version}")
        self._append_log(f"compaction-{version}", version, "base")


class CurrentStateTable(DeltaTable):
    """A keyed table holding the latest version of each key (greatest ``order``).

    With a ``schema`` it can be read before the first merge.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: str = "received_at", schema: str | None = None):
        super().__init__(spark, path)
        self.key = key
        self.order = order
        self._schema = schema

    def reduce(self, batch: DataFrame) -> DataFrame:
        self._schema = batch.schema
        return latest_by_key(batch, self.key, self.order)

    def combine(self, parts: DataFrame) -> DataFrame:
        return latest_by_key(parts, self.key, self.order)

    def empty(self) -> DataFrame:
        if self._schema is None:
            raise RuntimeError(f"no batch merged into {self.path} yet")
        return self.spark.createDataFrame([], self._schema)
