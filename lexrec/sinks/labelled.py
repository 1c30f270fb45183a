"""Labelled output tables.

A job writes its result rows with a ``label`` column into a Parquet table
partitioned by label. Re-running a job replaces only its own label's partition
(dynamic partition overwrite), so re-runs are idempotent and jobs sharing a
table do not disturb each other. Readers of one label prune the other
partitions at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_labelled(df: DataFrame, path: str, label: str) -> None:
    """Write ``df`` under ``label`` into the table at ``path``, replacing that label only."""
    (
        df.withColumn("label", F.lit(label))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("label")
        .parquet(path)
    )


def read_labelled(
    spark: SparkSession, path: str, label: str, columns: list[str] | None = None, schema: StructType | None = None
) -> DataFrame:
    """The rows written under ``label``, without the label column.

    A table without any row has no files to tell its columns; with the ``schema`` of
    what was written it reads as empty.
    """
    reader = spark.read.schema(StructType([*schema.fields, StructField("label", StringType())])) if schema else spark.read
    df = reader.parquet(path).where(F.col("label") == label).drop("label")
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table, replacing any previous contents at ``path``."""
    df.write.mode("overwrite").parquet(path)
