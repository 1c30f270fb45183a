"""Declared schemas of the raw inputs and a Parquet reader that never infers.

Every reader passes its schema explicitly, so a file with a drifted or missing
column fails (or reads NULL) instead of silently changing the job's types, and
Spark prunes the scan to the columns a job uses.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per line of the corpus files.
TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("text", StringType()),
    ]
)

# One row per line of the raw dictionary file, meant as KEY,VALUE.
LEXICON_LINES = StructType(
    [
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Transactions as delivered: event time in epoch milliseconds, amount as text.
TXN_RECORDS = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("gender", StringType()),
        StructField("time", LongType()),
        StructField("amount", StringType()),
        StructField("match", DoubleType()),
        StructField("memory", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)

# Vehicle records as delivered: event time in epoch milliseconds.
CAR_RECORDS = StructType(
    [
        StructField("car_id", LongType()),
        StructField("car_model", StringType()),
        StructField("car_make", StringType()),
        StructField("city", StringType()),
        StructField("car_time", LongType()),
        StructField("cost", DoubleType()),
        StructField("promo", DoubleType()),
        StructField("received_at", TimestampType()),
    ]
)

# Free-text comments.
COMMENT_RECORDS = StructType(
    [
        StructField("id", LongType()),
        StructField("username", StringType()),
        StructField("comment", StringType()),
        StructField("background", StringType()),
    ]
)

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "lexicon_lines": LEXICON_LINES,
    "txn_records": TXN_RECORDS,
    "car_records": CAR_RECORDS,
    "comment_records": COMMENT_RECORDS,
    # Versions of records, sent again with every change.
    "txn_updates": TXN_RECORDS,
    "car_updates": CAR_RECORDS,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_existing(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there. Any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
