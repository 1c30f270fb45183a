"""Readers for the raw file formats: text lines, typed CSV records, dictionary text.

The CSV readers bind fields by position to a declared schema and read
``"``-escaped quotes the way RFC 4180 writes them (a doubled quote inside a
quoted field). ``multiLine`` is only switched on for the comments file, whose
fields may hold line breaks; it makes a file unsplittable, so the typed
transaction and car files keep it off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lexrec.sources.tables import COMMENT_RECORDS

# Field order of the transaction CSV files; amount and time are read as text
# and typed by the validation step.
TXN_CSV = StructType(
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
    ]
)

# Field order of the vehicle CSV files.
CAR_CSV = StructType(
    [
        StructField("car_id", LongType()),
        StructField("car_model", StringType()),
        StructField("car_make", StringType()),
        StructField("city", StringType()),
        StructField("car_time", LongType()),
        StructField("cost", DoubleType()),
        StructField("promo", DoubleType()),
    ]
)

# Fields are kept exactly: no white space is trimmed on reading or writing.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text(spark: SparkSession, path: str, any_ending: bool) -> DataFrame:
    reader = spark.read if any_ending else spark.read.option("lineSep", "\n")
    return reader.text(path)


def read_text_lines(spark: SparkSession, path: str, any_ending: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_name, text``.

    Lines end at ``\n`` only, so a carriage return inside or at the end of a line
    stays part of its text. With ``any_ending``, ``\r`` and ``\r\n`` end a line too.
    """
    return _text(spark, path, any_ending).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("text")
    )


def read_lexicon_text(spark: SparkSession, path: str, any_ending: bool = False) -> DataFrame:
    """The raw dictionary file as ``line string`` rows, with line ends as in ``read_text_lines``."""
    return _text(spark, path, any_ending).select(F.col("value").alias("line"))


def _text_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of transaction CSV files; extra or malformed fields fail the read.

    A CSV field has no NULL text: an empty text field is read as ``''``.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(TXN_CSV).csv(path)
    return df.fillna("", subset=_text_fields(TXN_CSV))


def read_cars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of vehicle CSV files; an empty text field is read as ``''``."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(CAR_CSV).csv(path)
    return df.fillna("", subset=_text_fields(CAR_CSV))


def read_comments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comments CSV with quoted, multi-line fields kept character for character.

    Spark reads an empty field as NULL; the comments source has no NULL text, so
    the text columns are filled with ``''``.
    """
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .schema(COMMENT_RECORDS)
        .csv(path)
    )
    return df.fillna("", subset=["username", "comment", "background"])


def write_comments_csv(df: DataFrame, path: str) -> None:
    """Write comments in the CSV form ``read_comments_csv`` reads back exactly."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("quoteAll", "true").csv(path)


def write_records_csv(df: DataFrame, path: str) -> None:
    """Write typed records as CSV in their column order, fields kept exactly."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
