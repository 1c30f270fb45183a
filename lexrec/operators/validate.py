"""Validation of raw transaction and car records, typing, and quarantine reasons.

A row's ``reason`` is the first check it fails, or NULL when it is valid. The
reason is one expression over the row, so validation is a single narrow
projection: no shuffle, no Python, and the scan reads only the columns used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexrec.functions.numeric import clean_currency, epoch_millis_to_time, is_plain_amount


def _receipt(raw: DataFrame) -> list[str]:
    """Records read from CSV files have no time of receipt."""
    return [c for c in raw.columns if c == "received_at"]


def transaction_reason(df: DataFrame) -> Column:
    """First failed check of a raw transaction, in order, else NULL."""
    return (
        F.when(F.col("time").isNull(), F.lit("missing_time"))
        .when(~is_plain_amount("amount"), F.lit("bad_amount"))
        .when(F.col("match").isNull(), F.lit("missing_match"))
        .when(F.col("memory").isNull(), F.lit("missing_memory"))
    )


def car_reason(df: DataFrame) -> Column:
    """First failed check of a raw car record, in order, else NULL."""
    return (
        F.when(F.col("car_time").isNull(), F.lit("missing_car_time"))
        .when(F.col("cost").isNull(), F.lit("missing_cost"))
        .when(F.col("promo").isNull(), F.lit("missing_promo"))
    )


def _txn_valid(df: DataFrame) -> Column:
    return (
        F.col("time").isNotNull()
        & is_plain_amount("amount")
        & F.col("match").isNotNull()
        & F.col("memory").isNotNull()
    )


def _car_valid(df: DataFrame) -> Column:
    return F.col("car_time").isNotNull() & F.col("cost").isNotNull() & F.col("promo").isNotNull()


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Valid transactions, typed: ``time`` a UTC timestamp, ``amount`` a double.

    Text columns are kept exactly as stored; repeated rows and ids stay.
    """
    return raw.where(_txn_valid(raw)).select(
        "id", "first_name", "last_name", "email", "gender",
        epoch_millis_to_time("time").alias("time"),
        clean_currency("amount").alias("amount"),
        "match", "memory", *_receipt(raw),
    )


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Failing transactions with the raw amount and the first reason each fails."""
    return (
        raw.select("id", *_receipt(raw), "amount", transaction_reason(raw).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_cars(raw: DataFrame) -> DataFrame:
    """Valid car records, typed: ``car_time`` a UTC timestamp; text kept as stored."""
    return raw.where(_car_valid(raw)).select(
        "car_id", "car_model", "car_make", "city",
        epoch_millis_to_time("car_time").alias("car_time"),
        "cost", "promo", *_receipt(raw),
    )


def quarantined_cars(raw: DataFrame) -> DataFrame:
    """Failing car records with the first reason each fails."""
    return (
        raw.select("car_id", *_receipt(raw), car_reason(raw).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def amounts(raw: DataFrame) -> DataFrame:
    """Every transaction's raw amount next to its numeric value (NULL if invalid)."""
    return raw.select("id", "received_at", "amount", clean_currency("amount").alias("amount_value"))
