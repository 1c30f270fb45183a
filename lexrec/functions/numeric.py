"""Numeric and temporal expressions: currency text, epoch milliseconds, row sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, at most one decimal point.
DECIMAL_BODY = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
# Anchored at the very start and end: ``$`` would also accept a final line break.
PLAIN_DECIMAL = r"\A" + DECIMAL_BODY + r"\z"
# Unicode white space (the White_Space property), written so that both Java and
# RE2 regular expressions read it the same way.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(value: Column | str) -> Column:
    """Currency text with every ``$`` removed and white space stripped at both ends."""
    no_dollar = F.replace(_col(value), F.lit("$"), F.lit(""))
    return F.regexp_replace(no_dollar, _OUTER_WHITE_SPACE, "")


def is_plain_amount(value: Column | str) -> Column:
    """True where the cleaned currency text is a plain decimal number; NULL is false."""
    return F.coalesce(amount_text(value).rlike(PLAIN_DECIMAL), F.lit(False))


def clean_currency(value: Column | str) -> Column:
    """Currency text as a double, NULL where it is not a plain decimal amount.

    ``'$12.50'``, ``' $7.00 '``, ``'$$3.10'`` and ``'-$5.00'`` are amounts;
    ``'1,234.56'``, ``'USD 4.00'``, ``'12..5'``, ``'n/a'``, ``'-'``, ``'$'`` and
    ``''`` are not.
    """
    text = amount_text(value)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def epoch_millis_to_time(value: Column | str) -> Column:
    """Epoch milliseconds (long or numeric text) as a UTC timestamp."""
    return F.timestamp_millis(_col(value).cast("long"))


def row_sum(columns: list[str] | tuple[str, ...]) -> Column:
    """Row-wise sum from 0.0, added left to right in the given order; NULL propagates."""
    return reduce(lambda acc, c: acc + F.col(c).cast("double"), columns, F.lit(0.0))


# The same cleaning in DuckDB SQL, for the statements that check the jobs.
AMOUNT_TEXT_SQL = f"regexp_replace(replace(amount, '$', ''), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
AMOUNT_OK_SQL = f"coalesce(regexp_full_match({AMOUNT_TEXT_SQL}, '{DECIMAL_BODY}'), false)"
