"""Declared schemas and readers for the inputs of the word and record jobs."""

from lexrec.sources.files import (
    read_cars_csv,
    read_comments_csv,
    read_lexicon_text,
    read_text_lines,
    read_transactions_csv,
    write_comments_csv,
    write_records_csv,
)
from lexrec.sources.tables import (
    CAR_RECORDS,
    COMMENT_RECORDS,
    LEXICON_LINES,
    TEXT_LINES,
    TXN_RECORDS,
    read_table,
    table_path,
)

__all__ = [
    "CAR_RECORDS",
    "COMMENT_RECORDS",
    "LEXICON_LINES",
    "TEXT_LINES",
    "TXN_RECORDS",
    "read_cars_csv",
    "read_comments_csv",
    "read_lexicon_text",
    "read_table",
    "read_text_lines",
    "read_transactions_csv",
    "table_path",
    "write_comments_csv",
    "write_records_csv",
]
