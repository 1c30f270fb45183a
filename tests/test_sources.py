"""File readers on small files written here (the comments and lines are made up for the test)."""

from __future__ import annotations

import tempfile
from pathlib import Path

from lexrec.sources import files
from lexrec.streaming.sources import as_stream_path

COMMENTS_CSV = 'id,username,comment,background\n1,ann,"said ""hi"", left",#fff\n2,bo,"two\nlines",\n3,cy,a\\b,""\n'


def test_comments_csv_keeps_quotes_newlines_and_backslashes(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    (folder / "comments.csv").write_text(COMMENTS_CSV)
    rows = sorted(tuple(r) for r in files.read_comments_csv(spark, str(folder)).collect())
    assert rows == [(1, "ann", 'said "hi", left', "#fff"), (2, "bo", "two\nlines", ""), (3, "cy", "a\\b", "")]


def test_comments_csv_round_trip(spark):
    data = [(1, "u", "x,\r\ny \"q\" \\", " pad "), (2, None, None, None)]
    df = spark.createDataFrame(data, "id long, username string, comment string, background string")
    out = tempfile.mkdtemp(prefix="run-") + "/c"
    files.write_comments_csv(df, out)
    back = sorted(tuple(r) for r in files.read_comments_csv(spark, out).collect())
    assert back == [(1, "u", "x,\r\ny \"q\" \\", " pad "), (2, "", "", "")]


def test_text_lines_keep_carriage_returns(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    (folder / "a.txt").write_bytes(b"first line\r\n\tsecond\n\nlast")
    texts = [r.text for r in files.read_text_lines(spark, str(folder)).collect()]
    assert texts == ["first line\r", "\tsecond", "", "last"]


def test_single_file_becomes_a_one_file_glob():
    assert as_stream_path("/data/t/txn_records.parquet") == "/data/t/[t]xn_records.parquet"
    assert as_stream_path("/data/incoming/") == "/data/incoming/"


def test_csv_files_stream_with_declared_schema(spark):
    import datetime as dt

    from lexrec.sources.tables import TXN_RECORDS
    from lexrec.streaming.sources import run_available, stream_table

    # Two delivered CSV files (rows made up for the test), read as a stream.
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, "Liz", None, "liz@example.com", "F", 1, " $1.00 ", 1.0, 2.0, t0),
        (2, "Bo, Jr.", "O'Neil", 'say "hi"', "", 2, "n/a", None, 3.0, t0),
    ]
    folder = tempfile.mkdtemp(prefix="run-")
    for i, row in enumerate(rows):
        files.write_records_csv(spark.createDataFrame([row], TXN_RECORDS), f"{folder}/in/f{i}")
    stream = stream_table(spark, f"{folder}/in/*", TXN_RECORDS, fmt="csv")
    run_available(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/ck")
        .option("path", f"{folder}/out")
    )
    got = sorted(tuple(r) for r in spark.read.schema(TXN_RECORDS).parquet(f"{folder}/out").collect())
    # A CSV field cannot tell NULL from empty text; the raw stream reads both as NULL.
    assert [g[:9] for g in got] == [
        (1, "Liz", None, "liz@example.com", "F", 1, " $1.00 ", 1.0, 2.0),
        (2, "Bo, Jr.", "O'Neil", 'say "hi"', None, 2, "n/a", None, 3.0),
    ]
