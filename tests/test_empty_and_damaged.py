"""Jobs without any result row, and stored tables whose log cannot be read."""

from __future__ import annotations

from pathlib import Path

import pytest

from lexrec.plans.state import CurrentStateTable
from lexrec.plans.word_jobs import SHIPPED_JOBS, run_word_job
from lexrec.streaming.sources import latest_version


def test_a_ranking_without_words_is_empty(spark, tmp_path):
    lines = spark.createDataFrame([], "line_id long, file_name string, line_no long, text string")
    lexicon = spark.createDataFrame([], "line_no long, line string")
    for job in SHIPPED_JOBS:
        assert run_word_job(spark, lines, lexicon, job, str(tmp_path / job.name)).count() == 0


def test_an_unreadable_log_stops_the_merge(spark, tmp_path):
    table = CurrentStateTable(spark, str(tmp_path / "state"), "id")
    batch = spark.sql("select 1L as id, timestamp'2024-01-01' as received_at")
    table.merge(batch, "first")
    for part in Path(table.path, "_log").glob("*.parquet"):
        # Damaged on purpose, to see that nothing stored is overwritten.
        part.write_bytes(b"damaged")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        table.merge(batch, "second")
    assert spark.read.parquet(f"{table.path}/delta/v=1").count() == 1


def test_an_empty_version_is_the_latest(spark, tmp_path):
    path = str(tmp_path / "versions")
    assert latest_version(spark, path) is None
    spark.range(3).write.parquet(f"{path}/batch=0")
    spark.range(0).write.parquet(f"{path}/batch=1")
    assert latest_version(spark, path).count() == 0
    assert latest_version(spark, path, before=1).count() == 3
    assert latest_version(spark, path, before=0) is None
