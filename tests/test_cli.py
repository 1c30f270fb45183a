"""The command-line runner writes a job's result."""

from __future__ import annotations

import tempfile

from lexrec.__main__ import main
from lexrec.jobs import JOBS


def test_every_job_is_callable():
    assert all(callable(f) for f in JOBS.values()) and len(JOBS) >= 60


def test_cli_writes_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-") + "/top"
    main(["top_k_words", f"{data_dir}/sf0.001", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() == 10
