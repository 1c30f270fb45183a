"""Run one job from the command line and write its result as Parquet.

    python -m lexrec JOB FOLDER OUTPUT [--master URL] [--checkpoint-dir DIR]

FOLDER holds the input tables as ``<name>.parquet``; OUTPUT receives the result.
Without ``--master`` the session comes from ``spark-submit`` settings or runs locally.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lexrec.jobs import JOBS
from lexrec.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lexrec", description="Run one lexrec job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--master", help="Spark master; default: the submitted session or local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job tables")
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    if args.master and args.master.startswith("local"):
        spark = local_session("lexrec", args.master[len("local[") : -1] or "*", args.checkpoint_dir)
    else:
        builder = SparkSession.builder.appName(f"lexrec-{args.job}")
        if args.master:
            builder = builder.master(args.master)
        if args.checkpoint_dir:
            builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
        spark = builder.getOrCreate()
    JOBS[args.job](spark, args.folder).write.mode("overwrite").parquet(args.output)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
