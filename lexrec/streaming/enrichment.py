"""The record-enrichment job on two keyed streams.

The branches, joins and post-join steps are the batch job's own functions
applied to streaming DataFrames. Inner stream-stream joins keep both sides in
state without a time bound, so every matching pair is found whenever its rows
arrive. For the full outer first join, the two joined branches carry
end-of-input markers (added after the branch filters, so a filter cannot drop
them) and join on equal control time as well, so unmatched rows are released
once when input ends. Invalid rows of both inputs go to quarantine tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexrec.operators import validate
from lexrec.operators.joins import join_right_wins
from lexrec.plans.enrichment import SHIPPED, SHIPPED_OUTER, EnrichmentJob, branch_fan_out, enrich
from lexrec.plans.enrichment import project_cars, project_transactions
from lexrec.session import work_dir
from lexrec.sources.tables import CAR_RECORDS, TXN_RECORDS, table_path
from lexrec.streaming.sources import (
    CONTROL,
    END,
    prepare_marker_folder,
    run_all_available,
    run_available,
    run_to_end,
    stream_table,
    with_end_marker,
)


def _file_sink(df: DataFrame, out: str, name: str):
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .option("path", f"{out}/{name}")
    )


def _quarantine_writers(raw_txn: DataFrame, raw_cars: DataFrame, out: str) -> list:
    return [
        _file_sink(validate.quarantined_transactions(raw_txn), out, "quarantine_transactions"),
        _file_sink(validate.quarantined_cars(raw_cars), out, "quarantine_cars"),
    ]


def _quarantine(spark: SparkSession, raw_txn: DataFrame, raw_cars: DataFrame, out: str) -> None:
    run_all_available(_quarantine_writers(raw_txn, raw_cars, out))


def _sources(raw_txn: DataFrame, raw_cars: DataFrame) -> dict[str, DataFrame]:
    return {
        "user_transactions": project_transactions(validate.valid_transactions(raw_txn)),
        "car_info": project_cars(validate.valid_cars(raw_cars)),
    }


def first_join_outer(spark: SparkSession, branches: dict[str, DataFrame], job: EnrichmentJob, marker_folder: str) -> DataFrame:
    """The job's first join as a full outer stream join released at end of input."""
    first = job.joins[0]
    left = with_end_marker(branches[job.first], spark, marker_folder)
    right = with_end_marker(branches[first.branch], spark, marker_folder)
    joined = join_right_wins(left, right, first.left_on, first.right_on, "full", also_on=((CONTROL, CONTROL),))
    return joined.where(~F.coalesce(F.col(END), F.lit(False))).drop(CONTROL, END)


def rest_of_job(first_result: DataFrame, branches: dict[str, DataFrame], job: EnrichmentJob) -> DataFrame:
    """The joins after the first one, then the post-join steps."""
    acc = first_result
    for link in job.joins[1:]:
        acc = join_right_wins(acc, branches[link.branch], link.left_on, link.right_on, link.how)
    return reduce(lambda d, s: s(d), job.post, acc)


def run_stream_enrichment(
    spark: SparkSession,
    txn_source: str,
    car_source: str,
    job: EnrichmentJob,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run an enrichment job whose joins are all inner on the two streams available
    under the sources; results are appended to ``out/results``."""
    raw_txn = stream_table(spark, txn_source, TXN_RECORDS, max_files_per_trigger)
    raw_cars = stream_table(spark, car_source, CAR_RECORDS, max_files_per_trigger)
    result, _ = enrich(_sources(raw_txn, raw_cars), job)
    run_all_available([*_quarantine_writers(raw_txn, raw_cars, out), _file_sink(result, out, "results")])
    return spark.read.parquet(f"{out}/results")


def run_stream_enrichment_outer(
    spark: SparkSession,
    txn_source: str,
    car_source: str,
    job: EnrichmentJob,
    out: str,
    end_of_input: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run an enrichment job whose first join is full outer on the two streams.

    Two stages: the outer join streams into an intermediate table (its unmatched
    rows written once the end marker arrives), and that table is streamed into
    the remaining joins, so each stage has one kind of join state.
    """
    prepare_marker_folder(spark, f"{out}/markers")

    def sources(max_files: int | None) -> dict[str, DataFrame]:
        raw_txn = stream_table(spark, txn_source, TXN_RECORDS, max_files)
        raw_cars = stream_table(spark, car_source, CAR_RECORDS, max_files)
        return _sources(raw_txn, raw_cars)

    def first_stage(max_files: int | None):
        branches = branch_fan_out(sources(max_files), job)
        run_available(_file_sink(first_join_outer(spark, branches, job, f"{out}/markers"), out, "first_join"))

    _quarantine(
        spark,
        stream_table(spark, txn_source, TXN_RECORDS, max_files_per_trigger),
        stream_table(spark, car_source, CAR_RECORDS, max_files_per_trigger),
        out,
    )
    if end_of_input:
        run_to_end(spark, f"{out}/markers", first_stage, max_files_per_trigger)
    else:
        first_stage(max_files_per_trigger)
    schema = spark.read.parquet(f"{out}/first_join").schema
    first = spark.readStream.schema(schema).parquet(f"{out}/first_join")
    branches = branch_fan_out(sources(max_files_per_trigger), job)
    run_available(_file_sink(rest_of_job(first, branches, job), out, "results"))
    return spark.read.parquet(f"{out}/results")


def stream_enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped enrichment on transaction and car streams; equals the batch job."""
    return run_stream_enrichment(
        spark,
        table_path(folder, "txn_records"),
        table_path(folder, "car_records"),
        SHIPPED,
        work_dir(spark, "stream_enrich_records"),
    )


def stream_enrich_records_outer(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment with a full outer first join on streams; unmatched rows are
    final at end of input, when the result equals the batch outer enrichment."""
    return run_stream_enrichment_outer(
        spark,
        table_path(folder, "txn_records"),
        table_path(folder, "car_records"),
        SHIPPED_OUTER,
        work_dir(spark, "stream_enrich_records_outer"),
    )
