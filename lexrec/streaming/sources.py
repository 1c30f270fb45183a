"""Stream sources: file streams with declared schemas and end-of-input markers."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexrec.sources.files import CSV_READ_OPTIONS
from lexrec.sources.tables import read_existing

# Control time of every data row, and of an end-of-input marker.
DATA_TIME = datetime(1970, 1, 2, tzinfo=timezone.utc)
END_TIME = datetime(2200, 1, 1, tzinfo=timezone.utc)
# The watermark trails the latest control time by this delay, so after data
# alone it stays a day before DATA_TIME and no data row is ever late.
WATERMARK_DELAY = "1 day"

CONTROL = "__ctl"
END = "__end"
# Join and de-duplication state is kept on the executors' disks instead of in their heap.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MARKER_SCHEMA = "end_of_input boolean"


def as_stream_path(path: str) -> str:
    """A file stream watches a folder or a glob; a single file becomes a one-file glob."""
    head, tail = os.path.split(path.rstrip("/"))
    if tail.endswith(".parquet") or tail.endswith(".csv"):
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read files under ``path`` as a stream with the declared ``schema``.

    ``fmt`` is ``parquet`` or ``csv``; CSV files carry a header line and are read
    with the same exact-field options as the batch CSV readers. The session's streams
    keep their state in RocksDB, unless the application was started with another store.
    """
    if not spark.sparkContext.getConf().contains(_STATE_STORE):
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(as_stream_path(path))


def prepare_marker_folder(spark: SparkSession, folder: str) -> None:
    """Create an empty end-of-input marker folder so that its stream can start."""
    spark.createDataFrame([], _MARKER_SCHEMA).write.mode("append").parquet(folder)


def mark_end_of_input(spark: SparkSession, folder: str) -> None:
    """Signal that no more input will arrive on the streams watching ``folder``.

    Rows that are read in a later micro-batch than the marker come too late and are
    lost; ``run_to_end`` makes sure that there are none.
    """
    spark.createDataFrame([(True,)], _MARKER_SCHEMA).write.mode("append").parquet(folder)


def with_end_marker(
    data: DataFrame,
    spark: SparkSession,
    marker_folder: str,
    control: str = CONTROL,
    end: str = END,
    watermark: bool = True,
    clock: str | None = None,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """``data`` plus the marker stream, with control columns and a watermark.

    Data rows get ``__end = false`` and control time 1970-01-02; a marker row has
    every data column NULL, ``__end = true`` and control time 2200-01-01. The
    watermark on the control column trails by a day, so it passes the data's
    control time only once a marker has been read. Without ``watermark`` the
    marker rows are only flagged, for jobs that react to them in ``foreachBatch``.

    With ``clock``, a time column of the data, that column takes the part of the control
    column: the watermark follows the data at a distance of ``delay``, and a marker
    moves it past all of them.
    """
    markers = spark.readStream.schema(_MARKER_SCHEMA).parquet(marker_folder)
    marker_rows = markers.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in data.schema.fields],
        F.lit(True).alias(end),
        F.lit(END_TIME).cast("timestamp").alias(control),
    )
    data_rows = data.select(
        "*", F.lit(False).alias(end), F.lit(DATA_TIME).cast("timestamp").alias(control)
    )
    if clock:
        marker_rows = marker_rows.withColumn(clock, F.col(control))
        return data_rows.unionByName(marker_rows).drop(control).withWatermark(clock, delay)
    both = data_rows.unionByName(marker_rows)
    return both.withWatermark(control, WATERMARK_DELAY) if watermark else both.drop(control)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the highest ``batch=<id>`` folder under ``path`` (below ``before``), or None."""
    versions = read_existing(spark, path)
    if versions is None:
        return None
    # The folders' names tell, not the rows: a version may rightly be empty.
    found = {int(m[1]) for file in versions.inputFiles() if (m := re.search(r"/batch=(\d+)/", file))}
    found = {batch for batch in found if before is None or batch < before}
    return spark.read.parquet(f"{path}/batch={max(found)}") if found else None


def run_available(writer, name: str | None = None):
    """Start a stream writer on everything available now and wait until it has been processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_to_end(
    spark: SparkSession, marker_folder: str, run: Callable[[int | None], None], max_files_per_trigger: int | None = None
) -> None:
    """Read all input and then mark its end, so that no row is read after the marker.

    ``run`` processes what is available with the given limit of files per micro-batch.
    First it works off the backlog under the limit. Once the end is marked, it runs
    without one: files that arrived in the meantime are then read in the same
    micro-batch as the marker.
    """
    run(max_files_per_trigger)
    mark_end_of_input(spark, marker_folder)
    run(None)


def run_all_available(writers: list) -> list:
    """Start several stream writers on everything available now, so that they run side
    by side, and wait until all have finished."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    for q in queries:
        q.awaitTermination()
    return queries
