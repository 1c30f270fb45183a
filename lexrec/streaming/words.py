"""Word counts and the shifted word ranking over a stream of corpus lines.

Each micro-batch's lines are merged into a ``WordCountStore`` (counts of the
new lines only, stored as a delta) under the batch's id, so a micro-batch
replayed after a restart is recognised and not counted twice. The stored
table is the running result after every micro-batch. The ranking job then
refreshes its top k from the previous top k and the words the micro-batch
touched, and joins the (static) dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexrec.operators import dictionary
from lexrec.operators.words import top_k
from lexrec.plans.word_jobs import SHIFTED_INNER, WordJob
from lexrec.plans.word_store import WordCountStore
from lexrec.session import work_dir
from lexrec.sources.tables import TEXT_LINES, read_table, table_path
from lexrec.streaming.sources import latest_version, run_available, stream_table


class CountMerger:
    """``foreachBatch`` function merging each micro-batch of lines into a store."""

    def __init__(self, store: WordCountStore, query: str):
        self.store = store
        self.query = query

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch, batch_id=f"{self.query}:{batch_id}")


class RankRefresher(CountMerger):
    """Merge a micro-batch, then refresh the job's ranking incrementally.

    Counts only grow, so a word the micro-batch did not touch and that was not in
    the previous top k cannot enter it. Only the previous top k and the touched
    words are looked up in the store, in the buckets that hold them (a semi-join the
    optimizer applies before the store's aggregation), instead of re-ranking every
    stored word.
    """

    def __init__(self, store: WordCountStore, query: str, job: WordJob, entries: DataFrame, out: str):
        super().__init__(store, query)
        self.job = job
        self.entries = entries
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        touched = self.store.delta_of(f"{self.query}:{batch_id}").select("pk")
        previous = latest_version(self.spark, f"{self.out}/top", batch_id)
        candidates = touched if previous is None else touched.unionByName(previous.select("pk"))
        totals = self.store.read(near=candidates).join(candidates, "pk", "left_semi")
        top_path = f"{self.out}/top/batch={batch_id}"
        top_k(totals, self.job.k).write.mode("overwrite").parquet(top_path)
        top = self.spark.read.parquet(top_path)
        ranking = dictionary.join_top(top, self.entries, self.job.join)
        ranking.write.mode("overwrite").parquet(f"{self.out}/ranking/batch={batch_id}")

    @property
    def spark(self) -> SparkSession:
        return self.store.spark


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest ``batch=<id>`` folder under ``path``."""
    return latest_version(spark, path)


def run_word_count_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the corpus lines available under ``source`` into the store at ``out/counts``."""
    store = WordCountStore(spark, f"{out}/counts")
    run_available(
        stream_table(spark, source, TEXT_LINES, max_files_per_trigger)
        .writeStream.foreachBatch(CountMerger(store, "word_counts"))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return store.read()


def stream_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of every token over the streamed corpus lines: ``pk, hits``."""
    return run_word_count_stream(spark, table_path(folder, "text_lines"), work_dir(spark, "stream_word_counts"))


def stream_rank_words(spark: SparkSession, folder: str) -> DataFrame:
    """The shifted ranking with its dictionary join, refreshed after every micro-batch
    of streamed corpus lines: ``pk, hits, att``."""
    out = work_dir(spark, "stream_rank_words")
    job = SHIFTED_INNER
    store = WordCountStore(spark, f"{out}/counts", steps=job.steps, pattern=job.pattern)
    entries = dictionary.entries(read_table(spark, folder, "lexicon_lines"))
    run_available(
        stream_table(spark, table_path(folder, "text_lines"), TEXT_LINES)
        .writeStream.foreachBatch(RankRefresher(store, "rank_words", job, entries, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return latest_batch(spark, f"{out}/ranking")
