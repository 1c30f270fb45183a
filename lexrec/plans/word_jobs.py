"""Word ranking jobs over the corpus and the dictionary.

A word job is: tokenize every line, apply its word steps in order (upper,
lower, literal replacements), keep the words its pattern matches in full,
count them, keep the top k and attach dictionary values by join mode. The
filter sees transformed words and top-k runs before the join.

The functions taking ``(spark, folder)`` read the tables ``text_lines`` and
``lexicon_lines`` from ``folder`` and return the job's result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexrec.functions.text import (
    WordStep,
    apply_steps,
    find,
    full_match,
    lower_words,
    replace_literal,
    upper_words,
    word_tokens,
)
from lexrec.operators import dictionary
from lexrec.operators.words import count_words, tokenize, top_k, top_k_per_group, words
from lexrec.session import shuffled_in, work_dir
from lexrec.sinks.labelled import read_labelled, write_labelled, write_table
from lexrec.sources.files import read_lexicon_text, read_text_lines
from lexrec.sources.tables import read_table

#: Bytes of text whose words are counted per file by one task after the shuffle.
TEXT_PER_TASK = 16 << 20


@dataclass(frozen=True)
class WordJob:
    """Settings of one word ranking."""

    name: str
    steps: tuple[WordStep, ...]
    pattern: str
    k: int
    join: str  # 'inner', 'outer' or 'none'


# The three shipped word rankings.
SHIFTED_INNER = WordJob(
    "job1",
    (upper_words, replace_literal("A", "I"), replace_literal("D", "O"), replace_literal("T", "U")),
    ".*I.*",
    10,
    "inner",
)
LOWER_PLAIN = WordJob("job2", (lower_words,), ".*eat.*", 10, "none")
UPPER_OUTER = WordJob("job3", (upper_words,), ".*PAIN.*", 10, "outer")
SHIPPED_JOBS = (SHIFTED_INNER, LOWER_PLAIN, UPPER_OUTER)


def rank_words(lines: DataFrame, lexicon: DataFrame | None, job: WordJob) -> DataFrame:
    """One word job: ``pk, hits`` plus ``att`` unless the join mode is ``none``."""
    counts = count_words(words(lines, steps=job.steps, pattern=job.pattern))
    top = top_k(counts, job.k)
    if job.join == "none":
        return dictionary.join_top(top, None, "none")
    return dictionary.join_top(top, dictionary.entries(lexicon), job.join)


def run_word_job(
    spark: SparkSession, lines: DataFrame, lexicon: DataFrame | None, job: WordJob, out: str
) -> DataFrame:
    """Run a word job, writing its rows under the job's label to ``out/results`` and
    bad dictionary lines to ``out/rejects``; returns the written result."""
    if lexicon is not None and job.join != "none":
        write_labelled(dictionary.rejects(lexicon), f"{out}/rejects", job.name)
    ranked = rank_words(lines, lexicon, job)
    write_labelled(ranked, f"{out}/results", job.name)
    return read_labelled(spark, f"{out}/results", job.name, schema=ranked.schema)


def rank_words_multi(lines: DataFrame, lexicon: DataFrame, jobs: tuple[WordJob, ...]) -> DataFrame:
    """Several word jobs over one read of the corpus and dictionary.

    Raw tokens are counted once (a partial-aggregated shuffle of the corpus);
    every job's steps and filter then run on the distinct tokens only, the
    per-job words are re-summed, the top k per job is cut with a window that
    Spark limits per task before its shuffle, and the dictionary joins run on
    at most ``sum(k)`` ranked rows. Result: ``job, pk, hits, att`` (``att`` NULL
    for jobs without a dictionary).
    """
    raw = lines.select(F.explode(word_tokens("text")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )
    token = F.col("token")
    per_job = F.array(
        *[
            F.struct(
                F.lit(job.name).alias("job"),
                F.when(
                    full_match(apply_steps(token, job.steps), job.pattern),
                    apply_steps(token, job.steps),
                ).alias("word"),
            )
            for job in jobs
        ]
    )
    job_words = (
        raw.select(F.explode(per_job).alias("j"), "n")
        .select("j.job", "j.word", "n")
        .where(F.col("word").isNotNull())
    )
    counts = job_words.groupBy("job", F.col("word").alias("pk")).agg(F.sum("n").alias("hits"))
    max_k = max(job.k for job in jobs)
    k_of_job = reduce(
        lambda acc, job: acc.when(F.col("job") == job.name, F.lit(job.k)),
        jobs[1:],
        F.when(F.col("job") == jobs[0].name, F.lit(jobs[0].k)),
    )
    w = Window.partitionBy("job").orderBy(F.col("hits").desc(), F.col("pk").asc())
    ranked = (
        counts.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= max_k)
        .where(F.col("rn") <= k_of_job)
        .select("job", "pk", "hits")
    )
    # One join for every mode, so the ranked rows are computed once: the
    # dictionary is repeated once per job that uses it (a generator, not a
    # cross join), fully outer-joined on (job, pk), and each row is then kept
    # or filled by its job's mode.
    entries = dictionary.entries(lexicon)
    dict_jobs = [j.name for j in jobs if j.join != "none"]
    mode = reduce(
        lambda acc, job: acc.when(F.col("job") == job.name, F.lit(job.join)),
        jobs[1:],
        F.when(F.col("job") == jobs[0].name, F.lit(jobs[0].join)),
    )
    if dict_jobs:
        per_job_entries = entries.select(
            F.explode(F.array(*[F.lit(n) for n in dict_jobs])).alias("job"), "pk", "att"
        )
        joined = ranked.join(per_job_entries, ["job", "pk"], "full")
    else:
        joined = ranked.withColumn("att", F.lit(None).cast("string"))
    joined = joined.withColumn("__mode", mode)
    keep = (
        (F.col("__mode") == "outer")
        | ((F.col("__mode") == "inner") & F.col("hits").isNotNull() & F.col("att").isNotNull())
        | ((F.col("__mode") == "none") & F.col("hits").isNotNull())
    )
    return joined.where(keep).select(
        "job",
        "pk",
        F.when(F.col("__mode") == "outer", F.coalesce(F.col("hits"), F.lit(-1).cast("long")))
        .otherwise(F.col("hits"))
        .alias("hits"),
        F.when(F.col("__mode") == "outer", F.coalesce(F.col("att"), F.lit("null")))
        .when(F.col("__mode") == "inner", F.col("att"))
        .otherwise(F.lit(None).cast("string"))
        .alias("att"),
    )


# ---------------------------------------------------------------------------
# Jobs over the stored tables.
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "text_lines"), read_table(spark, folder, "lexicon_lines")


def word_job_shifted_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case, replace A→I, D→O, T→U, keep words containing I, top 10, inner dictionary join."""
    lines, lexicon = _inputs(spark, folder)
    return run_word_job(spark, lines, lexicon, SHIFTED_INNER, work_dir(spark, "word_jobs"))


def word_job_lower_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case, keep words containing 'eat', top 10 with counts, no dictionary."""
    lines = read_table(spark, folder, "text_lines")
    return run_word_job(spark, lines, None, LOWER_PLAIN, work_dir(spark, "word_jobs"))


def word_job_upper_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case, keep words containing PAIN, top 10, full outer join with the dictionary."""
    lines, lexicon = _inputs(spark, folder)
    return run_word_job(spark, lines, lexicon, UPPER_OUTER, work_dir(spark, "word_jobs"))


def run_word_jobs(
    spark: SparkSession, lines: DataFrame, lexicon: DataFrame, jobs: tuple[WordJob, ...], out: str
) -> DataFrame:
    """Run several word jobs over one read of the corpus, writing each one's rows under its
    label to ``out/results`` and bad dictionary lines to ``out/rejects``; returns all rows."""
    write_table(dictionary.rejects(lexicon), f"{out}/rejects")
    result = rank_words_multi(lines, lexicon, jobs)
    (
        result.withColumn("label", F.col("job"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("label")
        .parquet(f"{out}/results")
    )
    return spark.read.schema(result.schema).parquet(f"{out}/results").select("job", "pk", "hits", "att")


def run_rank_words_multi(spark: SparkSession, folder: str) -> DataFrame:
    """The three shipped rankings in one job; each ranking's rows under its own label."""
    return run_word_jobs(spark, *_inputs(spark, folder), SHIPPED_JOBS, work_dir(spark, "rank_words_multi"))


def rank_words_from_files(
    spark: SparkSession, corpus: str, dictionary_file: str, jobs: tuple[WordJob, ...] = SHIPPED_JOBS
) -> DataFrame:
    """Word rankings from text files: those under ``corpus`` and a dictionary of ``KEY,VALUE`` lines.

    Lines may end as on any system. Returns ``job, pk, hits, att``.
    """
    lines = read_text_lines(spark, corpus, any_ending=True)
    lexicon = read_lexicon_text(spark, dictionary_file, any_ending=True)
    return run_word_jobs(spark, lines, lexicon, jobs, work_dir(spark, "rank_words_from_files"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence of the corpus: ``line_id, pos, token``."""
    return tokenize(read_table(spark, folder, "text_lines"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token (case kept): ``pk, hits``."""
    return count_words(words(read_table(spark, folder, "text_lines")))


def _written_per_file(result: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    """``result``, made of the words of each file, written as a table and read back.

    Nearly every file has its own words, so there are as many counts as the text is long;
    they are shuffled into partitions that hold a fixed amount of text each.
    """
    spark = result.sparkSession
    size = lines.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    out = work_dir(spark, name)
    with shuffled_in(spark, size // TEXT_PER_TASK + 1, "16m"):
        write_table(result, out)
    return spark.read.schema(result.schema).parquet(out)


def word_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token per file: ``file_name, pk, hits``."""
    lines = read_table(spark, folder, "text_lines")
    return _written_per_file(count_words(words(lines, keep=("file_name",)), by=("file_name",)), lines, "word_counts_per_file")


def top_k_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common tokens, ties by token ascending."""
    return top_k(word_counts(spark, folder), 10)


def bottom_k_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 least common tokens, ties by token ascending."""
    return top_k(word_counts(spark, folder), 10, ascending=True)


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's 10 most common upper-cased words: ``file_name, rank, pk, hits``."""
    lines = read_table(spark, folder, "text_lines")
    counts = count_words(words(lines, steps=(upper_words,), keep=("file_name",)), by=("file_name",))
    top = top_k_per_group(counts, ("file_name",), 10).select("file_name", F.col("rank").cast("int").alias("rank"), "pk", "hits")
    return _written_per_file(top, lines, "top_words_per_file")


def distinctive_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's 10 keywords: ``file_name, rank, pk, hits, keyness``.

    Keyness is the log-likelihood ratio of a lower-cased word's count in the file against
    all other files. Only words that are more frequent in the file take part.
    """
    lines = read_table(spark, folder, "text_lines")
    counted = count_words(words(lines, steps=(lower_words,), keep=("file_name",)), by=("file_name",))
    # Counted once, then read for the totals per word, per file and of the corpus.
    counts = _written_per_file(counted, lines, "words_per_file")
    per_word = counts.groupBy("pk").agg(F.sum("hits").alias("of_word"))
    per_file = counts.groupBy(F.col("file_name").alias("file")).agg(F.sum("hits").alias("of_file"))
    whole = counts.agg(F.sum("hits")).scalar()
    joined = counts.join(per_word, "pk").join(per_file, F.col("file_name").eqNullSafe(F.col("file"))).withColumn("whole", whole)
    a, c = F.col("hits").cast("double"), F.col("of_file").cast("double")
    b, d = F.col("of_word") - a, F.col("whole") - c
    share = F.col("of_word") / F.col("whole")
    elsewhere = F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0)
    scored = joined.where(a * d > b * c).withColumn("keyness", 2 * (a * F.log(a / (c * share)) + elsewhere))
    best = Window.partitionBy("file_name").orderBy(F.round("keyness", 6).desc(), "pk")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where("rank <= 10")
    return _written_per_file(ranked.select("file_name", "rank", "pk", "hits", "keyness"), lines, "distinctive_words_per_file")


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dictionary into ``line_no, pk, att``; bad lines go to a rejects table."""
    lexicon = read_table(spark, folder, "lexicon_lines")
    out = work_dir(spark, "dictionary")
    write_table(dictionary.rejects(lexicon), f"{out}/rejects")
    write_table(dictionary.entries(lexicon), f"{out}/entries")
    return spark.read.parquet(f"{out}/entries")


def dictionary_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dictionary lines that do not parse into a key and a value: ``line_no, line``."""
    lexicon = read_table(spark, folder, "lexicon_lines")
    out = work_dir(spark, "dictionary")
    write_table(dictionary.rejects(lexicon), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on several valid lines: ``pk, n_lines, n_values``."""
    return dictionary.conflicts(dictionary.entries(read_table(spark, folder, "lexicon_lines")))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each dictionary key among the upper-cased tokens, 0 if none.

    Words are counted first, so that the join meets one row for each distinct word.
    """
    lines, lexicon = _inputs(spark, folder)
    entries = dictionary.entries(lexicon)
    hits = count_words(words(lines, steps=(upper_words,)))
    return (
        entries.join(hits, "pk", "left")
        .select("line_no", "pk", "att", F.coalesce("hits", F.lit(0).cast("long")).alias("hits"))
    )


def dictionary_lookup_all_words(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary values for every shifted word containing I, with no top-k cut."""
    lines, lexicon = _inputs(spark, folder)
    entries = dictionary.entries(lexicon)
    hits = count_words(words(lines, steps=SHIFTED_INNER.steps, pattern=SHIFTED_INNER.pattern))
    return hits.join(entries, "pk").select("pk", "hits", "att")


def comment_word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common lower-cased words of all comments."""
    comments = read_table(spark, folder, "comment_records")
    return top_k(count_words(words(comments, text="comment", steps=(lower_words,))), 10)


def filter_comments_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Comments in which 'eat' is found anywhere (case-sensitive), columns as stored."""
    comments = read_table(spark, folder, "comment_records")
    return comments.where(find("comment", "eat"))


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over views named like the tables; the
# tests compare the jobs with them.
# ---------------------------------------------------------------------------

_SPLIT = "list_filter(regexp_split_to_array(text, '[^A-Za-z0-9_]+'), lambda x: x <> '')"
_TOKENS = f"(SELECT line_id, file_name, unnest({_SPLIT}) AS token FROM text_lines)"
_STRIP = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DICTIONARY = f"""(
  SELECT line_no, line,
         len(list_filter(f[2:], lambda x: x <> '')) > 0 AS valid,
         {_STRIP.format("f[1]")} AS pk,
         {_STRIP.format("f[2]")} AS att
  FROM (SELECT line_no, line, string_split(upper(line), ',') AS f FROM lexicon_lines)
)"""
_ENTRIES = f"(SELECT line_no, pk, att FROM {_DICTIONARY} WHERE valid)"
_SHIFTED = "replace(replace(replace(upper(token), 'A', 'I'), 'D', 'O'), 'T', 'U')"


def _top(words_sql: str, k: int = 10) -> str:
    return f"(SELECT word AS pk, count(*) AS hits FROM {words_sql} GROUP BY word ORDER BY hits DESC, pk LIMIT {k})"


_JOB1_WORDS = f"(SELECT {_SHIFTED} AS word FROM {_TOKENS} WHERE regexp_full_match({_SHIFTED}, '.*I.*'))"
_JOB2_WORDS = f"(SELECT lower(token) AS word FROM {_TOKENS} WHERE regexp_full_match(lower(token), '.*eat.*'))"
_JOB3_WORDS = f"(SELECT upper(token) AS word FROM {_TOKENS} WHERE regexp_full_match(upper(token), '.*PAIN.*'))"

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {_SPLIT} AS t FROM text_lines)
"""
WORD_COUNTS_SQL = f"SELECT token AS pk, count(*) AS hits FROM {_TOKENS} GROUP BY token"
WORD_COUNTS_PER_FILE_SQL = f"SELECT file_name, token AS pk, count(*) AS hits FROM {_TOKENS} GROUP BY file_name, token"
TOP_K_WORDS_SQL = f"{WORD_COUNTS_SQL} ORDER BY hits DESC, pk LIMIT 10"
BOTTOM_K_WORDS_SQL = f"{WORD_COUNTS_SQL} ORDER BY hits ASC, pk LIMIT 10"
TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, CAST(rn AS INTEGER) AS rank, pk, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY hits DESC, pk) AS rn
  FROM (SELECT file_name, upper(token) AS pk, count(*) AS hits FROM {_TOKENS} GROUP BY 1, 2)
) WHERE rn <= 10
"""
DISTINCTIVE_WORDS_PER_FILE_SQL = f"""
WITH n AS (SELECT file_name, lower(token) AS pk, count(*) AS a FROM {_TOKENS} GROUP BY 1, 2),
t AS (
  SELECT *, sum(a) OVER (PARTITION BY pk) - a AS b, sum(a) OVER (PARTITION BY file_name) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY file_name) AS d
  FROM n
), k AS (
  SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                 + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS keyness
  FROM (SELECT file_name, pk, a::DOUBLE AS a, b::DOUBLE AS b, c::DOUBLE AS c, d::DOUBLE AS d FROM t)
  WHERE a * d > b * c
)
SELECT file_name, CAST(rn AS INTEGER) AS rank, pk, CAST(a AS BIGINT) AS hits, keyness FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(keyness, 6) DESC, pk) AS rn FROM k
) WHERE rn <= 10
"""
WORD_JOB_SHIFTED_INNER_SQL = f"SELECT t.pk, t.hits, d.att FROM {_top(_JOB1_WORDS)} t JOIN {_ENTRIES} d ON t.pk = d.pk"
WORD_JOB_LOWER_PLAIN_SQL = f"SELECT pk, hits FROM {_top(_JOB2_WORDS)}"
WORD_JOB_UPPER_OUTER_SQL = f"""
SELECT coalesce(t.pk, d.pk) AS pk, coalesce(t.hits, -1) AS hits, coalesce(d.att, 'null') AS att
FROM {_top(_JOB3_WORDS)} t FULL OUTER JOIN {_ENTRIES} d ON t.pk = d.pk
"""
RANK_WORDS_MULTI_SQL = f"""
SELECT 'job1' AS job, pk, hits, att FROM ({WORD_JOB_SHIFTED_INNER_SQL})
UNION ALL SELECT 'job2', pk, hits, CAST(NULL AS VARCHAR) FROM ({WORD_JOB_LOWER_PLAIN_SQL})
UNION ALL SELECT 'job3', pk, hits, att FROM ({WORD_JOB_UPPER_OUTER_SQL})
"""
LOAD_DICTIONARY_SQL = f"SELECT line_no, pk, att FROM {_ENTRIES}"
DICTIONARY_REJECTS_SQL = f"SELECT line_no, line FROM {_DICTIONARY} WHERE NOT valid"
DICTIONARY_CONFLICTS_SQL = f"""
SELECT pk, count(*) AS n_lines, count(DISTINCT att) AS n_values FROM {_ENTRIES}
GROUP BY pk HAVING count(*) >= 2
"""
DICTIONARY_COVERAGE_SQL = f"""
SELECT d.line_no, d.pk, d.att, coalesce(c.hits, 0) AS hits
FROM {_ENTRIES} d LEFT JOIN (SELECT upper(token) AS pk, count(*) AS hits FROM {_TOKENS} GROUP BY 1) c
ON d.pk = c.pk
"""
DICTIONARY_LOOKUP_ALL_WORDS_SQL = f"""
SELECT c.pk, c.hits, d.att
FROM (SELECT word AS pk, count(*) AS hits FROM {_JOB1_WORDS} GROUP BY word) c JOIN {_ENTRIES} d ON c.pk = d.pk
"""
COMMENT_WORD_RANKING_SQL = """
SELECT lower(token) AS pk, count(*) AS hits
FROM (SELECT unnest(list_filter(regexp_split_to_array(comment, '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS token
      FROM comment_records WHERE comment IS NOT NULL)
GROUP BY 1 ORDER BY hits DESC, pk LIMIT 10
"""
FILTER_COMMENTS_REGEX_SQL = "SELECT * FROM comment_records WHERE regexp_matches(comment, 'eat')"
