"""Word operators and word jobs on a small corpus built here (the text is made up for the test)."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lexrec.operators import dictionary
from lexrec.operators.sketches import approx_top
from lexrec.operators.words import count_words, tokenize, top_k, words
from lexrec.plans import word_jobs
from lexrec.plans.collocations import following_words
from lexrec.plans.word_jobs import LOWER_PLAIN, SHIFTED_INNER, SHIPPED_JOBS, UPPER_OUTER, rank_words, rank_words_multi
from lexrec.plans.word_store import WordCountStore
from lexrec.sinks.labelled import write_table

CORPUS = [
    "Dear heart, I am ill; all is pain!",
    "A heavy death -- great pain, painful PAIN.",
    "",
    "Eat meat; don't eat café a_b 42",
]
DICTIONARY = ["DEAR,A1", "DEATH,B2", "DEAD,C3", "HEART,D4", "HEAVEN,E5", "HEAVY,F6", "ILL,G7", "I,G8"]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(CORPUS)], "line_id long, text string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(DICTIONARY)], "line_no long, line string")


def test_tokenize_positions_and_ascii_words(lines):
    got = [tuple(r) for r in tokenize(lines).where("line_id = 4").orderBy("pos").collect()]
    assert [t for _, _, t in got] == ["Eat", "meat", "don", "t", "eat", "caf", "a_b", "42"]
    assert [p for _, p, _ in got] == list(range(1, 9))
    assert tokenize(lines).count() == 23
    assert tokenize(lines).where("line_id = 3").count() == 0


def test_counts_add_up_to_tokens(lines):
    counts = count_words(words(lines))
    assert counts.agg({"hits": "sum"}).collect()[0][0] == 23


def test_shifted_job_before_join(lines):
    counts = count_words(words(lines, steps=SHIFTED_INNER.steps, pattern=SHIFTED_INNER.pattern))
    top = [tuple(r) for r in top_k(counts, 10).collect()]
    assert top[0] == ("PIIN", 3)
    assert top[1:4] == [("EIU", 2), ("I", 2), ("ILL", 2)]
    assert ("OEIUH", 1) not in top and ("PIINFUL", 1) not in top


def test_shipped_jobs(lines, lexicon):
    assert sorted(tuple(r) for r in rank_words(lines, lexicon, SHIFTED_INNER).collect()) == [
        ("I", 2, "G8"),
        ("ILL", 2, "G7"),
    ]
    plain = rank_words(lines, None, LOWER_PLAIN)
    assert plain.columns == ["pk", "hits"]
    assert sorted(tuple(r) for r in plain.collect()) == [("death", 1), ("eat", 2), ("great", 1), ("meat", 1)]
    outer = sorted(tuple(r) for r in rank_words(lines, lexicon, UPPER_OUTER).collect())
    assert ("PAIN", 3, "null") in outer and ("PAINFUL", 1, "null") in outer
    assert sorted(r for r in outer if r[1] == -1) == sorted((d.split(",")[0], -1, d.split(",")[1]) for d in DICTIONARY)


def test_multi_job_equals_single_jobs(lines, lexicon):
    multi = rank_words_multi(lines, lexicon, SHIPPED_JOBS)
    for job in SHIPPED_JOBS:
        single = rank_words(lines, lexicon, job)
        mine = multi.where(f"job = '{job.name}'").select(*single.columns)
        assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, single.collect()))


def test_dictionary_parsing_of_odd_lines(spark):
    raw = [
        "dear,a1",
        " HEART ,\tD4\x0b",
        "KEY,",
        "KEY,,",
        "",
        "nocomma",
        ",VALUE",
        "K,,V",
        "a,b,c",
        "dear,Z9",
    ]
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(raw)], "line_no long, line string")
    entries = sorted(map(tuple, dictionary.entries(lines).collect()))
    assert entries == [
        (1, "DEAR", "A1"),
        (2, "HEART", "D4"),
        (7, "", "VALUE"),
        (8, "K", ""),
        (9, "A", "B"),
        (10, "DEAR", "Z9"),
    ]
    assert sorted(r.line_no for r in dictionary.rejects(lines).collect()) == [3, 4, 5, 6]
    assert [tuple(r) for r in dictionary.conflicts(dictionary.entries(lines)).collect()] == [("DEAR", 2, 2)]


def test_outer_join_sentinels(spark):
    top = spark.createDataFrame([("A", 5), ("B", 2)], "pk string, hits long")
    entries = spark.createDataFrame([(1, "A", "x"), (2, "A", "y"), (3, "C", "z")], "line_no long, pk string, att string")
    got = sorted(map(tuple, dictionary.join_top(top, entries, "outer").collect()))
    assert got == [("A", 5, "x"), ("A", 5, "y"), ("B", 2, "null"), ("C", -1, "z")]


def test_equally_common_words_fill_the_top(spark):
    """More distinct words than counters, all as common: none stands out, and k of them come back."""
    words = spark.range(60_000).select(F.concat(F.lit("w"), "id").alias("word"))
    top = approx_top(words, 10).collect()
    assert len(top) == 10 and all(0 <= r.hits <= 1 for r in top)


def test_few_words_are_looked_up_in_few_buckets(spark):
    store = WordCountStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.merge(spark.createDataFrame([(" ".join(f"w{i}" for i in range(2000)),)], "text string"), "first")
    store.merge(spark.createDataFrame([("",)], "text string"), "without words")
    store.merge(spark.createDataFrame([("w7 w7 w8",)], "text string"), "second")
    near = spark.createDataFrame([("w7",)], "pk string")
    few = store.read(near=near)
    assert {r.pk: r.hits for r in few.where("pk in ('w7', 'w9')").collect()}.get("w7") == 3
    opened = store._stored(store._parts(store._log()), near).select(F.input_file_name()).distinct().collect()
    assert len({file.split("bucket=")[1].split("/")[0] for file, in opened}) == 1
    assert store.read().count() == 2000 and few.count() < 200
    store.compact()
    assert store.read().agg({"hits": "sum"}).first()[0] == 2003


def test_pairs_of_words_read_each_text_twice_at_most(spark):
    read = spark.sparkContext.accumulator(0)

    def text_of(line_no):
        read.add(1)
        return f"\u212aelvin word{line_no}, End"

    text = F.udf(text_of, "string").asNondeterministic()
    numbers = spark.range(400, numPartitions=4).select(F.col("id").alias("line_id"), F.lit("a.txt").alias("file_name"), F.col("id").alias("line_no"))
    found = {tuple(r) for r in following_words(numbers.withColumn("text", text("line_no"))).collect()}
    assert read.value <= 800
    assert {("elvin", "word7"), ("word7", "end"), ("end", "elvin")} <= found and len(found) == 801


@pytest.mark.parametrize("query", ["word_counts_per_file", "top_words_per_file", "distinctive_words_per_file"])
def test_more_text_is_counted_per_file_in_more_tasks(spark, tmp_path, monkeypatch, query):
    rows = [(i, f"file{i % 3}", i, text) for i, text in enumerate(CORPUS)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, text string").write.parquet(f"{tmp_path}/text_lines.parquet")
    setting, partitions = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)

    def noted(df, path):
        partitions.append(int(spark.conf.get(setting)))
        write_table(df, path)

    monkeypatch.setattr(word_jobs, "write_table", noted)
    monkeypatch.setattr(word_jobs, "TEXT_PER_TASK", 5, raising=False)
    assert getattr(word_jobs, query)(spark, str(tmp_path)).count() > 0
    size = sum(len(text.encode()) for text in CORPUS)
    assert partitions and set(partitions) == {size // 5 + 1} and spark.conf.get(setting) == before
