"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int = 120) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], SCHEMA)


def test_one_of_each_group_of_near_copies_stays(spark):
    first, second, third = (" ".join(words(seed)) for seed in (1, 2, 3))
    near = " ".join([*words(1)[:-1], "changed"])
    rows = [(4, first), (2, near), (7, first), (9, second), (9, third), (9, third), (None, " ".join(words(4))), (None, " ".join(words(5))), (11, None), (12, "")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [rows[1], rows[3], rows[4], rows[6], rows[7], rows[8], rows[9]]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert corpus_pipeline.without_near_copies(spark, documents(spark, []), "").count() == 0
