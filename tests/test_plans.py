"""Plan shape of the batch jobs: built-in operators only, scans pruned, no single-task work."""

from __future__ import annotations

import pytest

from lexrec.plans import records, windows, word_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_windows_only_gather_partition_counts(spark, sf001):
    plan = plan_of(windows.count_windows(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    # The only single-partition step is the running total over per-partition counts.
    for part in plan.split("Exchange SinglePartition")[1:]:
        assert "__pid" in part.splitlines()[0] or "__pid" in part.splitlines()[1]


def test_scans_read_only_used_columns(spark, sf001):
    assert "ReadSchema: struct<text:string>" in plan_of(word_jobs.word_counts(spark, sf001))
    plan = plan_of(records.filter_dimension(spark, sf001))
    assert "PushedFilters: [IsNotNull(first_name)]" in plan


def test_multi_ranking_reads_corpus_once(spark, sf001):
    lines_plan = plan_of(word_jobs.rank_words_multi(
        word_jobs.read_table(spark, sf001, "text_lines"),
        word_jobs.read_table(spark, sf001, "lexicon_lines"),
        word_jobs.SHIPPED_JOBS,
    ))
    assert lines_plan.count("text_lines.parquet") == 1


def test_inner_dictionary_join_broadcasts_the_top_k(spark, sf001):
    lines = word_jobs.read_table(spark, sf001, "text_lines")
    lexicon = word_jobs.read_table(spark, sf001, "lexicon_lines")
    plan = plan_of(word_jobs.rank_words(lines, lexicon, word_jobs.SHIFTED_INNER))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
