"""The catalogue of runnable jobs: name -> function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexrec.plans import collocations, enrichment, history, make_report, records, statements, windows, word_jobs, word_store
from lexrec.streaming import enrichment as stream_enrichment
from lexrec.streaming import nearby
from lexrec.streaming import panes as stream_panes
from lexrec.streaming import records as stream_records
from lexrec.streaming import words as stream_words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "tokenize_lines": word_jobs.tokenize_lines,
    "word_counts": word_jobs.word_counts,
    "word_counts_per_file": word_jobs.word_counts_per_file,
    "top_k_words": word_jobs.top_k_words,
    "bottom_k_words": word_jobs.bottom_k_words,
    "top_words_per_file": word_jobs.top_words_per_file,
    "distinctive_words_per_file": word_jobs.distinctive_words_per_file,
    "word_job_shifted_inner": word_jobs.word_job_shifted_inner,
    "word_job_lower_plain": word_jobs.word_job_lower_plain,
    "word_job_upper_outer": word_jobs.word_job_upper_outer,
    "rank_words_multi": word_jobs.run_rank_words_multi,
    "load_dictionary": word_jobs.load_dictionary,
    "dictionary_rejects": word_jobs.dictionary_rejects,
    "dictionary_conflicts": word_jobs.dictionary_conflicts,
    "dictionary_coverage": word_jobs.dictionary_coverage,
    "dictionary_lookup_all_words": word_jobs.dictionary_lookup_all_words,
    "comment_word_ranking": word_jobs.comment_word_ranking,
    "filter_comments_regex": word_jobs.filter_comments_regex,
    "approx_distinct_words": word_store.approx_distinct_words,
    "approx_top_words": word_store.approx_top_words,
    "merge_word_counts": word_store.merge_word_counts,
    "load_transactions": records.load_transactions,
    "load_cars": records.load_cars,
    "load_comments": records.load_comments,
    "quarantine_transactions": records.quarantine_transactions,
    "quarantine_cars": records.quarantine_cars,
    "transaction_load_status": records.transaction_load_status,
    "car_load_status": records.car_load_status,
    "clean_currency": records.clean_currency,
    "filter_dimension": records.filter_dimension,
    "upper_dimension": records.upper_dimension,
    "sum_columns": records.sum_columns,
    "divide_column": records.divide_column,
    "derive_activity_columns": records.derive_activity_columns,
    "join_transactions_cars": records.join_transactions_cars,
    "join_transactions_cars_outer": records.join_transactions_cars_outer,
    "transaction_branches": enrichment.transaction_branches,
    "enrich_records": enrichment.enrich_records,
    "enrich_records_outer": enrichment.enrich_records_outer,
    "enrich_records_without_joins": enrichment.enrich_records_without_joins,
    "enrich_latest_records": enrichment.enrich_latest_records,
    "enrich_records_in_panes": enrichment.enrich_records_in_panes,
    "sink_join_taps": enrichment.sink_join_taps,
    "enrich_records_as_received": history.enrich_records_as_received,
    "enriched_record_history": history.enriched_record_history,
    "word_collocations": collocations.word_collocations,
    "account_statements": statements.account_statements,
    "monthly_make_report": make_report.monthly_make_report,
    "transactions_latest_by_id": records.transactions_latest_by_id,
    "cars_latest_by_id": records.cars_latest_by_id,
    "dedupe_transactions": records.dedupe_transactions,
    "first_n_records": records.first_n_records,
    "count_panes": windows.count_panes,
    "count_windows": windows.count_windows,
    "sum_per_window": windows.sum_per_window,
    "join_within_panes": windows.join_within_panes,
    "stream_load_transactions": stream_records.stream_load_transactions,
    "stream_load_cars": stream_records.stream_load_cars,
    "stream_quarantine_transactions": stream_records.stream_quarantine_transactions,
    "stream_quarantine_cars": stream_records.stream_quarantine_cars,
    "stream_dedupe_transactions": stream_records.stream_dedupe_transactions,
    "stream_upsert_transactions": stream_records.stream_upsert_transactions,
    "stream_upsert_cars": stream_records.stream_upsert_cars,
    "stream_join_inner": stream_records.stream_join_inner,
    "stream_join_outer": stream_records.stream_join_outer,
    "stream_match_nearby_records": nearby.stream_match_nearby_records,
    "stream_join_within_panes": stream_records.stream_join_within_panes,
    "stream_count_panes": stream_panes.stream_count_panes,
    "stream_final_flush": stream_panes.stream_final_flush,
    "stream_count_windows": stream_panes.stream_count_windows,
    "stream_word_counts": stream_words.stream_word_counts,
    "stream_rank_words": stream_words.stream_rank_words,
    "stream_enrich_records": stream_enrichment.stream_enrich_records,
    "stream_enrich_records_outer": stream_enrichment.stream_enrich_records_outer,
}
