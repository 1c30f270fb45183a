"""The jobs on Structured Streaming inputs.

Inputs are file streams (Parquet by default) read with declared schemas. Every
job checkpoints under the session's checkpoint root, writes with an
exactly-once sink (the file sink, or ``foreachBatch`` writing idempotently by
batch id), and can be stopped and restarted without losing or repeating a
record. Jobs whose result depends on the end of input (count panes, outer
joins) read a second, tiny stream of end-of-input markers. Count-pane jobs
keep their open panes in a table written by batch id and release them when a
marker arrives in a micro-batch; outer joins watermark a control column that
only a marker moves, which releases their unmatched rows. No data row is ever
late, because data rows all carry the same control time.
"""
