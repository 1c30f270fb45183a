"""lexrec: word ranking and keyed-record enrichment as Spark DataFrame jobs.

The package is a set of plain functions from DataFrames to DataFrames. They
compose with ``DataFrame.transform`` and most of them work unchanged on batch
and streaming DataFrames.

Sub-packages:

* ``sources``   -- declared schemas and readers for the corpus, the dictionary,
                   transaction, car and comment records (Parquet, CSV, text).
* ``functions`` -- column expressions: tokenizing, case mapping, literal
                   replacement, regex matching, currency cleaning, row sums.
* ``operators`` -- DataFrame operators: validation and quarantine, word counts
                   and top-k, dictionary parsing and joins, right-wins record
                   joins, count panes and count windows, latest-version and
                   de-duplication, sketches.
* ``plans``     -- the composite jobs: word rankings, record enrichment,
                   loaders that write typed tables and quarantine tables,
                   current-state merges.
* ``streaming`` -- the same jobs on Structured Streaming inputs.
* ``sinks``     -- labelled output tables.
"""

__version__ = "0.1.0"
