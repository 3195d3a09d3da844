"""tallyline: ingest and reconcile bank transactions with Spark.

The library is a set of plain functions over lazy DataFrames:

- ``tallyline.sources``   read delimited text, JSON statements, Parquet partitions
  and catalog tables; save managed, partitioned and external tables and views.
- ``tallyline.functions`` column expressions: amounts rounded to cents, the 1%
  tolerance rule, date parsing, text slices, positions, distances and sentences.
- ``tallyline.operators`` DataFrame-to-DataFrame steps: the banded tolerance join,
  account reconciliation, control totals, text search, tokens and layout reports.
- ``tallyline.plans``     whole jobs that read a folder of tables and return a result.
- ``tallyline.streaming`` file streams, checkpointed ingestion and running counts.

Nothing here collects rows to the driver; every function returns a DataFrame that
Spark plans and runs.
"""

__version__ = "0.1.0"
