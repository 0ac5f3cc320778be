"""kpi_ledger: turn quarterly company reports into verified, comparable KPI facts on Spark.

Layers, each a set of DataFrame -> DataFrame functions:

* ``sources``    read the input tables with declared schemas, list and decode report files, CSV in and out.
* ``functions``  column-level rules: text normalisation, value typing, period parsing, file-name tags.
* ``operators``  table harvesting, extraction, reconciliation, typing, the snapshot fact, marts, checks.
* ``plans``      warehouse jobs that write tables: loads, full and incremental builds, restarts.
* ``streaming``  the same jobs driven by Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
