"""tarmac: airport ground-operations analytics on Apache Spark.

The library loads flight schedules, ground power (GPU) and pre-conditioned air
(PCA) usage feeds and route reference data through a bronze, silver and gold
layer, derives usage, turnaround and earliness measures with quality flags,
joins them into one de-duplicated analysis table and exports it as CSV and
Excel files written by the Spark executors.

Sub-packages:

* ``functions`` -- column expressions: time-zone shift, minute arithmetic,
  period labels, quality flags.
* ``operators`` -- reusable DataFrame operators: skew-safe joins, interval
  joins, chunked prefix scans and table audits.
* ``sources`` -- table storage with atomic commits, source readers and the
  CSV / Excel sinks.
* ``plans`` -- the bronze, silver and gold layers and the daily run.
* ``streaming`` -- Structured Streaming versions of the ingest and silver steps.
* ``jobs`` -- ready-to-run jobs over a folder of source tables.
"""

__version__ = "0.1.0"
