"""Ready-to-run jobs over a folder of source tables.

Each job takes a Spark session and the folder holding the source tables
(``<name>.parquet``) and returns a DataFrame.  Jobs that store tables write
them below a fresh folder under the session's ``spark.checkpoint.dir`` and
return what they read back from storage.  Some modules also carry DuckDB SQL
(constants ending in ``_SQL``) stating what a job returns, used by the tests.
"""
