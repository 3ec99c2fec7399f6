"""Small helpers that the text operators share: stored intermediate tables and Arrow columns."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.session import new_work_dir, ship_package


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, pins results that a recomputation could order differently, and lets the
    planner see the true size of what follows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_ROWS = 2_000
BATCH_BYTES = 4 << 20
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ready(spark: SparkSession) -> SparkSession:
    """Make this package importable in the Python workers and keep their batches small.

    Rows that hold whole texts are large, so the session's Arrow batches are limited to ``BATCH_ROWS`` rows and
    about ``BATCH_BYTES`` bytes; a longer text makes a batch of its own.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(_ROWS_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_ROWS_SETTING, str(BATCH_ROWS))
    spark.conf.set(_BYTES_SETTING, str(BATCH_BYTES))
    return spark


def strings(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, NULL as the empty text."""
    return [x or "" for x in column.to_pylist()]


def batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """A record batch of plain lists, NumPy arrays or Arrow arrays in the order of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def id_numbers(column: pa.Array) -> np.ndarray:
    """Ids as integers; NULL becomes the smallest one, which no table uses."""
    return column.fill_null(np.iinfo(np.int64).min).to_numpy()
