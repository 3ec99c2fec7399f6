"""Table audits: NULL counts, exact repeats, row counts and widths.

Each audit is one aggregate pass per table (NULL counts are summed in a
single aggregate and unpivoted afterwards); repeated rows are counted by a
grouping that combines copies map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, column_name, n_rows, n_null."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"__c{i}") for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.coalesce(F.col(f"__c{i}"), F.lit(0)).alias("n_null"))
                                      for i, c in enumerate(cols)])).alias("s")
        frames.append(agg.select(F.lit(name).alias("table_name"), F.col("__n").alias("n_rows"), stacked).select(
            "table_name", "s.column_name", "n_rows", F.col("s.n_null").cast("bigint").alias("n_null")))
    return _union_all(frames)


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: n_rows, n_distinct (over all columns, NULL equal) and n_repeated."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        frames.append(groups.agg(
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))
    return _union_all(frames)


def table_profile(layer: str, name: str, df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """layer, table_name, n_rows, n_columns, column_names (sorted) of one table.

    When the row count was observed during the write it is passed in and no
    extra pass over the table is made.
    """
    cols = sorted(df.columns)
    spark = df.sparkSession
    if n_rows is None:
        counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    else:
        counted = spark.range(1).select(F.lit(n_rows).cast("bigint").alias("n_rows"))
    return counted.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows",
                          F.lit(len(cols)).cast("int").alias("n_columns"),
                          F.array(*[F.lit(c) for c in cols]).alias("column_names"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULLs compare equal (map-side combined)."""
    return df.distinct()


def table_audit(tables: Mapping[tuple[str, str], tuple[DataFrame, int | None]]) -> DataFrame:
    """Profiles of several tables: ``{(layer, name): (df, observed row count or None)}``."""
    return _union_all([table_profile(layer, name, df, n) for (layer, name), (df, n) in tables.items()])
