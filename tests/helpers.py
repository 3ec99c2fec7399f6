"""Multiset comparison of Spark results with DuckDB SQL or with brute-force rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["flight_schedule_data", "flight_schedule_bronze", "gpu_dataset", "pca_dataset",
          "gpu_dataset_monthly", "location_reference_data"]


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def canon(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_rows(df, expected_cols, expected_rows) -> None:
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols]
    got = canon([tuple(r) for r in df.collect()])
    exp = canon(expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)}"
    assert got == exp
