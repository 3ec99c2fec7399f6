import datetime as dt
import os

import pytest

from tarmac.plans import bronze
from tests.test_functions import FLIGHT_SCHEMA

RUN = dt.date(2026, 6, 1)
T = dt.datetime


def flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def flight(fid, dep):
    t = T(2026, 5, 1, 10, 0)
    return (fid, "A1", "G1", t, dep, t, t, t, t)


def test_monthly_append_and_replace(spark, workdir):
    src = spark.createDataFrame([("d1",), ("d2",)], "device_id string")
    dup, rep = f"{workdir}/dup", f"{workdir}/rep"
    for _ in range(2):
        assert bronze.monthly_accumulate(spark, src, dup, RUN) == "may2026"
        bronze.monthly_accumulate(spark, src, rep, RUN, rerun="replace")
    assert bronze.month_scan(spark, dup, "may2026").count() == 4
    assert bronze.month_scan(spark, rep, "may2026").count() == 2
    assert bronze.month_scan(spark, rep, "april2026").count() == 0
