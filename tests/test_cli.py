"""The command line runs a job and a daily run end to end."""

import datetime as dt

from tarmac.__main__ import main
from tests.conftest import data_dir


def test_job_writes_its_result(spark, workdir):
    out = f"{workdir}/route_conflicts"
    assert main(["job", "route_conflicts", "--sources", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
