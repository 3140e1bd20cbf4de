"""The command-line runner finds jobs and writes their results."""

import os

from bobbin.__main__ import main, resolve
from bobbin.plans import accounts
from bobbin.streaming import jobs


def test_resolve_names():
    assert resolve("accounts.supplier_names") is accounts.supplier_names
    assert resolve("streaming.attendance_stream") is jobs.attendance_stream


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "cli_out")
    main(["workforce.staff_names", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
