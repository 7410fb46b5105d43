"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from ledgerlens.cli import available_jobs, main
from ledgerlens.plans import reports
from tests.oracle import assert_same_rows


def test_cli_lists_and_runs_a_job(spark, sf001, workdir, capsys):
    assert "monthly_gross_profit" in available_jobs() and "load_raw_tables" in available_jobs()
    assert main(["--list"]) == 0
    assert "stream_stock_levels" in capsys.readouterr().out
    out = os.path.join(workdir, "mgp")
    assert main(["monthly_gross_profit", sf001, "--out", out]) == 0
    assert_same_rows(spark.read.parquet(out).collect(),
                     reports.monthly_gross_profit_job(spark, sf001).collect())
