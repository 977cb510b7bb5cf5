"""The command line runs jobs and loads."""

from __future__ import annotations

import os

from registry_lake.__main__ import main
from registry_lake.catalog import read_table
from registry_lake.jobs import JOBS
from registry_lake.plans.datasets import LOOKUPS
from registry_lake.plans.load import Lake, land_raw
from registry_lake.session import workspace


def test_every_job_is_listed():
    assert len(JOBS) >= 50
    assert main(["list"]) == 0


def test_run_writes_the_job_result(spark, sf0001):
    out = workspace(spark, "test-cli-run")
    assert main(["run", "email_domain_counts", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_load_reports_success(spark, sf0001):
    lake = Lake.under(workspace(spark, "test-cli-load"))
    for s in LOOKUPS:
        land_raw(read_table(spark, sf0001, s.table), lake, s, shards=1)
    names = ",".join(s.name for s in LOOKUPS)
    assert main(["load", "--raw", lake.raw, "--trusted", lake.trusted, "--refined", lake.refined,
                 "--datasets", names]) == 0
    assert os.path.isdir(lake.path("refined", "Cnaes"))


def test_explain_prints_the_plan(spark, sf0001, capsys):
    assert main(["explain", "company_branch_summary", "--tables", sf0001]) == 0
    assert "Physical Plan" in capsys.readouterr().out
