"""Stored outputs and reruns of the jobs that write tables."""

from __future__ import annotations

import os

from registry_lake.catalog import read_table
from registry_lake.plans import history
from registry_lake.session import workspace


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_rerun_changes_nothing(spark, sf001):
    path = workspace(spark, "test-upsert")
    first = history.upsert_release(spark, sf001, table_path=path)
    assert {r["action"] for r in first.collect()} <= {"inserted", "updated", "unchanged", "kept"}
    after_first = rows(spark.read.parquet(path))
    est = read_table(spark, sf001, "estabelecimentos")
    release = history.NEWEST_RELEASE
    from registry_lake.functions.keys import release_of
    again = history.merge_into(spark, path, history._by_release(est.where(release_of("source_file") == release)))
    assert {r["action"] for r in again.collect()} <= {"unchanged", "kept"}
    assert rows(spark.read.parquet(path)) == after_first
