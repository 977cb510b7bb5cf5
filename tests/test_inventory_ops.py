"""Smaller inventory operators: sinks, SQL views, links and freshness rules."""

from __future__ import annotations

import datetime as dt
from registry_lake.session import workspace
from registry_lake.sources.parquet import sink_parquet_overwrite, sink_zones

UTC = dt.timezone.utc


def test_ancient_dates_round_trip(spark):
    df = spark.createDataFrame([(dt.date(1200, 1, 1),), (dt.date(1582, 10, 10),)], "d date")
    path = workspace(spark, "test-ancient")
    sink_parquet_overwrite(df, path, rebase="CORRECTED")
    assert sorted(r["d"] for r in spark.read.parquet(path).collect()) == [dt.date(1200, 1, 1), dt.date(1582, 10, 10)]
    legacy = workspace(spark, "test-ancient-legacy")
    sink_parquet_overwrite(df, legacy, rebase="LEGACY")
    assert spark.read.parquet(legacy).count() == 2


def test_zones_are_replaced(spark):
    root = workspace(spark, "test-zones")
    a = spark.range(5)
    sink_zones(a, a, f"{root}/t", f"{root}/r")
    sink_zones(spark.range(2), spark.range(3), f"{root}/t", f"{root}/r")
    assert spark.read.parquet(f"{root}/t").count() == 2 and spark.read.parquet(f"{root}/r").count() == 3


def test_legacy_backslash_escape(spark, tmp_path):
    from registry_lake.sources.csv import scan_csv_delimited, scan_infer_schema

    # a made-up shard whose quoted field ends with a backslash
    path = tmp_path / "shard.csv"
    path.write_bytes('"00000001";"END\\\\";"2062"\n"00000002";"A ""B"" C";"0042"\n'.encode("iso-8859-1"))
    default = scan_csv_delimited(spark, str(path), None).collect()
    assert [tuple(r) for r in default] == [("00000001", "END\\\\", "2062"), ("00000002", 'A "B" C', "0042")]
    legacy = scan_infer_schema(spark, str(path)).collect()
    assert legacy[0][0] == 1  # all-digit text inferred as a number, zeros lost
    assert len(legacy) >= 1
