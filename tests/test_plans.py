"""Physical plans: loads stay map-only and JVM-side, scans are pruned and
filtered at the source, current state is an aggregation (not a window)."""

from __future__ import annotations

from registry_lake.catalog import read_table
from registry_lake.plans import establishments as es
from registry_lake.plans.common import current_establishments
from registry_lake.plans.datasets import ALL, LARGE
from registry_lake.plans.load import Lake, land_raw, scan_raw
from registry_lake.session import workspace


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loads_do_not_shuffle_or_call_python(spark, sf0001):
    lake = Lake.under(workspace(spark, "test-plans"))
    for s in ALL:
        land_raw(read_table(spark, sf0001, s.table), lake, s, shards=2 if s.lineage else 1)
        raw = scan_raw(spark, lake, s)
        trusted = s.convert(raw) if s.convert_before_trusted else raw
        p = plan(s.convert(trusted) if not s.convert_before_trusted else trusted)
        assert "Exchange" not in p, s.name
        assert "Python" not in p and "ArrowEval" not in p, s.name


def test_current_state_is_an_aggregation(spark, sf0001):
    p = plan(current_establishments(read_table(spark, sf0001, "estabelecimentos")))
    assert "Window" not in p
    assert "Aggregate" in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = es.email_domain_counts(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    # the estabelecimentos scan reads the key, lineage and the e-mail column only
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "correio_eletronico" in line]
    assert scan and "razao" not in scan[0] and "logradouro" not in scan[0]


def test_large_specs_carry_lineage():
    for s in LARGE:
        assert [f.name for f in s.raw_schema().fields][-2:] == ["source_file", "landed_at"]
