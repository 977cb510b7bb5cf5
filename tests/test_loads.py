"""Dataset loads: raw CSV round trips, conversions, counts and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from registry_lake.catalog import read_table
from registry_lake.plans import load as L
from registry_lake.plans.datasets import ALL, COMPANIES, ESTABLISHMENTS, TAX_REGIME, spec
from registry_lake.session import workspace


def land_all(spark, source_dir, specs=ALL, shards=3):
    lake = L.Lake.under(workspace(spark, "test-lake"))
    for s in specs:
        L.land_raw(read_table(spark, source_dir, s.table), lake, s, shards=shards if s.lineage else 1)
    return lake


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", [s.name for s in ALL])
def test_trusted_is_an_exact_round_trip(spark, sf001, name):
    s = spec(name)
    lake = land_all(spark, sf001, [s])
    res = L.load_dataset(spark, lake, s)
    source = read_table(spark, sf001, s.table)
    trusted = spark.read.parquet(res.trusted_path)
    expected = s.convert(source) if s.convert_before_trusted else source
    assert trusted.columns == expected.columns
    assert sorted_rows(trusted) == sorted_rows(expected)
    assert res.raw_rows == res.refined_rows == source.count()


def test_refined_is_the_conversion_of_the_input(spark, sf001):
    lake = land_all(spark, sf001, [ESTABLISHMENTS])
    res = L.load_dataset(spark, lake, ESTABLISHMENTS)
    refined = spark.read.parquet(res.refined_path)
    expected = ESTABLISHMENTS.convert(read_table(spark, sf001, "estabelecimentos"))
    assert refined.columns[3] == "cnpj_completo"
    assert sorted_rows(refined) == sorted_rows(expected)


def test_raw_files_are_sharded_latin1(spark, sf001):
    lake = land_all(spark, sf001, [COMPANIES], shards=3)
    folder = lake.path("raw", "Empresas")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) >= 2
    raw = b"".join(open(os.path.join(folder, p), "rb").read() for p in parts)
    with pytest.raises(UnicodeDecodeError):
        raw.decode("utf-8")
    raw.decode("iso-8859-1")


def test_rerun_gives_the_same_tables(spark, sf001):
    lake = land_all(spark, sf001, [COMPANIES])
    first = sorted_rows(spark.read.parquet(L.load_dataset(spark, lake, COMPANIES).refined_path))
    second = sorted_rows(spark.read.parquet(L.load_dataset(spark, lake, COMPANIES).refined_path))
    assert first == second


def test_a_smaller_snapshot_leaves_no_old_rows(spark, sf001):
    lake = land_all(spark, sf001, [COMPANIES])
    L.load_dataset(spark, lake, COMPANIES)
    small = read_table(spark, sf001, "empresas").limit(10)
    L.land_raw(small, lake, COMPANIES, shards=1)
    res = L.load_dataset(spark, lake, COMPANIES)
    assert spark.read.parquet(res.refined_path).count() == 10


def test_csv_edge_cases(spark):
    # made-up rows exercising quoting, separators, spaces, short rows and Latin-1 text
    rows = [
        ("00000001", 'A "B" C; LTDA', "2062", "49", "1.500,25", " 01", None, "2024-03/Empresas0.zip",
         dt.datetime(2024, 3, 5, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)),
        ("00000002", "END\\", "2062", "49", "1,005", "5", "UNIÃO", "2024-03/Empresas1.zip",
         dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)),
        ("00000003", "  SPACES  ", None, None, None, None, None, "2024-03/Empresas1.zip",
         dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)),
    ]
    schema = ", ".join(f"{c} string" for c in COMPANIES.fields) + ", source_file string, landed_at timestamp"
    df = spark.createDataFrame(rows, schema)
    lake = L.Lake.under(workspace(spark, "test-edge"))
    L.land_raw(df, lake, COMPANIES, shards=2)
    res = L.load_dataset(spark, lake, COMPANIES)
    trusted = {r["cnpj_basico"]: r for r in spark.read.parquet(res.trusted_path).collect()}
    assert trusted["00000001"]["razao_social_nome_empresarial"] == 'A "B" C; LTDA'
    assert trusted["00000002"]["razao_social_nome_empresarial"] == "END\\"
    assert trusted["00000003"]["razao_social_nome_empresarial"] == "  SPACES  "
    assert trusted["00000001"]["landed_at"] == dt.datetime(2024, 3, 5, 12, 0, 0, 123456)
    refined = {r["cnpj_basico"]: r for r in spark.read.parquet(res.refined_path).collect()}
    assert refined["00000001"]["capital_social_da_empresa"] is None
    assert float(refined["00000002"]["capital_social_da_empresa"]) == 1.01
    assert refined["00000001"]["porte_da_empresa"] == "Micro Empresa"
    assert refined["00000003"]["porte_da_empresa"] is None


@pytest.mark.parametrize("surplus", ['"EXTRA"', '"EXTRA";"MORE"', '"";""'])
def test_tax_regime_rejects_rows_of_another_width(spark, sf001, surplus):
    lake = land_all(spark, sf001, [TAX_REGIME])
    # a made-up shard with surplus registry fields
    bad = os.path.join(lake.raw, "Simples_extra.csv")
    with open(bad, "w", encoding="iso-8859-1") as fh:
        fh.write('"00000001";"S";"20200101";"0";"N";"0";"0";' + surplus + "\n")
    with pytest.raises(Exception, match="exactly 7 registry fields"):
        L.load_dataset(spark, lake, TAX_REGIME)


def test_tax_regime_takes_shards_without_lineage(spark, tmp_path):
    # a made-up shard as the publisher stores it
    (tmp_path / "raw" / "Simples").mkdir(parents=True)
    (tmp_path / "raw" / "Simples" / "Simples.CSV").write_text('"00000001";"S";"20200101";"0";"N";"0";""\n')
    result = L.load_dataset(spark, L.Lake.under(str(tmp_path)), TAX_REGIME)
    assert (result.raw_rows, result.trusted_rows, result.refined_rows) == (1, 1, 1)


def test_load_fails_when_stored_rows_differ_from_raw(spark, sf0001, monkeypatch):
    lake = land_all(spark, sf0001, [COMPANIES])
    counted = L.stored_rows
    monkeypatch.setattr(L, "stored_rows", lambda s, path: counted(s, path) - ("trusted" in path))
    with pytest.raises(RuntimeError, match="raw"):
        L.load_dataset(spark, lake, COMPANIES)


def test_full_load_reports_each_dataset(spark, sf0001):
    lake = land_all(spark, sf0001)
    report = {r["dataset"]: (r["status"], r["rows"]) for r in L.full_load(spark, lake).collect()}
    assert set(report) == {s.name for s in ALL}
    for s in ALL:
        assert report[s.name] == ("succeeded", read_table(spark, sf0001, s.table).count())


def test_full_load_goes_on_after_a_failure(spark, sf0001):
    lake = land_all(spark, sf0001, [COMPANIES])
    report = {r["dataset"]: (r["status"], r["rows"]) for r in L.full_load(spark, lake, ["Empresas", "Paises"]).collect()}
    assert report["Empresas"][0] == "succeeded"
    assert report["Paises"] == ("failed", None)


def test_inferred_types_lose_leading_zeros(spark, sf0001):
    lake = land_all(spark, sf0001, [ESTABLISHMENTS])
    res = L.load_dataset(spark, L.Lake(lake.raw, lake.trusted + "_c", lake.refined + "_c"), ESTABLISHMENTS,
                         compat=True)
    refined = spark.read.parquet(res.refined_path)
    assert dict(refined.dtypes)["cnpj_basico"] in ("int", "bigint")
    strict = spark.read.parquet(L.load_dataset(spark, lake, ESTABLISHMENTS).refined_path)
    assert refined.where(F.length("cnpj_completo") < 14).count() > 0
    assert strict.where(F.length("cnpj_completo") != 14).count() == 0
