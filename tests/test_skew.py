"""Correctness when one company holds a third of all rows (the shape the
jobs must survive at scale), against plain Python reductions."""

from __future__ import annotations

import datetime as dt
import random

from registry_lake.operators.current import latest_per_key
from registry_lake.plans.common import current_partners
from registry_lake.plans.establishments import branch_summary
from registry_lake.plans.datasets import ESTABLISHMENTS

UTC = dt.timezone.utc


def skewed_rows(n=3000, seed=5):
    """Made-up establishment rows: company 00000001 has a third of them.
    Rows equal in key and source file are copies, as in the real feed."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        base = "00000001" if hot else f"{rng.randrange(2, 400):08d}"
        ordem = f"{rng.randrange(1, 300 if hot else 4):04d}"
        month = rng.randrange(1, 13)
        src = f"2024-{month:02d}/Estabelecimentos{rng.randrange(3)}.zip"
        same = random.Random(f"{base}|{ordem}|{src}")
        landed = dt.datetime(2024, month, 10 + same.randrange(3), tzinfo=UTC)
        status = same.choice(["2", "02", "8", "3", None])
        uf = same.choice(["SP", "RJ", None])
        rec = {f: None for f in ESTABLISHMENTS.fields}
        rec.update(cnpj_basico=base, cnpj_ordem=ordem, cnpj_dv="00", situacao_cadastral=status, uf=uf,
                   identificador_matriz_filial=same.choice(["1", "2"]), municipio=same.choice(["0001", "0002"]),
                   data_de_inicio_atividade=same.choice(["20200101", "0", None]))
        rows.append(tuple(rec[f] for f in ESTABLISHMENTS.fields) + (src, landed))
    return rows


def test_current_state_under_skew(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, ESTABLISHMENTS.raw_schema())
    got = {(r["cnpj_basico"], r["cnpj_ordem"]): (r["source_file"], r["situacao_cadastral"])
           for r in latest_per_key(df, ["cnpj_basico", "cnpj_ordem"]).collect()}
    best: dict = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (r[30].split("/")[0], r[31], _neg(r[30]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (r[30], r[5]))
    expected = {k: v for k, (_, v) in best.items()}
    assert got == expected
    summary = {r["cnpj_basico"]: r["establishments"] for r in
               branch_summary(latest_per_key(df, ["cnpj_basico", "cnpj_ordem"])).collect()}
    assert summary["00000001"] == sum(1 for k in expected if k[0] == "00000001")


def _neg(text: str) -> tuple:
    return tuple(-ord(c) for c in text)


def test_current_partners_under_skew(spark):
    rng = random.Random(9)
    when = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(2000):
        base = "00000001" if i % 3 == 0 else f"{rng.randrange(2, 100):08d}"
        release = f"2024-{rng.randrange(1, 4):02d}"
        name = f"SOCIO {rng.randrange(50)}"
        rows.append((base, "2", name, "***000001**", "49", None, None, "***000000**", None, "00", "4",
                     f"{release}/Socios{rng.randrange(2)}.zip", when))
    cols = ("cnpj_basico string, identificador_de_socio string, nome_do_socio_ou_razao_social string, "
            "cnpj_ou_cpf_do_socio string, qualificacao_do_socio string, data_de_entrada_sociedade string, "
            "pais string, representante_legal string, nome_do_representante string, "
            "qualificacao_do_representante_legal string, faixa_etaria string, source_file string, "
            "landed_at timestamp")
    got = sorted((r["cnpj_basico"], r["nome_do_socio_ou_razao_social"])
                 for r in current_partners(spark.createDataFrame(rows, cols)).collect())
    latest = {}
    for r in rows:
        latest[r[0]] = max(latest.get(r[0], ""), r[11].split("/")[0])
    expected = sorted({(r[0], r[2]) for r in rows if r[11].split("/")[0] == latest[r[0]]})
    assert got == expected
