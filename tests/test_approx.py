"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from registry_lake.plans import companies, networks
from registry_lake.plans.sql_text import CUR_EMP, CUR_EST, CUR_PARTNERS, as_int, as_money, head_office
from tests.oracle import duckdb_rows


def test_distinct_persons_within_five_percent(spark, sf001):
    got = {r["uf"]: r["persons"] for r in networks.approx_distinct_partners_by_state(spark, sf001).collect()}
    sql = f"""
    WITH cur AS {CUR_EST}, ho AS {head_office('cur')}
    SELECT ho.uf, count(DISTINCT (p.nome_do_socio_ou_razao_social, p.cnpj_ou_cpf_do_socio)) AS persons
    FROM {CUR_PARTNERS} p LEFT JOIN ho USING (cnpj_basico)
    WHERE {as_int('p.identificador_de_socio')} = 2 GROUP BY 1"""
    _, rows = duckdb_rows(sql, sf001)
    exact = dict(rows)
    assert set(got) == set(exact)
    for uf, n in exact.items():
        assert abs(got[uf] - n) <= 0.05 * n, (uf, got[uf], n)


def test_capital_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {(r["size"], r["q"]): r["capital"] for r in companies.approx_capital_quantiles(spark, sf001).collect()}
    sql = f"""SELECT {as_int('porte_da_empresa')} AS size, {as_money('capital_social_da_empresa')} AS capital
              FROM {CUR_EMP} WHERE {as_money('capital_social_da_empresa')} IS NOT NULL"""
    _, rows = duckdb_rows(sql, sf001)
    groups: dict = {}
    for size, cap in rows:
        groups.setdefault(size, []).append(cap)
    assert {k[0] for k in got} == set(groups)
    for size, values in groups.items():
        values.sort()
        n = len(values)
        for q in (0.5, 0.9, 0.99):
            v = got[(size, q)]
            target = math.ceil(q * n)
            # ranks (1-based) the value occupies in the sorted group
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert hi >= lo, (size, q, v)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n, (size, q, v, lo, hi, target)
