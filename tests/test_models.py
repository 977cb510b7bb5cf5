"""Identity resolution on made-up variants; closure risk on held-out data."""

from __future__ import annotations

import datetime as dt

from registry_lake.catalog import read_table
from registry_lake.plans import datasets, identity, load, matching, risk


def test_identity_resolution_links_variants_only(spark):
    # made-up partner rows: one person under several spellings, a homonym with
    # other masked digits, and a different person sharing the masked digits
    names = [
        ("JOÃO DE SOUZA", "***123456**"), ("joao de souza", "***123456**"),
        ("JOAO  DE SOUSA", "***123456**"), ("JOÃ\u0083O DE SOUZA".replace("\u0083", "\x83"), "***123456**"),
        ("DE SOUZA JOAO", "***123456**"),
        ("JOÃO DE SOUZA", "***654321**"),
        ("MARIA LIMA", "***123456**"),
    ]
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("00000001", "2", n, m, "49", "20200101", None, "***000000**", None, "00", "4",
             "2024-01/Socios0.zip", when) for n, m in names]
    cols = ("cnpj_basico string, identificador_de_socio string, nome_do_socio_ou_razao_social string, "
            "cnpj_ou_cpf_do_socio string, qualificacao_do_socio string, data_de_entrada_sociedade string, "
            "pais string, representante_legal string, nome_do_representante string, "
            "qualificacao_do_representante_legal string, faixa_etaria string, source_file string, "
            "landed_at timestamp")
    out = {(r["name"], r["masked_id"]): r["person_id"]
           for r in identity.resolve(spark.createDataFrame(rows, cols)).collect()}
    same = {out[n] for n in names[:5]}
    assert len(same) == 1
    assert out[names[5]] not in same
    assert out[names[6]] not in same


def _tables(spark, root):
    return [read_table(spark, root, t) for t in ("estabelecimentos", "empresas", "simples", "socios")]


def test_closure_risk_beats_chance_on_held_out_rows(spark, sf01):
    # the larger tables: at sf0.01 a fifth of the rows holds too few closures
    auc = risk.holdout_auc(*_tables(spark, sf01), seed=1)
    assert 0.5 < auc <= 1.0


def test_closure_risk_scores_are_probabilities(spark, sf001):
    est, emp, sim, soc = _tables(spark, sf001)
    scores = risk.train_and_score(est, emp, sim, soc)
    assert scores.where("risk < 0 OR risk > 1").count() == 0
    assert scores.count() > 0


def test_closure_risk_works_after_a_load(spark, sf0001, tmp_path):
    lake = load.Lake.under(str(tmp_path))
    load.land_raw(read_table(spark, sf0001, "cnaes"), lake, datasets.ACTIVITIES)
    assert load.load_dataset(spark, lake, "Cnaes").refined_rows > 0
    assert risk.train_and_score(*_tables(spark, sf0001)).count() > 0


def test_learned_matching_meets_its_targets_on_records_kept_apart(spark, sf01, tmp_path):
    found = matching.reviewed_partner_matching(spark, sf01, str(tmp_path))
    measured = read_table(spark, sf01, "socios_revisados").where("uso = 'medida'").toPandas().set_index("revisao_id")["pessoa"]
    person = found.toPandas().set_index("revisao_id")["person_id"]
    assert sorted(person.index) == sorted(measured.index)
    pairs = lambda groups: sum(n * (n - 1) // 2 for n in groups.value_counts())
    both = pairs((person.astype(str) + " " + measured.reindex(person.index).astype(str)))
    precision, recall = both / pairs(person), both / pairs(measured)
    assert precision >= 0.95 and recall >= 0.85
    stored = spark.read.parquet(f"{tmp_path}/quality").first()
    assert abs(stored["precision"] - precision) + abs(stored["recall"] - recall) < 1e-9 and stored["pairs"] == pairs(measured)


def test_matching_of_odd_partner_records(spark, odd_dir, tmp_path):
    reviewed = read_table(spark, odd_dir, "socios_revisados")
    model = matching.learn(reviewed.where("uso = 'treino'"), f"{tmp_path}/model")
    nulls = spark.createDataFrame([(-1, None, None, None, None), (-2, "", None, "", "x")],
                                  "revisao_id long, cnpj_basico string, nome_do_socio_ou_razao_social string, cnpj_ou_cpf_do_socio string, faixa_etaria string")
    records = reviewed.select(nulls.columns).unionByName(nulls)
    found = matching.match(records, model)
    assert found.count() == records.count() and found.where("person_id is null").count() == 0
    assert matching.match(records.limit(0), model).count() == 0
