"""Links of partner matching against all accepted pairs. Names and numbers are made up
for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from registry_lake.plans import matching

SCHEMA = "revisao_id long, nome_do_socio_ou_razao_social string, cnpj_ou_cpf_do_socio string, faixa_etaria string, cnpj_basico string"


class Rule:
    """Stands in for a learned model: accepts the pairs that an SQL condition names."""

    def __init__(self, condition: str):
        self.condition, self.judged = condition, 0

    def transform(self, pairs):
        self.judged += pairs.count()
        sure = F.expr(self.condition).cast("double")
        return pairs.withColumn("probability", array_to_vector(F.array(1 - sure, sure)))


@pytest.mark.parametrize("condition", [
    "number_distance <= 1 AND name_distance < 0.3",
    "number_distance <= 1 AND name_distance > 0",  # never the same name in two companies
    "number_distance = 1 AND same_company = 0 OR same_company = 1 AND band_distance = 1",
])
def test_links_connect_what_all_pairs_connect(spark, condition):
    rng = random.Random(5)
    rows = [(i, rng.choice(["ANA SOUZA", "ANA SOUSA", "ANA LIMA", "RUI SOUZA"]), rng.choice(["***10000%d**" % rng.randint(0, 3), "***777777**", None]),
             str(rng.randint(3, 4)), rng.choice(["1", "2", "3", "4", None])) for i in range(60)]
    records = spark.createDataFrame(rows, SCHEMA)
    distinct, members = matching.forms(records)
    pairs = matching.candidate_pairs(distinct).where(condition)
    person = {r["form"]: r["form"] for r in distinct.select("form").collect()}
    links = [(r["a"], r["b"]) for r in pairs.select("a", "b").collect()]
    while changed := [(a, b) for a, b in links if person[a] != person[b]]:
        for a, b in changed:
            person[a] = person[b] = min(person[a], person[b])
    found = {r["revisao_id"]: r["person_id"] for r in matching.match(records, Rule(condition)).collect()}
    assert found == {r["record"]: person[r["form"]] for r in members.collect()}
    assert links and 1 < len(set(found.values())) < len(person)


def test_owners_of_many_companies_add_no_pairs(spark):
    rows = [(i, "ANA SOUZA", "***123456**", "4", str(i)) for i in range(300)]
    rule = Rule("number_distance = 0")
    found = matching.match(spark.createDataFrame(rows, SCHEMA), rule)
    assert found.select("person_id").distinct().count() == 1 and found.count() == 300
    assert rule.judged <= 300
