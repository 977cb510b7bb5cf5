"""Ownership graphs from current partners: corporate groups, ultimate
owners and person-company business networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.operators.graph import connected_components, reachable_roots
from registry_lake.plans.common import current_establishments, current_partners, head_offices, is_code
from registry_lake.plans.partners import LEGAL_ENTITY, PERSON, person_name
from registry_lake.plans.sql_text import CUR_EST, CUR_PARTNERS, as_int, head_office



def ownership_edges(cur_partners: DataFrame) -> DataFrame:
    """``src`` owned company -> ``dst`` owner (first 8 digits of a 14-digit
    registry number of a legal-entity partner)."""
    number = F.trim("cnpj_ou_cpf_do_socio")
    return cur_partners.where(
        is_code("identificador_de_socio", LEGAL_ENTITY) & number.rlike(r"^[0-9]{14}$")
    ).select(F.col("cnpj_basico").alias("src"), F.substring(number, 1, 8).alias("dst")).distinct()


def groups(cur_partners: DataFrame) -> DataFrame:
    comp = connected_components(ownership_edges(cur_partners))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("cnpj_basico"), F.col("component").alias("group_id"), "group_size")


def ultimate(cur_partners: DataFrame) -> DataFrame:
    return reachable_roots(ownership_edges(cur_partners)).select(
        F.col("node").alias("cnpj_basico"), F.col("root").alias("ultimate_owner"), "depth")


def networks(cur_partners: DataFrame) -> DataFrame:
    """Components over companies and persons; company node ids are the
    8-digit base prefixed ``C:``, persons ``P:`` + name + masked number, so
    the smallest company id of a component is its smallest ``C:`` node."""
    own = ownership_edges(cur_partners).select(
        F.concat(F.lit("C:"), "src").alias("src"), F.concat(F.lit("C:"), "dst").alias("dst"))
    # a missing name is a value of its own
    person = F.concat(F.lit("P:"), F.coalesce(person_name(), F.lit("\u0001")), F.lit("\u0000"), F.col("cnpj_ou_cpf_do_socio"))
    links = cur_partners.where(
        is_code("identificador_de_socio", PERSON) & F.col("cnpj_ou_cpf_do_socio").isNotNull()
    ).select(F.concat(F.lit("C:"), "cnpj_basico").alias("src"), person.alias("dst")).distinct()
    comp = connected_components(own.unionByName(links))
    members = comp.select(
        "component", F.col("node"),
        F.col("node").startswith("C:").alias("is_company"),
    )
    stats = members.groupBy("component").agg(
        F.sum(F.when(F.col("is_company"), 1).otherwise(0)).cast("bigint").alias("companies"),
        F.sum(F.when(~F.col("is_company"), 1).otherwise(0)).cast("bigint").alias("persons"),
        F.min(F.when(F.col("is_company"), F.col("node"))).alias("network"),
    ).where(F.col("companies") >= 2)
    return (
        members.where("is_company").join(stats, "component")
        .select(F.expr("substring(node, 3)").alias("cnpj_basico"),
                F.expr("substring(network, 3)").alias("network_id"), "companies", "persons")
    )


def distinct_persons_by_state(cur_partners: DataFrame, cur_est: DataFrame) -> DataFrame:
    """Distinct person partners per state of the company's head office.

    Counted in two aggregation levels: distinct (state, person) pairs, then
    pairs per state. Both levels combine on the map side, so the cost is one
    shuffle of distinct pairs and a hot state never gathers in one task. A
    HyperLogLog++ sketch at the usual precision (rsd 0.01) undercounts small
    states by register collisions (13 for 14 on these tables), which breaks
    a 5% bound, and finer sketches cost hundreds of KB per group buffer."""
    states = head_offices(cur_est, "uf")
    persons = cur_partners.where(is_code("identificador_de_socio", PERSON)).select(
        "cnpj_basico", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio")
    pairs = (
        persons.join(states, "cnpj_basico", "left")
        .select("uf", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio").distinct()
    )
    return pairs.groupBy("uf").agg(F.count(F.lit(1)).alias("persons"))


def _partners(spark, root):
    return current_partners(C.read_table(spark, root, C.PARTNERS))


def ownership_groups(spark: SparkSession, root: str) -> DataFrame:
    return groups(_partners(spark, root))


def ultimate_owners(spark: SparkSession, root: str) -> DataFrame:
    return ultimate(_partners(spark, root))


def business_networks(spark: SparkSession, root: str) -> DataFrame:
    return networks(_partners(spark, root))


def approx_distinct_partners_by_state(spark: SparkSession, root: str) -> DataFrame:
    est = current_establishments(C.read_table(spark, root, C.ESTABLISHMENTS),
                                 ("identificador_matriz_filial", "uf", "cnae_fiscal_principal"))
    return distinct_persons_by_state(_partners(spark, root), est)


# --- SQL (DuckDB) stating what each job returns ---------------------------
_EDGES_SQL = f"""e AS (SELECT DISTINCT cnpj_basico AS a, substr(trim(cnpj_ou_cpf_do_socio), 1, 8) AS b
      FROM {CUR_PARTNERS}
      WHERE {as_int('identificador_de_socio')} = 1 AND regexp_full_match(trim(cnpj_ou_cpf_do_socio), '[0-9]{{14}}'))"""

OWNERSHIP_GROUPS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(node, reach) AS (SELECT a, a FROM u UNION SELECT r.node, u.b FROM r JOIN u ON r.reach = u.a)
SELECT node AS cnpj_basico, min(reach) AS group_id, count(DISTINCT reach) AS group_size FROM r GROUP BY node"""

ULTIMATE_OWNERS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
owned AS (SELECT DISTINCT a FROM e WHERE a <> b),
walk(start, node, depth) AS (
  SELECT a, b, 1 FROM e
  UNION SELECT w.start, e.b, w.depth + 1 FROM walk w JOIN e ON w.node = e.a WHERE w.depth < 40)
SELECT start AS cnpj_basico, node AS ultimate_owner, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE node NOT IN (SELECT a FROM owned) AND start <> node GROUP BY 1, 2"""

BUSINESS_NETWORKS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
l AS (SELECT 'C:' || a AS a, 'C:' || b AS b FROM e
      UNION SELECT DISTINCT 'C:' || cnpj_basico,
             'P:' || coalesce(upper(regexp_replace(trim(nome_do_socio_ou_razao_social), '\\s+', ' ', 'g')), chr(1)) || '|' || cnpj_ou_cpf_do_socio
      FROM {CUR_PARTNERS} WHERE {as_int('identificador_de_socio')} = 2 AND cnpj_ou_cpf_do_socio IS NOT NULL),
u AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r(node, reach) AS (SELECT a, a FROM u UNION SELECT r.node, u.b FROM r JOIN u ON r.reach = u.a),
c AS (SELECT node, min(reach) AS comp FROM r GROUP BY node),
s AS (SELECT comp, count(*) FILTER (WHERE starts_with(node, 'C:')) AS companies,
             count(*) FILTER (WHERE starts_with(node, 'P:')) AS persons,
             min(node) FILTER (WHERE starts_with(node, 'C:')) AS network FROM c GROUP BY comp)
SELECT substr(c.node, 3) AS cnpj_basico, substr(s.network, 3) AS network_id, s.companies, s.persons
FROM c JOIN s USING (comp) WHERE starts_with(c.node, 'C:') AND s.companies >= 2"""

APPROX_DISTINCT_PARTNERS_BY_STATE_SQL = f"""
WITH cur AS {CUR_EST}, ho AS {head_office('cur')}
SELECT ho.uf, count(DISTINCT (p.nome_do_socio_ou_razao_social, p.cnpj_ou_cpf_do_socio)) AS persons
FROM {CUR_PARTNERS} p LEFT JOIN ho USING (cnpj_basico)
WHERE {as_int('p.identificador_de_socio')} = 2 GROUP BY 1"""
