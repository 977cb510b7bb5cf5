"""Analytics over current partners (each company's latest partner list)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.codes import PARTNER_AGE_BAND, decode_int_code
from registry_lake.functions.parsing import blank_to_null, normalise_text, read_int
from registry_lake.operators.lookup import with_description
from registry_lake.plans.common import count_if, current_partners as _current_partners, is_code
from registry_lake.plans.sql_text import CUR_PARTNERS, as_int, lookup

LEGAL_ENTITY, PERSON, FOREIGN = 1, 2, 3
MINOR_BAND = 1
NO_REPRESENTATIVE = "***000000**"


def person_name(col: str = "nome_do_socio_ou_razao_social") -> F.Column:
    """Trimmed, spaces collapsed, upper case; accents kept."""
    return normalise_text(col, remove_accents=False)


def partner_profile(cur: DataFrame) -> DataFrame:
    return cur.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("partners"),
        count_if(is_code("identificador_de_socio", PERSON)).alias("persons"),
        count_if(is_code("identificador_de_socio", LEGAL_ENTITY)).alias("legal_entities"),
        count_if(is_code("identificador_de_socio", FOREIGN)).alias("foreigners"),
        count_if(is_code("faixa_etaria", MINOR_BAND)).alias("minors"),
    )


def age_profile(cur: DataFrame, qualificacoes: DataFrame) -> DataFrame:
    agg = (
        cur.where(is_code("identificador_de_socio", PERSON))
        .groupBy(read_int("faixa_etaria").alias("band"), "qualificacao_do_socio")
        .agg(F.count(F.lit(1)).alias("partners"))
        .withColumn("faixa", decode_int_code("band", PARTNER_AGE_BAND))
    )
    return with_description(agg, "qualificacao_do_socio", qualificacoes, "role").select(
        F.col("band").cast("int"), "faixa", "qualificacao_do_socio", "role", "partners")


def multi_company(cur: DataFrame, min_companies: int = 3) -> DataFrame:
    return (
        cur.where(is_code("identificador_de_socio", PERSON) & F.col("cnpj_ou_cpf_do_socio").isNotNull())
        .groupBy(person_name().alias("name"), F.col("cnpj_ou_cpf_do_socio").alias("masked_id"))
        .agg(F.countDistinct("cnpj_basico").alias("companies"))
        .where(F.col("companies") >= min_companies)
    )


def minors_without_representative(cur: DataFrame) -> DataFrame:
    has_rep = (
        F.col("representante_legal").isNotNull()
        & (F.col("representante_legal") != NO_REPRESENTATIVE)
        & blank_to_null("nome_do_representante").isNotNull()
    )
    return cur.where(is_code("faixa_etaria", MINOR_BAND) & ~F.coalesce(has_rep, F.lit(False))).select(
        "cnpj_basico", "nome_do_socio_ou_razao_social", "cnpj_ou_cpf_do_socio")


def foreign_by_country(cur: DataFrame, paises: DataFrame) -> DataFrame:
    agg = (
        cur.where(is_code("identificador_de_socio", FOREIGN))
        .groupBy("pais")
        .agg(F.count(F.lit(1)).alias("partners"), F.countDistinct("cnpj_basico").alias("companies"))
    )
    return with_description(agg, "pais", paises, "pais_nome").select(
        "pais", "pais_nome", "partners", "companies")


def _cur(spark: SparkSession, root: str) -> DataFrame:
    return _current_partners(C.read_table(spark, root, C.PARTNERS))


def partners_per_company(spark: SparkSession, root: str) -> DataFrame:
    return partner_profile(_cur(spark, root))


def partner_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return age_profile(_cur(spark, root), C.read_table(spark, root, C.QUALIFICATIONS))


def multi_company_partners(spark: SparkSession, root: str) -> DataFrame:
    return multi_company(_cur(spark, root))


def minor_partners_without_representative(spark: SparkSession, root: str) -> DataFrame:
    return minors_without_representative(_cur(spark, root))


def foreign_partners_by_country(spark: SparkSession, root: str) -> DataFrame:
    return foreign_by_country(_cur(spark, root), C.read_table(spark, root, C.COUNTRIES))


# --- SQL (DuckDB) stating what each job returns ---------------------------

_TYPE = as_int("identificador_de_socio")
_BAND = as_int("faixa_etaria")

PARTNERS_PER_COMPANY_SQL = f"""
SELECT cnpj_basico, count(*) AS partners, count(*) FILTER (WHERE {_TYPE} = 2) AS persons,
       count(*) FILTER (WHERE {_TYPE} = 1) AS legal_entities,
       count(*) FILTER (WHERE {_TYPE} = 3) AS foreigners,
       count(*) FILTER (WHERE {_BAND} = 1) AS minors
FROM {CUR_PARTNERS} GROUP BY 1"""

PARTNER_AGE_PROFILE_SQL = f"""
WITH a AS (SELECT {_BAND} AS band, qualificacao_do_socio, count(*) AS partners
           FROM {CUR_PARTNERS} WHERE {_TYPE} = 2 GROUP BY 1, 2)
SELECT CAST(band AS INTEGER) AS band,
       CASE band WHEN 0 THEN 'Nao se Aplica' WHEN 1 THEN 'Entre 0 a 12 Anos'
         WHEN 2 THEN 'Entre 13 a 20 Anos' WHEN 3 THEN 'Entre 21 a 30 Anos'
         WHEN 4 THEN 'Entre 31 a 40 Anos' WHEN 5 THEN 'Entre 41 a 50 Anos'
         WHEN 6 THEN 'Entre 51 a 60 Anos' WHEN 7 THEN 'Entre 61 a 70 Anos'
         WHEN 8 THEN 'Entre 71 a 80 Anos' WHEN 9 THEN 'Mais de 80 Anos' END AS faixa,
       a.qualificacao_do_socio, l.descricao AS role, a.partners
FROM a LEFT JOIN {lookup('qualificacoes')} l ON trim(a.qualificacao_do_socio) = l.code"""

MULTI_COMPANY_PARTNERS_SQL = f"""
SELECT upper(regexp_replace(trim(nome_do_socio_ou_razao_social), '\\s+', ' ', 'g')) AS name,
       cnpj_ou_cpf_do_socio AS masked_id, count(DISTINCT cnpj_basico) AS companies
FROM {CUR_PARTNERS} WHERE {_TYPE} = 2 AND cnpj_ou_cpf_do_socio IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT cnpj_basico) >= 3"""

MINOR_PARTNERS_WITHOUT_REPRESENTATIVE_SQL = f"""
SELECT cnpj_basico, nome_do_socio_ou_razao_social, cnpj_ou_cpf_do_socio FROM {CUR_PARTNERS}
WHERE {_BAND} = 1 AND NOT coalesce(representante_legal IS NOT NULL AND representante_legal <> '***000000**'
      AND nome_do_representante IS NOT NULL AND trim(nome_do_representante) <> '', false)"""

FOREIGN_PARTNERS_BY_COUNTRY_SQL = f"""
SELECT p.pais, l.descricao AS pais_nome, count(*) AS partners, count(DISTINCT cnpj_basico) AS companies
FROM {CUR_PARTNERS} p LEFT JOIN {lookup('paises')} l ON trim(p.pais) = l.code
WHERE {_TYPE} = 3 GROUP BY p.pais, l.descricao"""
