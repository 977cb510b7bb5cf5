"""Analytics over current establishments.

Every job starts from the current state (one row per establishment: the
row of its latest release) and aggregates with partial aggregation, so a
hot municipality, state or activity is pre-aggregated on the map side
before the shuffle. Lookup descriptions are joined after aggregating, onto
the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.codes import REGISTRATION_STATUS, STATES, decode_int_code
from registry_lake.functions.parsing import (
    blank_to_null,
    digits_only,
    normalise_text,
    parse_compact_date,
    read_int,
)
from registry_lake.operators.lookup import with_description
from registry_lake.plans.sql_text import CUR_EST, as_date, as_int, lookup, status_label
from registry_lake.session import ensure_checkpoint_dir
from registry_lake.plans.common import (
    count_if,
    current_establishments as _current_establishments,
    is_code,
)

ACTIVE = 2
CLOSED = 8


# --- DataFrame-level jobs -------------------------------------------------

def branch_summary(cur: DataFrame) -> DataFrame:
    return cur.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("establishments"),
        count_if(is_code("situacao_cadastral", ACTIVE)).alias("active"),
        count_if(is_code("identificador_matriz_filial", 2)).alias("branches"),
        F.countDistinct("uf").alias("states"),
        F.countDistinct("municipio").alias("municipalities"),
        F.min(parse_compact_date("data_de_inicio_atividade")).alias("first_start"),
    )


def municipality_density(cur: DataFrame, municipios: DataFrame) -> DataFrame:
    agg = cur.groupBy("municipio").agg(
        F.count(F.lit(1)).alias("establishments"),
        count_if(is_code("situacao_cadastral", ACTIVE)).alias("active"),
    )
    return with_description(agg, "municipio", municipios, "nome").select(
        "municipio", "nome", "establishments", "active")


def openings_closures(cur: DataFrame) -> DataFrame:
    opened = F.date_format(parse_compact_date("data_de_inicio_atividade"), "yyyy-MM")
    closed = F.when(is_code("situacao_cadastral", CLOSED),
                    F.date_format(parse_compact_date("data_situacao_cadastral"), "yyyy-MM"))
    events = cur.select(
        "uf",
        F.explode(F.array(
            F.struct(opened.alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
            F.struct(closed.alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")),
        )).alias("e"),
    ).where(F.col("e.month").isNotNull())
    return events.groupBy(F.col("e.month").alias("month"), "uf").agg(
        F.sum("e.o").cast("bigint").alias("opened"),
        F.sum("e.c").cast("bigint").alias("closed"),
    ).select("month", "uf", "opened", "closed")


def top_activities(cur: DataFrame, cnaes: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        cur.where(is_code("situacao_cadastral", ACTIVE)
                  & F.col("uf").isNotNull() & F.col("cnae_fiscal_principal").isNotNull())
        .groupBy("uf", F.col("cnae_fiscal_principal").alias("cnae"))
        .agg(F.count(F.lit(1)).alias("establishments"))
    )
    # one row per (state, code): the ranking window sees aggregated rows only
    w = Window.partitionBy("uf").orderBy(F.desc("establishments"), F.asc("cnae"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return with_description(ranked, "cnae", cnaes).select(
        "uf", F.col("rank").cast("int"), "cnae", "descricao", "establishments")


def secondary_activities(cur: DataFrame) -> DataFrame:
    principal = F.trim("cnae_fiscal_principal")
    secondary = F.array_distinct(F.filter(
        F.transform(F.split("cnae_fiscal_secundaria", ","), lambda x: F.trim(x)),
        lambda x: x != "",
    ))
    roles = cur.select(
        F.explode(F.array_union(
            F.array(F.struct(principal.alias("cnae"), F.lit(1).alias("p"), F.lit(0).alias("s"))),
            F.transform(F.coalesce(secondary, F.array().cast("array<string>")),
                        lambda x: F.struct(x.alias("cnae"), F.lit(0).alias("p"), F.lit(1).alias("s"))),
        )).alias("r")
    ).where(F.col("r.cnae").isNotNull() & (F.col("r.cnae") != ""))
    return roles.groupBy(F.col("r.cnae").alias("cnae")).agg(
        F.sum("r.p").cast("bigint").alias("as_principal"),
        F.sum("r.s").cast("bigint").alias("as_secondary"),
    )


def _normalised_part(col: str) -> F.Column:
    n = normalise_text(col)
    return F.when(n != "", n)


def address_clusters(cur: DataFrame, min_companies: int = 3) -> DataFrame:
    cep_digits = digits_only("cep")
    numero = _normalised_part("numero")
    rows = cur.where(
        is_code("situacao_cadastral", ACTIVE)
        & (F.length(cep_digits) >= 1) & (F.length(cep_digits) <= 8)
        & numero.isNotNull() & ~numero.isin("S/N", "SN", "0")
    ).select(
        "cnpj_basico",
        F.lpad(cep_digits, 8, "0").alias("cep"),
        F.concat_ws(" ", _normalised_part("tipo_de_logradouro"),
                    _normalised_part("logradouro"), numero).alias("address"),
    )
    return (
        rows.groupBy("cep", "address")
        .agg(F.count(F.lit(1)).alias("establishments"),
             F.countDistinct("cnpj_basico").alias("companies"))
        .where(F.col("companies") >= min_companies)
    )


def contact_clusters(cur: DataFrame, min_companies: int = 3) -> DataFrame:
    ddd, tel = digits_only("ddd_1"), digits_only("telefone_1")
    phone = F.when((ddd != "") & (tel != ""), F.concat(ddd, tel))
    mail = F.lower(F.trim("correio_eletronico"))
    email = F.when(mail.rlike(r"^[^@]+@[^@]+$"), mail)
    contacts = cur.select(
        "cnpj_basico",
        F.explode(F.array(
            F.struct(F.lit("phone").alias("kind"), phone.alias("value")),
            F.struct(F.lit("email").alias("kind"), email.alias("value")),
        )).alias("c"),
    ).where(F.col("c.value").isNotNull())
    return (
        contacts.groupBy(F.col("c.kind").alias("kind"), F.col("c.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("establishments"),
             F.countDistinct("cnpj_basico").alias("companies"))
        .where(F.col("companies") >= min_companies)
    )


def email_domains(cur: DataFrame) -> DataFrame:
    mail = F.lower(F.trim("correio_eletronico"))
    well_formed = mail.rlike(r"^[^@\s]+@[^@\s]+$")
    return (
        cur.where(mail.isNotNull() & (mail != ""))
        .groupBy(F.when(well_formed, F.substring_index(mail, "@", -1)).alias("domain"))
        .agg(F.count(F.lit(1)).alias("establishments"))
    )


def special_situations(cur: DataFrame) -> DataFrame:
    date = parse_compact_date("data_da_situacao_especial")
    return (
        cur.where(blank_to_null("situacao_especial").isNotNull())
        .groupBy(F.trim("situacao_especial").alias("situacao"), "uf")
        .agg(F.count(F.lit(1)).alias("establishments"),
             F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    )


def status_reasons(cur: DataFrame, motivos: DataFrame) -> DataFrame:
    agg = cur.groupBy(read_int("situacao_cadastral").alias("status"),
                      "motivo_situacao_cadastral").agg(
        F.count(F.lit(1)).alias("establishments"))
    agg = agg.withColumn("label", decode_int_code("status", REGISTRATION_STATUS))
    return with_description(agg, "motivo_situacao_cadastral", motivos, "motivo").select(
        "status", "label", "motivo_situacao_cadastral", "motivo", "establishments")


def abroad(cur: DataFrame, paises: DataFrame) -> DataFrame:
    city = blank_to_null(F.trim("nome_da_cidade_no_exterior"))
    agg = (
        cur.where((F.trim("uf") == "EX") | city.isNotNull())
        .groupBy("pais")
        .agg(F.count(F.lit(1)).alias("establishments"),
             count_if(is_code("situacao_cadastral", ACTIVE)).alias("active"),
             F.countDistinct(city).alias("cities"))
    )
    return with_description(agg, "pais", paises, "pais_nome").select(
        "pais", "pais_nome", "establishments", "active", "cities")


def cep_prefixes(cur: DataFrame) -> DataFrame:
    d = digits_only("cep")
    return (
        cur.where((F.length(d) >= 1) & (F.length(d) <= 8))
        .groupBy("uf", F.substring(F.lpad(d, 8, "0"), 1, 5).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("establishments"),
             count_if(is_code("situacao_cadastral", ACTIVE)).alias("active"))
    )


def survival(cur: DataFrame, horizons=(1, 2, 3, 5)) -> DataFrame:
    start = parse_compact_date("data_de_inicio_atividade")
    closed_on = F.when(is_code("situacao_cadastral", CLOSED),
                       parse_compact_date("data_situacao_cadastral"))
    base = cur.select(start.alias("start"), closed_on.alias("closed_on")).where(
        F.col("start").isNotNull())
    per_horizon = base.select(
        F.year("start").alias("cohort"),
        F.explode(F.array(*[F.lit(k) for k in horizons])).alias("years"),
        "start", "closed_on",
    )
    closed = F.col("closed_on") < F.add_months("start", F.col("years") * 12)
    return (
        per_horizon.groupBy("cohort", "years")
        .agg(F.count(F.lit(1)).alias("establishments"),
             count_if(F.coalesce(closed, F.lit(False))).alias("closed"))
        .select(F.col("cohort").cast("int"), F.col("years").cast("int"), "establishments",
                "closed", (F.lit(1.0) - F.col("closed") / F.col("establishments")).alias("survival"))
    )


def head_office_counts(cur: DataFrame) -> DataFrame:
    return (
        cur.groupBy("cnpj_basico")
        .agg(F.count(F.lit(1)).alias("establishments"),
             count_if(is_code("identificador_matriz_filial", 1)).alias("head_offices"))
        .where(F.col("head_offices") != 1)
    )


def frequent_activities(cur: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes covering at least ``share`` of current establishments.

    One aggregation pass counts establishments per code; the counts (one
    row per distinct code) are stored once, their total is read as a single
    number, and the threshold is a plain filter."""
    ensure_checkpoint_dir(cur.sparkSession)
    counts = cur.groupBy(F.col("cnae_fiscal_principal").alias("cnae")).agg(
        F.count(F.lit(1)).alias("establishments")).checkpoint()
    total = counts.agg(F.sum("establishments")).first()[0] or 0
    return counts.where(F.col("cnae").isNotNull() & (F.col("establishments") >= F.lit(total * share))).select(
        "cnae", "establishments")


def valid_states() -> list[str]:
    return list(STATES)


# --- query entry points: (spark, root) -------------------------------------

def _cur(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return _current_establishments(C.read_table(spark, root, C.ESTABLISHMENTS), columns)


SIT, IDENT, START, STATUS_DATE = ("situacao_cadastral", "identificador_matriz_filial",
                                  "data_de_inicio_atividade", "data_situacao_cadastral")
CNAE = "cnae_fiscal_principal"


def current_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every establishment, with its release."""
    return _current_establishments(C.read_table(spark, root, C.ESTABLISHMENTS))


def company_branch_summary(spark: SparkSession, root: str) -> DataFrame:
    return branch_summary(_cur(spark, root, SIT, IDENT, "uf", "municipio", START))


def active_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return municipality_density(_cur(spark, root, "municipio", SIT), C.read_table(spark, root, C.MUNICIPALITIES))


def openings_closures_by_month(spark: SparkSession, root: str) -> DataFrame:
    return openings_closures(_cur(spark, root, "uf", START, SIT, STATUS_DATE))


def top_activities_by_state(spark: SparkSession, root: str) -> DataFrame:
    return top_activities(_cur(spark, root, "uf", CNAE, SIT), C.read_table(spark, root, C.ACTIVITIES))


def secondary_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    return secondary_activities(_cur(spark, root, CNAE, "cnae_fiscal_secundaria"))


def shared_address_clusters(spark: SparkSession, root: str) -> DataFrame:
    return address_clusters(_cur(spark, root, SIT, "cep", "numero", "tipo_de_logradouro", "logradouro"))


def shared_contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    return contact_clusters(_cur(spark, root, "ddd_1", "telefone_1", "correio_eletronico"))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    return email_domains(_cur(spark, root, "correio_eletronico"))


def special_situation_report(spark: SparkSession, root: str) -> DataFrame:
    return special_situations(_cur(spark, root, "situacao_especial", "uf", "data_da_situacao_especial"))


def status_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return status_reasons(_cur(spark, root, SIT, "motivo_situacao_cadastral"),
                          C.read_table(spark, root, C.STATUS_REASONS))


def foreign_establishments(spark: SparkSession, root: str) -> DataFrame:
    return abroad(_cur(spark, root, "uf", "nome_da_cidade_no_exterior", "pais", SIT),
                  C.read_table(spark, root, C.COUNTRIES))


def cep_prefix_density(spark: SparkSession, root: str) -> DataFrame:
    return cep_prefixes(_cur(spark, root, "cep", "uf", SIT))


def cohort_survival(spark: SparkSession, root: str) -> DataFrame:
    return survival(_cur(spark, root, START, SIT, STATUS_DATE))


def head_office_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return head_office_counts(_cur(spark, root, IDENT))


def approx_top_activities(spark: SparkSession, root: str) -> DataFrame:
    return frequent_activities(_cur(spark, root, CNAE))


# --- SQL (DuckDB) stating what each job returns ---------------------------

_SIT = as_int("situacao_cadastral")
_IDENT = as_int("identificador_matriz_filial")

CURRENT_ESTABLISHMENTS_SQL = f"SELECT * FROM {CUR_EST}"

COMPANY_BRANCH_SUMMARY_SQL = f"""
SELECT cnpj_basico, count(*) AS establishments,
       count(*) FILTER (WHERE {_SIT} = 2) AS active,
       count(*) FILTER (WHERE {_IDENT} = 2) AS branches,
       count(DISTINCT uf) AS states, count(DISTINCT municipio) AS municipalities,
       min({as_date('data_de_inicio_atividade')}) AS first_start
FROM {CUR_EST} GROUP BY cnpj_basico"""

ACTIVE_BY_MUNICIPALITY_SQL = f"""
SELECT c.municipio, l.descricao AS nome, count(*) AS establishments,
       count(*) FILTER (WHERE {_SIT} = 2) AS active
FROM {CUR_EST} c LEFT JOIN {lookup('municipios')} l ON trim(c.municipio) = l.code
GROUP BY c.municipio, l.descricao"""

OPENINGS_CLOSURES_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT uf, strftime({as_date('data_de_inicio_atividade')}, '%Y-%m') AS om,
         CASE WHEN {_SIT} = 8 THEN strftime({as_date('data_situacao_cadastral')}, '%Y-%m') END AS cm
  FROM {CUR_EST}),
ev AS (SELECT om AS month, uf, 1 AS o, 0 AS c FROM c WHERE om IS NOT NULL
       UNION ALL SELECT cm, uf, 0, 1 FROM c WHERE cm IS NOT NULL)
SELECT month, uf, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed
FROM ev GROUP BY month, uf"""

TOP_ACTIVITIES_BY_STATE_SQL = f"""
WITH a AS (
  SELECT uf, cnae_fiscal_principal AS cnae, count(*) AS establishments FROM {CUR_EST}
  WHERE {_SIT} = 2 AND uf IS NOT NULL AND cnae_fiscal_principal IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY uf ORDER BY establishments DESC, cnae) AS rank FROM a)
SELECT r.uf, CAST(r.rank AS INTEGER) AS rank, r.cnae, l.descricao, r.establishments
FROM r LEFT JOIN {lookup('cnaes')} l ON trim(r.cnae) = l.code WHERE r.rank <= 10"""

SECONDARY_ACTIVITY_COUNTS_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS id, trim(cnae_fiscal_principal) AS p,
                  cnae_fiscal_secundaria AS s FROM {CUR_EST}),
sec AS (SELECT DISTINCT id, trim(x) AS cnae FROM (
          SELECT id, unnest(string_split(s, ',')) AS x FROM c WHERE s IS NOT NULL) WHERE trim(x) <> ''),
pr AS (SELECT p AS cnae, count(*) AS n FROM c WHERE p IS NOT NULL AND p <> '' GROUP BY 1),
se AS (SELECT cnae, count(*) AS n FROM sec GROUP BY 1)
SELECT coalesce(pr.cnae, se.cnae) AS cnae, CAST(coalesce(pr.n, 0) AS BIGINT) AS as_principal,
       CAST(coalesce(se.n, 0) AS BIGINT) AS as_secondary
FROM pr FULL JOIN se ON pr.cnae = se.cnae"""


def _norm_sql(x: str) -> str:
    return f"NULLIF(trim(regexp_replace(upper(strip_accents({x})), '\\s+', ' ', 'g')), '')"


SHARED_ADDRESS_CLUSTERS_SQL = f"""
WITH c AS (
  SELECT cnpj_basico, regexp_replace(cep, '[^0-9]', '', 'g') AS d, {_norm_sql('numero')} AS n,
         {_norm_sql('tipo_de_logradouro')} AS t, {_norm_sql('logradouro')} AS l
  FROM {CUR_EST} WHERE {_SIT} = 2)
SELECT lpad(d, 8, '0') AS cep, concat_ws(' ', t, l, n) AS address, count(*) AS establishments,
       count(DISTINCT cnpj_basico) AS companies
FROM c WHERE length(d) BETWEEN 1 AND 8 AND n IS NOT NULL AND n NOT IN ('S/N', 'SN', '0')
GROUP BY 1, 2 HAVING count(DISTINCT cnpj_basico) >= 3"""

SHARED_CONTACT_CLUSTERS_SQL = f"""
WITH c AS (
  SELECT cnpj_basico, regexp_replace(ddd_1, '[^0-9]', '', 'g') AS dd,
         regexp_replace(telefone_1, '[^0-9]', '', 'g') AS tt, lower(trim(correio_eletronico)) AS m
  FROM {CUR_EST}),
v AS (SELECT cnpj_basico, 'phone' AS kind, dd || tt AS value FROM c WHERE dd <> '' AND tt <> ''
      UNION ALL
      SELECT cnpj_basico, 'email', m FROM c WHERE regexp_full_match(m, '[^@]+@[^@]+'))
SELECT kind, value, count(*) AS establishments, count(DISTINCT cnpj_basico) AS companies
FROM v GROUP BY 1, 2 HAVING count(DISTINCT cnpj_basico) >= 3"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH c AS (SELECT lower(trim(correio_eletronico)) AS m FROM {CUR_EST})
SELECT CASE WHEN regexp_full_match(m, '[^@\\s]+@[^@\\s]+') THEN split_part(m, '@', 2) END AS domain,
       count(*) AS establishments
FROM c WHERE m IS NOT NULL AND m <> '' GROUP BY 1"""

SPECIAL_SITUATION_REPORT_SQL = f"""
SELECT trim(situacao_especial) AS situacao, uf, count(*) AS establishments,
       min({as_date('data_da_situacao_especial')}) AS first_date,
       max({as_date('data_da_situacao_especial')}) AS last_date
FROM {CUR_EST} WHERE situacao_especial IS NOT NULL AND trim(situacao_especial) <> ''
GROUP BY 1, 2"""

STATUS_REASON_BREAKDOWN_SQL = f"""
WITH a AS (SELECT {_SIT} AS status, motivo_situacao_cadastral, count(*) AS n FROM {CUR_EST} GROUP BY 1, 2)
SELECT CAST(status AS INTEGER) AS status, {status_label('status')} AS label, a.motivo_situacao_cadastral,
       l.descricao AS motivo, n AS establishments
FROM a LEFT JOIN {lookup('motivos')} l ON trim(a.motivo_situacao_cadastral) = l.code"""

FOREIGN_ESTABLISHMENTS_SQL = f"""
WITH f AS (SELECT * FROM {CUR_EST}
           WHERE trim(uf) = 'EX'
              OR (nome_da_cidade_no_exterior IS NOT NULL AND trim(nome_da_cidade_no_exterior) <> ''))
SELECT f.pais, l.descricao AS pais_nome, count(*) AS establishments,
       count(*) FILTER (WHERE {_SIT} = 2) AS active,
       count(DISTINCT NULLIF(trim(nome_da_cidade_no_exterior), '')) AS cities
FROM f LEFT JOIN {lookup('paises')} l ON trim(f.pais) = l.code GROUP BY f.pais, l.descricao"""

CEP_PREFIX_DENSITY_SQL = f"""
WITH c AS (SELECT uf, regexp_replace(cep, '[^0-9]', '', 'g') AS d, situacao_cadastral FROM {CUR_EST})
SELECT uf, substr(lpad(d, 8, '0'), 1, 5) AS prefix, count(*) AS establishments,
       count(*) FILTER (WHERE {_SIT} = 2) AS active
FROM c WHERE length(d) BETWEEN 1 AND 8 GROUP BY 1, 2"""

COHORT_SURVIVAL_SQL = f"""
WITH c AS (SELECT {as_date('data_de_inicio_atividade')} AS s,
                  CASE WHEN {_SIT} = 8 THEN {as_date('data_situacao_cadastral')} END AS cl
           FROM {CUR_EST}),
k AS (SELECT unnest([1, 2, 3, 5]) AS years),
x AS (SELECT CAST(year(s) AS INTEGER) AS cohort, CAST(years AS INTEGER) AS years,
             coalesce(cl < CAST(s + to_years(years) AS DATE), false) AS closed
      FROM c, k WHERE s IS NOT NULL)
SELECT cohort, years, count(*) AS establishments, count(*) FILTER (WHERE closed) AS closed,
       1 - (count(*) FILTER (WHERE closed)) / count(*) AS survival
FROM x GROUP BY 1, 2"""

HEAD_OFFICE_ANOMALIES_SQL = f"""
SELECT cnpj_basico, count(*) AS establishments, count(*) FILTER (WHERE {_IDENT} = 1) AS head_offices
FROM {CUR_EST} GROUP BY 1 HAVING count(*) FILTER (WHERE {_IDENT} = 1) <> 1"""

APPROX_TOP_ACTIVITIES_SQL = f"""
WITH c AS (SELECT cnae_fiscal_principal AS cnae FROM {CUR_EST})
SELECT cnae, count(*) AS establishments FROM c WHERE cnae IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)"""
