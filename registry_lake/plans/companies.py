"""Analytics over current companies: share capital by legal form and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.parsing import read_int
from registry_lake.operators.lookup import with_description
from registry_lake.operators.quantiles import lower_quantile
from registry_lake.plans.common import capital, current_companies as _current_companies
from registry_lake.session import ensure_checkpoint_dir
from registry_lake.plans.sql_text import CUR_EMP, as_int, as_money, lookup

# Relative rank error of the approximate quantiles: 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def capital_by_form(cur: DataFrame, naturezas: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(cur.sparkSession)
    # one row per company, read by the totals and by the median: store once
    rows = cur.select("natureza_juridica", capital().alias("capital")).checkpoint()
    agg = rows.groupBy("natureza_juridica").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("capital").alias("with_capital"),
        F.coalesce(F.sum("capital"), F.lit(0)).cast("decimal(38,2)").alias("total_capital"),
    )
    median = lower_quantile(rows, ["natureza_juridica"], "capital", 0.5, "median_capital")
    joined = agg.join(median, agg["natureza_juridica"].eqNullSafe(median["natureza_juridica"]), "left")
    out = joined.select(agg["natureza_juridica"], "companies", "with_capital", "total_capital",
                        F.col("median_capital").cast("decimal(18,2)"))
    return with_description(out, "natureza_juridica", naturezas).select(
        "natureza_juridica", "descricao", "companies", "with_capital", "total_capital",
        "median_capital")


def outliers(cur: DataFrame, factor: int = 10) -> DataFrame:
    ensure_checkpoint_dir(cur.sparkSession)
    rows = cur.select("cnpj_basico", read_int("porte_da_empresa").alias("size"),
                      capital().alias("capital")).where(F.col("capital").isNotNull()).checkpoint()
    med = lower_quantile(rows, ["size"], "capital", 0.5, "median").withColumnRenamed("size", "_ms")
    with_med = rows.join(med, rows["size"].eqNullSafe(med["_ms"])).select(
        "cnpj_basico", "size", "capital", "median",
        F.abs(F.col("capital") - F.col("median")).alias("_dev"))
    mad = lower_quantile(with_med.select("size", "_dev"), ["size"], "_dev", 0.5, "mad") \
        .withColumnRenamed("size", "_ds")
    return (
        with_med.join(mad, with_med["size"].eqNullSafe(mad["_ds"]))
        .where((F.col("mad") > 0) & (F.col("_dev") > F.col("mad") * factor))
        .select("cnpj_basico", F.col("size").cast("int").alias("size"),
                F.col("capital").cast("decimal(18,2)"), F.col("median").cast("decimal(18,2)"),
                F.col("mad").cast("decimal(18,2)"))
    )


def capital_quantiles(cur: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    rows = cur.select(read_int("porte_da_empresa").alias("size"), capital().alias("capital")).where(
        F.col("capital").isNotNull())
    agg = rows.groupBy("size").agg(
        F.percentile_approx("capital", list(qs), QUANTILE_ACCURACY).alias("_v"))
    return agg.select(
        F.col("size").cast("int"),
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                               F.col("_v").alias("capital"))).alias("z"),
    ).select("size", F.col("z.q").alias("q"), F.col("z.capital").cast("decimal(18,2)").alias("capital"))


def current_companies(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every company, with its release."""
    return _current_companies(C.read_table(spark, root, C.COMPANIES))


def _cur(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return _current_companies(C.read_table(spark, root, C.COMPANIES), columns)


def capital_by_legal_form(spark: SparkSession, root: str) -> DataFrame:
    return capital_by_form(_cur(spark, root, "natureza_juridica", "capital_social_da_empresa"),
                           C.read_table(spark, root, C.LEGAL_FORMS))


def capital_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers(_cur(spark, root, "porte_da_empresa", "capital_social_da_empresa"))


def approx_capital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return capital_quantiles(_cur(spark, root, "porte_da_empresa", "capital_social_da_empresa"))


# --- SQL (DuckDB) stating what each job returns ---------------------------

def _lower_median_sql(rows: str, group: str, value: str, name: str) -> str:
    return f"""(SELECT {group}, min({value}) AS {name} FROM (
        SELECT {group}, {value}, row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS rn,
               count(*) OVER (PARTITION BY {group}) AS n
        FROM {rows} WHERE {value} IS NOT NULL) WHERE rn >= ceil(n * 0.5) GROUP BY 1)"""


CURRENT_COMPANIES_SQL = f"SELECT * FROM {CUR_EMP}"

CAPITAL_BY_LEGAL_FORM_SQL = f"""
WITH c AS (SELECT natureza_juridica, {as_money('capital_social_da_empresa')} AS v FROM {CUR_EMP}),
a AS (SELECT natureza_juridica, count(*) AS companies, count(v) AS with_capital,
             CAST(coalesce(sum(v), 0) AS DECIMAL(38, 2)) AS total_capital FROM c GROUP BY 1),
m AS {_lower_median_sql('c', 'natureza_juridica', 'v', 'median_capital')}
SELECT a.natureza_juridica, l.descricao, a.companies, a.with_capital, a.total_capital,
       CAST(m.median_capital AS DECIMAL(18, 2)) AS median_capital
FROM a LEFT JOIN m ON a.natureza_juridica IS NOT DISTINCT FROM m.natureza_juridica
LEFT JOIN {lookup('naturezas')} l ON trim(a.natureza_juridica) = l.code"""

CAPITAL_OUTLIERS_SQL = f"""
WITH c AS (SELECT cnpj_basico, {as_int('porte_da_empresa')} AS size,
                  {as_money('capital_social_da_empresa')} AS capital FROM {CUR_EMP}),
v AS (SELECT * FROM c WHERE capital IS NOT NULL),
m AS {_lower_median_sql('v', 'size', 'capital', 'median')},
d AS (SELECT v.*, m.median, abs(v.capital - m.median) AS dev FROM v JOIN m ON v.size IS NOT DISTINCT FROM m.size),
md AS {_lower_median_sql('d', 'size', 'dev', 'mad')}
SELECT d.cnpj_basico, CAST(d.size AS INTEGER) AS size, d.capital, CAST(d.median AS DECIMAL(18, 2)) AS median,
       CAST(md.mad AS DECIMAL(18, 2)) AS mad
FROM d JOIN md ON d.size IS NOT DISTINCT FROM md.size WHERE md.mad > 0 AND d.dev > 10 * md.mad"""
