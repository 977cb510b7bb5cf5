"""Registered tax debts beside the registry: the status of the debtor on the day of
registration, and debts added up over corporate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import catalog as C
from registry_lake.functions.parsing import parse_compact_date, parse_decimal_comma, read_int
from registry_lake.operators.current import latest_per_key_and_release
from registry_lake.plans.common import ESTABLISHMENT_KEY, current_partners
from registry_lake.plans.networks import OWNERSHIP_GROUPS_SQL, groups
from registry_lake.plans.sql_text import as_date, as_int, as_money


def status_spells(establishments: DataFrame) -> DataFrame:
    """Per establishment the statuses it was published with, each from the day it began:
    one array of (``since``, ``release``, ``status``), no longer than its releases."""
    published = latest_per_key_and_release(establishments, ESTABLISHMENT_KEY, ("situacao_cadastral", "data_situacao_cadastral"))
    spell = F.struct(parse_compact_date("data_situacao_cadastral").alias("since"), "release",
                     read_int("situacao_cadastral").alias("status"))
    return published.select(*ESTABLISHMENT_KEY, spell.alias("spell")).where("spell.since is not null") \
        .groupBy(*ESTABLISHMENT_KEY).agg(F.collect_list("spell").alias("spells"))


def status_at_registration(debts: DataFrame, establishments: DataFrame) -> DataFrame:
    """Every debt with the status that its establishment had on the day of registration.

    The latest status that began on or before that day holds; among those of one day the
    latest release decides. The join has one row per establishment on its other side, so
    one with very many debts is only spread, never multiplied."""
    registered = parse_compact_date("data_de_inscricao")
    joined = debts.join(status_spells(establishments), list(ESTABLISHMENT_KEY), "left").withColumn("day", registered)
    held = F.array_max(F.filter("spells", lambda s: s["since"] <= F.col("day")))
    return joined.withColumn("held", held).select(
        "inscricao_id", *ESTABLISHMENT_KEY, F.col("day").alias("data_de_inscricao"),
        parse_decimal_comma("valor_inscrito", "decimal(18,2)").alias("valor_inscrito"),
        F.col("held.status").alias("status"), F.col("held.since").alias("status_since"))


def debt_by_group(debts: DataFrame, ownership: DataFrame) -> DataFrame:
    """Debts of each corporate group of ``ownership`` (``cnpj_basico``, ``group_id``,
    ``group_size``). A company in no group is one of its own. Debts are added up by company
    before they are joined."""
    amount = F.coalesce(parse_decimal_comma("valor_inscrito", "decimal(18,2)"), F.lit(0))
    owed = debts.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("debts"), F.sum(amount).alias("amount"))
    return owed.join(ownership, "cnpj_basico", "left").groupBy(
        F.coalesce("group_id", "cnpj_basico").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")) \
        .agg(F.count(F.lit(1)).alias("indebted_companies"), F.sum("debts").alias("debts"),
             F.sum("amount").cast("decimal(38,2)").alias("amount"))


def debt_status_at_registration(spark: SparkSession, root: str) -> DataFrame:
    return status_at_registration(C.read_table(spark, root, C.TAX_DEBTS), C.read_table(spark, root, C.ESTABLISHMENTS))


def tax_debt_by_ownership_group(spark: SparkSession, root: str) -> DataFrame:
    return debt_by_group(C.read_table(spark, root, C.TAX_DEBTS), groups(current_partners(C.read_table(spark, root, C.PARTNERS))))


# --- SQL (DuckDB) stating what each job returns ---------------------------

DEBT_STATUS_AT_REGISTRATION_SQL = f"""
WITH r AS (SELECT cnpj_basico, cnpj_ordem, split_part(source_file, '/', 1) AS release, {as_int('situacao_cadastral')} AS status,
             {as_date('data_situacao_cadastral')} AS since,
             row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, split_part(source_file, '/', 1)
                                ORDER BY landed_at DESC, source_file) AS rn FROM estabelecimentos),
d AS (SELECT *, {as_date('data_de_inscricao')} AS day FROM divida_ativa),
j AS (SELECT d.*, r.status, r.since, row_number() OVER (PARTITION BY inscricao_id ORDER BY since DESC NULLS LAST, release DESC) AS k
      FROM d LEFT JOIN r ON r.cnpj_basico = d.cnpj_basico AND r.cnpj_ordem = d.cnpj_ordem AND rn = 1 AND r.since <= d.day)
SELECT inscricao_id, cnpj_basico, cnpj_ordem, day AS data_de_inscricao, {as_money('valor_inscrito')} AS valor_inscrito,
       status, since AS status_since FROM j WHERE k = 1"""

TAX_DEBT_BY_OWNERSHIP_GROUP_SQL = f"""
WITH g AS ({OWNERSHIP_GROUPS_SQL})
SELECT coalesce(g.group_id, d.cnpj_basico) AS group_id, coalesce(g.group_size, 1) AS group_size,
       count(DISTINCT d.cnpj_basico) AS indebted_companies, count(*) AS debts,
       CAST(sum(coalesce({as_money('valor_inscrito')}, 0)) AS DECIMAL(38,2)) AS amount
FROM divida_ativa d LEFT JOIN g USING (cnpj_basico) GROUP BY 1, 2"""
