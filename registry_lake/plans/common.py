"""Current-state views shared by the analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.parsing import parse_decimal_comma, read_int
from registry_lake.operators.current import current_release_rows, latest_per_key

ESTABLISHMENT_KEY = ("cnpj_basico", "cnpj_ordem")
COMPANY_KEY = ("cnpj_basico",)

PARTNER_FIELDS = (
    "cnpj_basico", "identificador_de_socio", "nome_do_socio_ou_razao_social",
    "cnpj_ou_cpf_do_socio", "qualificacao_do_socio", "data_de_entrada_sociedade",
    "pais", "representante_legal", "nome_do_representante",
    "qualificacao_do_representante_legal", "faixa_etaria",
)


def current_establishments(est: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (cnpj_basico, cnpj_ordem): its latest published version
    (only ``columns`` besides keys and lineage, when given)."""
    return latest_per_key(est, ESTABLISHMENT_KEY, columns=columns)


def current_companies(emp: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per cnpj_basico: its latest published version."""
    return latest_per_key(emp, COMPANY_KEY, columns=columns)


def current_tax_regime(simples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One current simplified-tax row per company."""
    return latest_per_key(simples, COMPANY_KEY, columns=columns)


def current_partners(socios: DataFrame) -> DataFrame:
    """Partner rows of each company's latest release, repeats counted once."""
    return current_release_rows(socios, "cnpj_basico", PARTNER_FIELDS)


def is_code(col: str, code: int) -> Column:
    """True when the text reads as the integer ``code`` (NULL-safe false)."""
    return F.coalesce(read_int(col) == F.lit(code), F.lit(False))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def capital(col: str = "capital_social_da_empresa") -> Column:
    return parse_decimal_comma(col, "decimal(18,2)")


def head_offices(cur_est: DataFrame, *columns: str) -> DataFrame:
    """Per company, its current head office (``identificador_matriz_filial``
    reads as 1; lowest ``cnpj_ordem`` if several): ``cnpj_basico`` and
    ``columns``."""
    ho = cur_est.where(is_code("identificador_matriz_filial", 1))
    return ho.groupBy("cnpj_basico").agg(
        F.min_by(F.struct(*columns), F.col("cnpj_ordem")).alias("_h")
    ).select("cnpj_basico", "_h.*")
