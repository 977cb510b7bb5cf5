"""Declarative specs of the ten registry datasets.

A spec names the positional fields of a dataset's raw files and the
conversions that turn trusted rows (named strings) into refined rows.
Stored table names, column names and labels stay Portuguese.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from registry_lake.functions.codes import (
    BRANCH_TYPE,
    COMPANY_SIZE,
    PARTNER_AGE_BAND,
    PARTNER_TYPE,
    REGISTRATION_STATUS,
    YES_NO,
    decode_flag,
    decode_int_code,
)
from registry_lake.functions.keys import compose_registry_key, zero_pad
from registry_lake.functions.parsing import (
    parse_compact_date,
    parse_compact_date_lenient,
    parse_decimal_comma,
)

LINEAGE_FIELDS = (
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
)


@dataclass(frozen=True)
class DatasetSpec:
    """One registry dataset.

    ``name`` is the registry name and shard prefix (``Estabelecimentos``),
    ``table`` the stored table name, ``fields`` the positional raw fields.
    ``lineage`` datasets carry ``source_file`` and ``landed_at`` after the
    registry fields. ``strict`` datasets fail on rows of another width.
    ``keep_extra`` lets fields beyond the named ones pass through;
    ``convert_before_trusted`` stores converted rows in both zones.
    """

    name: str
    table: str
    fields: tuple[str, ...]
    lineage: bool = True
    strict: bool = False
    keep_extra: bool = False
    convert_before_trusted: bool = False
    converter: Callable[[DataFrame, bool], DataFrame] | None = field(default=None, compare=False)

    def raw_schema(self) -> StructType:
        cols = [StructField(f, StringType()) for f in self.fields]
        if self.lineage:
            cols += list(LINEAGE_FIELDS)
        return StructType(cols)

    def convert(self, df: DataFrame, compat: bool = False) -> DataFrame:
        return df if self.converter is None else self.converter(df, compat)


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping names and positions."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def _date(compat: bool) -> Callable[[str], Column]:
    return parse_compact_date_lenient if compat else parse_compact_date


def convert_establishments(df: DataFrame, compat: bool = False) -> DataFrame:
    date = _date(compat)
    exprs = {
        "cnpj_ordem": zero_pad("cnpj_ordem", 4),
        "cnpj_dv": zero_pad("cnpj_dv", 2),
        "identificador_matriz_filial": decode_int_code("identificador_matriz_filial", BRANCH_TYPE),
        "situacao_cadastral": decode_int_code("situacao_cadastral", REGISTRATION_STATUS),
        "data_situacao_cadastral": date("data_situacao_cadastral"),
        "data_de_inicio_atividade": date("data_de_inicio_atividade"),
        "data_da_situacao_especial": date("data_da_situacao_especial"),
    }
    key = compose_registry_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj_completo")
    out = []
    for c in df.columns:
        out.append(exprs[c].alias(c) if c in exprs else F.col(c))
        if c == "cnpj_dv":
            out.append(key)
    return df.select(*out)


def convert_companies(df: DataFrame, compat: bool = False) -> DataFrame:
    return _replace(df, {
        "capital_social_da_empresa": parse_decimal_comma(
            "capital_social_da_empresa", "double" if compat else "decimal(18,2)"),
        "porte_da_empresa": decode_int_code("porte_da_empresa", COMPANY_SIZE),
    })


def convert_partners(df: DataFrame, compat: bool = False) -> DataFrame:
    return _replace(df, {
        "identificador_de_socio": decode_int_code("identificador_de_socio", PARTNER_TYPE),
        "data_de_entrada_sociedade": _date(compat)("data_de_entrada_sociedade"),
        "faixa_etaria": decode_int_code("faixa_etaria", PARTNER_AGE_BAND),
    })


def convert_tax_regime(df: DataFrame, compat: bool = False) -> DataFrame:
    exprs = {c: parse_compact_date(c) for c in (
        "data_de_opcao_pelo_simples", "data_de_exclusao_do_simples",
        "data_de_opcao_pelo_mei", "data_de_exclusao_do_mei")}
    exprs["opcao_pelo_simples"] = decode_flag("opcao_pelo_simples", YES_NO, default="Outros")
    exprs["opcao_pelo_mei"] = decode_flag("opcao_pelo_mei", YES_NO)
    return _replace(df, exprs)


LOOKUP_FIELDS = ("codigo", "descricao")

ESTABLISHMENTS = DatasetSpec(
    "Estabelecimentos", "estabelecimentos",
    (
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial",
        "nome_fantasia", "situacao_cadastral", "data_situacao_cadastral",
        "motivo_situacao_cadastral", "nome_da_cidade_no_exterior", "pais",
        "data_de_inicio_atividade", "cnae_fiscal_principal", "cnae_fiscal_secundaria",
        "tipo_de_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
        "uf", "municipio", "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_do_fax",
        "fax", "correio_eletronico", "situacao_especial", "data_da_situacao_especial",
    ),
    converter=convert_establishments,
)
COMPANIES = DatasetSpec(
    "Empresas", "empresas",
    (
        "cnpj_basico", "razao_social_nome_empresarial", "natureza_juridica",
        "qualificacao_do_responsavel", "capital_social_da_empresa", "porte_da_empresa",
        "ente_federativo_responsavel",
    ),
    converter=convert_companies,
)
PARTNERS = DatasetSpec(
    "Socios", "socios",
    (
        "cnpj_basico", "identificador_de_socio", "nome_do_socio_ou_razao_social",
        "cnpj_ou_cpf_do_socio", "qualificacao_do_socio", "data_de_entrada_sociedade",
        "pais", "representante_legal", "nome_do_representante",
        "qualificacao_do_representante_legal", "faixa_etaria",
    ),
    converter=convert_partners,
)
TAX_REGIME = DatasetSpec(
    "Simples", "simples",
    (
        "cnpj_basico", "opcao_pelo_simples", "data_de_opcao_pelo_simples",
        "data_de_exclusao_do_simples", "opcao_pelo_mei", "data_de_opcao_pelo_mei",
        "data_de_exclusao_do_mei",
    ),
    strict=True,
    convert_before_trusted=True,
    converter=convert_tax_regime,
)
ACTIVITIES = DatasetSpec("Cnaes", "cnaes", LOOKUP_FIELDS, lineage=False, keep_extra=True)
STATUS_REASONS = DatasetSpec("Motivos", "motivos", LOOKUP_FIELDS, lineage=False, keep_extra=True)
MUNICIPALITIES = DatasetSpec("Municipios", "municipios", LOOKUP_FIELDS, lineage=False, keep_extra=True)
LEGAL_FORMS = DatasetSpec("Naturezas", "naturezas", LOOKUP_FIELDS, lineage=False, keep_extra=True)
COUNTRIES = DatasetSpec("Paises", "paises", LOOKUP_FIELDS, lineage=False, keep_extra=True)
QUALIFICATIONS = DatasetSpec("Qualificacoes", "qualificacoes", LOOKUP_FIELDS, lineage=False)

LARGE = (ESTABLISHMENTS, COMPANIES, PARTNERS, TAX_REGIME)
LOOKUPS = (ACTIVITIES, STATUS_REASONS, MUNICIPALITIES, LEGAL_FORMS, COUNTRIES, QUALIFICATIONS)
ALL = LARGE + LOOKUPS
BY_NAME = {s.name: s for s in ALL}
BY_TABLE = {s.table: s for s in ALL}


def spec(name: str) -> DatasetSpec:
    """Spec by registry name (``Empresas``) or stored table name (``empresas``)."""
    if name in BY_NAME:
        return BY_NAME[name]
    return BY_TABLE[name]
