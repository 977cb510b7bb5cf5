"""Shared fragments of the SQL statements (DuckDB dialect) that state what
the analytics jobs return. The tests run each statement over the same
tables, registered as views under their names, and compare results."""

from __future__ import annotations


def as_int(x: str) -> str:
    """Text read as an integer (leading zeros, sign, surrounding spaces)."""
    t = f"trim(CAST({x} AS VARCHAR))"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def as_date(x: str) -> str:
    """Exactly eight digits forming a real date, year not 0000."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND substr({x}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)")


def as_money(x: str) -> str:
    """Decimal-comma text as DECIMAL(18,2); NULL unless a plain number."""
    t = f"replace({x}, ',', '.')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END)")


def lookup(table: str) -> str:
    return f"(SELECT trim(codigo) AS code, min(descricao) AS descricao FROM {table} GROUP BY 1)"


def latest(table: str, keys: str) -> str:
    """Rows of the latest release per key (then latest landing, smallest file)."""
    return f"""(SELECT * EXCLUDE (_rn) FROM (
        SELECT *, split_part(source_file, '/', 1) AS release,
               row_number() OVER (PARTITION BY {keys}
                 ORDER BY split_part(source_file, '/', 1) DESC, landed_at DESC, source_file) AS _rn
        FROM {table}) WHERE _rn = 1)"""


CUR_EST = latest("estabelecimentos", "cnpj_basico, cnpj_ordem")
CUR_EMP = latest("empresas", "cnpj_basico")
CUR_SIMPLES = latest("simples", "cnpj_basico")
CUR_PARTNERS = """(SELECT DISTINCT s.* EXCLUDE (source_file, landed_at) FROM socios s
    JOIN (SELECT cnpj_basico, max(split_part(source_file, '/', 1)) AS r FROM socios GROUP BY 1) m
      ON s.cnpj_basico = m.cnpj_basico AND split_part(s.source_file, '/', 1) = m.r)"""


def status_label(x: str) -> str:
    return (f"(CASE {x} WHEN 1 THEN 'Nula' WHEN 2 THEN 'Ativa' WHEN 3 THEN 'Suspensa' "
            f"WHEN 4 THEN 'Inapta' WHEN 8 THEN 'Baixada' END)")


def head_office(cur: str) -> str:
    """Per company its head office: reads as 1, lowest cnpj_ordem."""
    return f"""(SELECT cnpj_basico, uf, cnae_fiscal_principal AS cnae FROM (
        SELECT *, row_number() OVER (PARTITION BY cnpj_basico ORDER BY cnpj_ordem) AS _h
        FROM {cur} WHERE {as_int('identificador_matriz_filial')} = 1) WHERE _h = 1)"""
