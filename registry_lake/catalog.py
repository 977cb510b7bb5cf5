"""Reading the stored tables of one lake folder.

The large registry tables are stored as named, unconverted strings plus two
lineage columns (``source_file``, ``landed_at``): the trusted-zone shape.
Lookups hold ``codigo`` and ``descricao``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ESTABLISHMENTS = "estabelecimentos"
COMPANIES = "empresas"
PARTNERS = "socios"
TAX_REGIME = "simples"
ACTIVITIES = "cnaes"
STATUS_REASONS = "motivos"
MUNICIPALITIES = "municipios"
LEGAL_FORMS = "naturezas"
COUNTRIES = "paises"
QUALIFICATIONS = "qualificacoes"
LISTING_PAGES = "listing_pages"
LAKE_FILES = "lake_files"
RAW_HISTORY = "raw_history"
TAX_DEBTS = "divida_ativa"
REVIEWED_PARTNERS = "socios_revisados"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root`` (file or folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
