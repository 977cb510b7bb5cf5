"""Joining code lookups onto registry rows.

Lookups match on ``codigo`` by exact equality after removing surrounding
spaces from both sides. A lookup is broadcast only after its row count is
checked against a bound; a larger one is joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.session import sized_broadcast


def lookup_table(lookup: DataFrame, name: str = "descricao") -> DataFrame:
    """``(_code, <name>)`` with trimmed, unique codes (the smallest
    description wins should two codes trim to the same text)."""
    return (
        lookup.select(F.trim("codigo").alias("_code"), F.col("descricao"))
        .groupBy("_code")
        .agg(F.min("descricao").alias(name))
    )


def with_description(df: DataFrame, code: Column | str, lookup: DataFrame,
                     name: str = "descricao") -> DataFrame:
    """Left-join the description of ``code`` (trimmed) as column ``name``."""
    code_col = F.col(code) if isinstance(code, str) else code
    table = sized_broadcast(lookup_table(lookup, name))
    keyed = df.withColumn("_lookup_code", F.trim(code_col))
    return (
        keyed.join(table, keyed["_lookup_code"] == table["_code"], "left")
        .drop("_lookup_code", "_code")
    )
