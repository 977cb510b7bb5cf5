"""Resolving partner records to persons.

The same person appears across companies and releases with spelling
variants, encoding damage (UTF-8 text read as ISO-8859-1) and masked tax
numbers (``***dddddd**``). Instead of comparing record pairs, every record
emits a few blocking keys built from its masked number and its cleaned
name; records that share a key are linked through that key, and persons are
the connected components of the record-key graph. The number of edges is
linear in the number of records, however large a block gets.

Keys (all scoped to the masked number):

* the cleaned name (accents, case, spacing and punctuation normalised,
  damaged encoding repaired);
* the name's tokens in sorted order (catches swapped name parts);
* the phonetic codes of the first and last tokens (catches spelling
  variants such as SOUZA / SOUSA, LUIZ / LUIS).

Keys shared by records whose cleaned names have no token in common are
ignored, so two different people with the same masked digits are not
merged on a phonetic accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.parsing import normalise_text, strip_accents
from registry_lake.operators.graph import connected_components
from registry_lake.plans.common import is_code

PERSON = 2
MASKED_CPF = r"^\*\*\*[0-9]{6}\*\*$"


def repair_encoding(col: F.Column) -> F.Column:
    """Undo UTF-8 text that was read as ISO-8859-1 (``SÃ\\x83O`` -> ``SÃO``)
    when the round trip gives valid text; otherwise keep the original."""
    fixed = F.decode(F.encode(col, "ISO-8859-1"), "UTF-8")
    damaged = col.rlike("[ÂÃ][\u0080-¿]")
    return F.when(damaged & ~fixed.contains("�"), fixed).otherwise(col)


def clean_name(col: F.Column) -> F.Column:
    repaired = repair_encoding(col)
    letters = F.regexp_replace(F.upper(strip_accents(repaired)), r"[^A-Z ]", " ")
    return normalise_text(letters, remove_accents=False)


def partner_records(socios: DataFrame) -> DataFrame:
    """Distinct person-partner records with a record id and cleaned name."""
    people = socios.where(is_code("identificador_de_socio", PERSON)).select(
        F.col("nome_do_socio_ou_razao_social").alias("name"),
        F.trim("cnpj_ou_cpf_do_socio").alias("masked_id"),
    ).where(F.col("name").isNotNull()).distinct()
    return people.select(
        "name", "masked_id",
        F.sha2(F.concat_ws("\u0000", "name", F.coalesce("masked_id", F.lit(""))), 256).alias("record_id"),
        clean_name(F.col("name")).alias("clean_name"),
    )


def blocking_keys(records: DataFrame) -> DataFrame:
    """``(record_id, key)``: the keys each record emits (see module doc)."""
    tokens = F.split("clean_name", " ")
    scoped = F.when(F.col("masked_id").rlike(MASKED_CPF), F.col("masked_id"))
    keys = F.array(
        F.concat_ws("|", F.lit("n"), scoped, "clean_name"),
        F.concat_ws("|", F.lit("t"), scoped, F.array_join(F.array_sort(tokens), " ")),
        F.concat_ws("|", F.lit("p"), scoped, F.soundex(tokens[0]),
                    F.soundex(F.element_at(tokens, -1))),
    )
    return records.where(scoped.isNotNull() & (F.col("clean_name") != "")).select(
        "record_id", "clean_name", F.explode(keys).alias("key"))


def _consistent_keys(keyed: DataFrame) -> DataFrame:
    """Drop keys whose records do not all share a name token with the
    key's most common token set; evaluated per key with aggregations."""
    token_counts = (
        keyed.select("key", "record_id", F.explode(F.array_distinct(F.split("clean_name", " "))).alias("tok"))
        .groupBy("key", "tok").agg(F.countDistinct("record_id").alias("n"))
    )
    sizes = keyed.groupBy("key").agg(F.countDistinct("record_id").alias("records"))
    # a key is consistent when some token occurs in every one of its records
    shared = token_counts.join(sizes, "key").where(F.col("n") == F.col("records")).select("key").distinct()
    return keyed.join(shared, "key", "left_semi")


def resolve(socios: DataFrame) -> DataFrame:
    """One row per distinct person-partner record: ``name``, ``masked_id``,
    ``person_id`` (the smallest record id of its person), ``clean_name`` and
    ``records`` (records resolved to that person)."""
    records = partner_records(socios)
    keyed = _consistent_keys(blocking_keys(records))
    edges = keyed.select(F.col("record_id").alias("src"), F.concat(F.lit("k:"), "key").alias("dst"))
    comp = connected_components(edges, records.select(F.col("record_id").alias("node")))
    ids = comp.where(~F.col("node").startswith("k:")).select(
        F.col("node").alias("record_id"), "component")
    # the component label may be a key node; name persons by their smallest record
    person = ids.groupBy("component").agg(F.min("record_id").alias("person_id"),
                                          F.count(F.lit(1)).alias("records"))
    return (
        records.join(ids, "record_id").join(person, "component")
        .select("name", "masked_id", "person_id", "clean_name", "records")
    )
