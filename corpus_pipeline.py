"""The corpus pipeline: from stored documents to packed training sequences.

Each stage takes the documents that the one before kept and is stored as Parquet
before the next reads it, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import language, mixing, packing, simhash, toxicity
from registry_lake.llm.tokens import tokenizer_file
from registry_lake.session import Scratch

#: Words whose ids a packing task remembers. Fewer than packing alone would, as the
#: stages before leave less memory.
REMEMBERED = 50_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is recognised: without a letter, or
    with no language likelier than all others together. All stay if no document
    names its language, as nothing can then be learnt."""
    model = language.train(docs)
    if model is None:
        return docs
    found = language.predict_language("text", model)
    return docs.where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= 0.5))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(toxicity.labelled_documents(docs, labels))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, chosen by a hash of number
    and text, so documents without a number and different texts that share one
    stay too."""
    rows = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows.select(F.col("row_hash").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_hash")).distinct()
    return rows.join(first, "row_hash", "left_semi").dropDuplicates(["row_hash", "doc_id"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source in the target proportions; some repeat."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences with their token ids, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True, remembered=REMEMBERED)


STAGES = [
    ("known language", known_language),
    ("not toxic", not_toxic),
    ("without near duplicates", without_near_duplicates),
    ("mixed sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
